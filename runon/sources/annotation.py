"""GTF annotation: reading text, and parsing rows into typed, 0-based records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.sources.lines import line_problem, text_lines

# One `key value;` item: the key is the first word, the value is either a
# quoted string (which may hold ';') or bare text up to the next ';'.
_ITEM = r'([^\s;]+)\s+("[^"]*"|[^;]*?)\s*(?:;|$)'


def read_gtf(spark: SparkSession, path: str, names: str = "*.{gtf,gtf.gz}") -> DataFrame:
    """GTF lines as text and 1-based positions, with a ``problem`` where a line has not nine fields or no positions."""
    lines = text_lines(spark, path, names).where(~F.startswith("value", F.lit("#")) & (F.trim("value") != ""))
    fields = F.split("value", "\t")
    start, end = (F.get(fields, F.lit(k)).try_cast("long") for k in (3, 4))
    text = {k: F.get(fields, F.lit(k)) for k in (0, 1, 2, 5, 6, 7, 8)}
    problem = F.when(F.size(fields) != 9, line_problem("not nine fields")).when(
        start.isNull() | end.isNull() | (start < 1) | (end < start), line_problem("no valid positions")
    )
    return lines.select(
        "file",
        text[0].alias("seqname"), text[1].alias("source"), text[2].alias("feature"),
        start.alias("start"), end.alias("end"),
        text[5].alias("score"), text[6].alias("strand"), text[7].alias("frame"), text[8].alias("attributes"),
        problem.alias("problem"),
    )


def attribute(attributes: Column | str, key: str) -> Column:
    """First value of ``key`` in raw GTF attribute text, quotes removed; null if absent."""
    col = F.col(attributes) if isinstance(attributes, str) else attributes
    value = F.regexp_extract(col, rf'(?:^|;)\s*{key}\s+"?([^";]*)"?\s*;', 1)
    present = col.rlike(rf'(?:^|;)\s*{key}\s+')
    return F.when(present, value)


def attribute_map(attributes: Column | str) -> Column:
    """Parse attribute text into ``map<string, array<string>>``; repeated keys keep text order."""
    col = F.col(attributes) if isinstance(attributes, str) else attributes
    keys = F.regexp_extract_all(col, F.lit(_ITEM), 1)
    values = F.transform(
        F.regexp_extract_all(col, F.lit(_ITEM), 2),
        lambda v: F.regexp_replace(F.trim(v), '"', ""),
    )
    items = F.arrays_zip(keys.alias("k"), values.alias("v"))
    distinct_keys = F.array_distinct(keys)
    return F.map_from_arrays(
        distinct_keys,
        F.transform(
            distinct_keys,
            lambda k: F.transform(F.filter(items, lambda i: i["k"] == k), lambda i: i["v"]),
        ),
    )


def parse_annotation(annotation: DataFrame) -> DataFrame:
    """Typed annotation rows: 0-based half-open coordinates, null score/frame for '.', attribute map."""
    attrs = attribute_map("attributes")
    return annotation.select(
        F.col("seqname").alias("chrom"),
        "source",
        "feature",
        (F.col("start") - 1).cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        F.when(F.col("score") == ".", F.lit(None)).otherwise(F.col("score").try_cast("double")).alias("score"),
        "strand",
        F.when(F.col("frame") == ".", F.lit(None)).otherwise(F.col("frame")).alias("frame"),
        F.try_element_at(F.try_element_at(attrs, F.lit("gene_id")), F.lit(1)).alias("gene_id"),
        F.try_element_at(F.try_element_at(attrs, F.lit("transcript_id")), F.lit(1)).alias("transcript_id"),
        attrs.alias("attributes"),
    )
