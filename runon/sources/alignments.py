"""SAM alignment records: typed intervals, strand, mate and multi-mapping tags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.functions.columns import (
    DUPLICATE,
    QC_FAIL,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    bit_unset,
    cigar_ref_length,
    read_strand,
    sam_mate,
    tag_int,
)
from runon.sources.lines import line_problem, text_lines

def read_sam(spark: SparkSession, path: str, names: str = "*.{sam,sam.gz}") -> DataFrame:
    """SAM records of all files below a folder; a file's base name is its sample.

    Header lines are skipped. Lines with fewer than eleven fields or without whole
    numbers where they belong come back with a ``problem``.
    """
    lines = text_lines(spark, path, names).where(~F.startswith("value", F.lit("@")) & (F.col("value") != ""))
    fields = F.split("value", "\t")
    text = {name: F.get(fields, F.lit(k)) for k, name in ((0, "qname"), (2, "rname"), (5, "cigar"), (6, "rnext"))}
    kinds = {"flag": (1, "int"), "pos": (3, "long"), "mapq": (4, "int"), "pnext": (7, "long"), "tlen": (8, "long")}
    number = {name: F.get(fields, F.lit(k)).try_cast(kind) for name, (k, kind) in kinds.items()}
    problem = F.when(F.size(fields) < 11, line_problem("fewer than eleven fields")).when(
        reduce(Column.__or__, (n.isNull() for n in number.values())), line_problem("not a number where one belongs")
    )
    order = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen")
    return lines.select(
        F.regexp_extract("file", r"([^/]+?)\.sam(\.gz)?$", 1).alias("sample"),
        *((text | number)[name].alias(name) for name in order),
        F.array_join(F.slice(fields, 12, F.greatest(F.size(fields) - 11, F.lit(0))), "\t").alias("tags"),
        problem.alias("problem"),
    )


def mapped_records(alignments: DataFrame, exclude_bits: int = UNMAPPED) -> DataFrame:
    """Mapped records as 0-based half-open intervals with the read's strand.

    ``exclude_bits`` always includes the unmapped bit; counting passes QC-fail
    and duplicate bits too. Repeated rows stay repeated.
    """
    bits = exclude_bits | UNMAPPED
    return alignments.filter(bit_unset("flag", bits) & (F.col("rname") != "*")).select(
        "sample",
        "qname",
        "flag",
        F.col("rname").alias("chrom"),
        (F.col("pos") - 1).alias("start"),
        (F.col("pos") - 1 + cigar_ref_length("cigar")).alias("end"),
        read_strand("flag").alias("strand"),
        "mapq",
    )


COUNTED_EXCLUDE = UNMAPPED | QC_FAIL | DUPLICATE


def parse_alignments(alignments: DataFrame) -> DataFrame:
    """Every record typed: interval (null when unmapped), strand, mate, primary flag and NH."""
    mapped = bit_unset("flag", UNMAPPED) & (F.col("rname") != "*")
    start = F.col("pos") - 1
    return alignments.select(
        "sample",
        F.col("qname").alias("read_id"),
        sam_mate("flag").alias("mate"),
        "flag",
        F.when(mapped, F.col("rname")).alias("chrom"),
        F.when(mapped, start).alias("start"),
        F.when(mapped, start + cigar_ref_length("cigar")).alias("end"),
        read_strand("flag").alias("strand"),
        "mapq",
        "cigar",
        bit_unset("flag", SECONDARY | SUPPLEMENTARY).alias("primary"),
        tag_int("tags", "NH").alias("nh"),
    )


def write_sorted_alignments(parsed: DataFrame, path: str) -> None:
    """Store parsed alignments sorted by (chrom, start), partitioned by chrom.

    Range partitioning spreads a hot contig, and reads that pile up at one start, over
    several files instead of one task. ``path/files`` lists the interval that each file
    covers, for ``read_region``. Unmapped records (null chrom) lie apart in ``path/unmapped``.
    """
    order = ["chrom", "start", "end", "sample", "read_id"]
    mapped = parsed.filter(F.col("chrom").isNotNull()).repartitionByRange(*order).sortWithinPartitions(*order)
    mapped.write.mode("overwrite").partitionBy("chrom").parquet(path + "/mapped")
    parsed.filter(F.col("chrom").isNull()).write.mode("overwrite").parquet(path + "/unmapped")
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(path + "/mapped")
    covered = stored.groupBy("chrom", F.col("_metadata.file_path").alias("file")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("records")
    )
    covered.coalesce(1).write.mode("overwrite").parquet(path + "/files")  # one row per file


def read_region(spark: SparkSession, path: str, chrom: str, start: int, end: int) -> DataFrame:
    """Stored alignments that share a base with ``[start, end)`` of a contig, read from the files that can hold them."""
    overlaps = (F.col("chrom") == chrom) & (F.col("start") < end) & (F.col("end") > start)
    files = spark.read.parquet(path + "/files").where(overlaps).select(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))).collect()
    everything = spark.read.option("basePath", path + "/mapped")
    schema = everything.parquet(path + "/mapped").schema
    if not files:
        return spark.createDataFrame([], schema)
    return everything.schema(schema).parquet(*(r[0] for r in files)).where(overlaps)
