"""Intervals from headerless BED text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.sources.lines import line_problem, text_lines

BED3 = ("chrom", "start", "end")
BED6 = (*BED3, "name", "score", "strand")


def read_bed(spark: SparkSession, path: str, columns: Sequence[str] = BED6, names: str = "*.{bed,bed.gz}") -> DataFrame:
    """Intervals with the given column names, the first three being chromosome, start and end.

    Columns that a line lacks, and the value '.', are null. Comments and the header lines of
    genome browsers are skipped. Lines without a valid interval come back with a ``problem``.
    """
    lines = text_lines(spark, path, names).where(~F.col("value").rlike(r"^(#|(track|browser)(\s|$)|\s*$)"))
    fields = F.split("value", "\t")
    start, end = (F.get(fields, F.lit(k)).try_cast("long") for k in (1, 2))
    rest = [F.nullif(F.get(fields, F.lit(k)), F.lit(".")).alias(c) for k, c in enumerate(columns) if k > 2]
    valid = (F.size(fields) >= 3) & (start >= 0) & (end >= start)
    problem = F.when(~F.coalesce(valid, F.lit(False)), line_problem("no valid interval")).alias("problem")
    return lines.select("file", F.get(fields, F.lit(0)).alias(columns[0]), start.alias(columns[1]), end.alias(columns[2]), *rest, problem)
