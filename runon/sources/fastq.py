"""FASTQ records: reading text files, validation, and attaching runs to samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runon.operators.intervals import at_most_rows
from runon.sources.lines import text_lines

#: Records of a plain file that one task puts together.
RECORDS_AT_ONCE = 1_000_000
_RECORD = "path string, record_no long, header string, seq string, qual string, problem string"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Group lines, in file order, by four. ``part`` numbers a file's runs of RECORDS_AT_ONCE records."""
    of, n, held = None, 0, []
    for batch in batches:
        for key, lines in batch.groupby(["file", "part"], sort=False)["value"]:
            if key != of:
                if any(held):
                    yield _incomplete(of[0], n, held)
                of, n, held = key, key[1] * RECORDS_AT_ONCE, []
            held += lines.tolist()
            k = len(held) // 4
            full = pd.DataFrame({"path": key[0], "record_no": range(n, n + k), "header": held[0 : 4 * k : 4], "seq": held[1 : 4 * k : 4]})
            full["qual"], plus = held[3 : 4 * k : 4], pd.Series(held[2 : 4 * k : 4], dtype=str)
            wrong = ~(full["header"].astype(str).str.startswith("@") & plus.str.startswith("+"))
            full["problem"] = ("record " + full["record_no"].astype(str) + " doesn't begin with @ or lacks its +").where(wrong, None)
            yield full
            n, held = n + k, held[4 * k :]
    if any(held):
        yield _incomplete(of[0], n, held)


def _incomplete(path: str, n: int, lines: list[str]) -> pd.DataFrame:
    header, seq = [*lines, None][:2]
    return pd.DataFrame([(path, n, header, seq, None, f"record {n} is incomplete")], columns=["path", "record_no", "header", "seq", "qual", "problem"])


def read_fastq(spark: SparkSession, path: str, names: str = "*.{fastq,fq,fastq.gz,fq.gz}") -> DataFrame:
    """``(path, record_no, header, seq, qual, problem)`` of all files below a folder.

    A quality line may begin with '@', so records are told apart by counting lines. Gzipped
    files cannot be split: one task reads each, in order. Plain files are read in blocks; a
    line's number is its place in the block plus the lines of the blocks before, and
    lines then meet in runs of a million records. Records without '@' or '+' and a last one
    that is cut off come back with a ``problem``; qualities are not judged here.
    """
    lines = text_lines(spark, path, names)
    packed = F.col("file").endswith(".gz")
    whole = lines.where(packed).select("file", F.lit(0).cast("long").alias("part"), "value")
    plain = lines.where(~packed).withColumn("id", F.monotonically_increasing_id())
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = plain.groupBy("file", "block").agg(F.min("id").alias("low"), F.count("*").alias("n"))
    blocks = blocks.select("file", "block", "low", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = plain.join(blocks, ["file", "block"]).withColumn("line", F.col("first") + F.col("id") - F.col("low"))
    numbered = numbered.withColumn("part", F.floor(F.col("line") / (4 * RECORDS_AT_ONCE)))
    ordered = numbered.repartition("file", "part").sortWithinPartitions("file", "line").select("file", "part", "value")
    return whole.mapInPandas(_records, _RECORD).union(ordered.mapInPandas(_records, _RECORD))


def run_of_path(path: Column) -> Column:
    """Run accession: file name without folders, '.fastq.gz' and a trailing '_1'/'_2'."""
    name = F.regexp_replace(F.regexp_extract(path, r"([^/]+)$", 1), r"\.fastq\.gz$", "")
    return F.regexp_replace(name, r"_[12]$", "")


def mate_of_path(path: Column) -> Column:
    name = F.regexp_replace(F.regexp_extract(path, r"([^/]+)$", 1), r"\.fastq\.gz$", "")
    suffix = F.regexp_extract(name, r"_([12])$", 1)
    return F.when(suffix != "", suffix.cast("int")).otherwise(F.lit(0))


def run_samples(run_table: DataFrame) -> DataFrame:
    """``run -> sample_accession`` with the run name trimmed; repeated lines count once."""
    return run_table.select(F.trim("run").alias("run"), "sample_accession").dropDuplicates(["run"])


def validate(records: DataFrame, run_table: DataFrame) -> DataFrame:
    """FASTQ records with parsed run, mate, read id, sample and a ``reason`` (null when valid)."""
    runs = run_samples(run_table)
    runs = F.broadcast(runs) if at_most_rows(runs, 1_000_000) else runs
    parsed = records.select(
        "path",
        "record_no",
        "header",
        "seq",
        "qual",
        run_of_path(F.col("path")).alias("run"),
        mate_of_path(F.col("path")).alias("mate"),
        F.regexp_replace(F.regexp_extract("header", r"^@(\S*)", 1), r"/[12]$", "").alias("read_id"),
        (~F.col("path").startswith("fastq/other/")).alias("selected"),
    )
    joined = parsed.join(runs, "run", "left")
    reason = (
        F.when(~F.col("header").startswith("@"), F.lit("header"))
        .when((F.length("seq") == 0) | ~F.col("seq").rlike(r"^[ACGTNacgtn]+$"), F.lit("sequence"))
        .when(F.length("qual") != F.length("seq"), F.lit("quality_length"))
        .when(~F.col("qual").rlike(r"^[!-~]*$"), F.lit("quality_chars"))
        .when(F.col("sample_accession").isNull(), F.lit("unknown_run"))
    )
    return joined.withColumn("reason", reason)


READ_COLUMNS = ["sample", "run", "mate", "read_id", "record_no", "selected", "seq", "qual"]


def ingest(records: DataFrame, run_table: DataFrame) -> DataFrame:
    """Valid records with their sample; technical runs of a sample are simply unioned."""
    checked = validate(records, run_table)
    return checked.filter(F.col("reason").isNull()).select(
        F.col("sample_accession").alias("sample"), "run", F.col("mate").cast("int"), "read_id", "record_no", "selected", "seq", "qual"
    )


def quarantine(records: DataFrame, run_table: DataFrame) -> DataFrame:
    """Invalid records with the first rule they break."""
    checked = validate(records, run_table)
    return checked.filter(F.col("reason").isNotNull()).select("path", "record_no", "header", "seq", "qual", "reason")
