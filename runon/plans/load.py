"""Filling a study folder from raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runon.functions.columns import cigar_ref_length
from runon.plans.reads import GENOME
from runon.sources.alignments import read_sam
from runon.sources.annotation import read_gtf
from runon.sources.bed import BED3, read_bed
from runon.sources.fasta import read_fasta
from runon.sources.fastq import read_fastq
from runon.sources.runs import read_run_table
from runon.sources.tables import read_table, table_path

#: Table, its reader, and the column that names a row's file or sample (None: the table is one source).
SOURCES = {
    "ref_sequences": (read_fasta, "path"),
    "fastq_reads": (read_fastq, "path"),
    "annotation": (read_gtf, None),
    "blacklist": (lambda spark, path: read_bed(spark, path, (*BED3, "reason")), None),
    "run_table": (read_run_table, None),
    "alignments": (read_sam, "sample"),
}


def _bases(table: str) -> Column:
    """Bases that a row of a table stands for."""
    return {
        "ref_sequences": F.length("seq"),
        "fastq_reads": F.length("seq"),
        "annotation": F.col("end") - F.col("start") + 1,
        "blacklist": F.col("end") - F.col("start"),
        "run_table": F.col("bases"),
        "alignments": F.coalesce(cigar_ref_length("cigar"), F.lit(0)),
    }[table].cast("long")


def load_study(spark: SparkSession, raw: str, study: str, genome: str = GENOME) -> DataFrame:
    """Load all raw files below a folder into a new study folder; returns what was loaded.

    The kind of a file follows from its ending: FASTA, FASTQ, GTF, BED (regions to mask), CSV (run
    table) or SAM. Each kind becomes one typed table, and the contig lengths of the file ``genome`` one more. Records that are
    malformed are left out and listed with their file and the reason in ``load_problems``.
    The result has one row per file, or per sample for alignments, or per table for the other
    three: ``(table_name, source, records, bases)``. Existing tables are not overwritten.
    """
    problems, reports = [], []
    for table, (reader, source) in SOURCES.items():
        found = reader(spark, raw)
        seen = Observation()
        checked = found.observe(seen, F.count_if(F.col("problem").isNotNull()).alias("bad"), F.count("*").alias("rows"))
        checked.where("problem IS NULL").drop("problem", "file").write.parquet(table_path(study, table))
        name = F.col(source) if source else F.lit(table)
        if seen.get["bad"]:  # only then are the files read again
            file = F.col(source or "file")
            problems.append(found.where("problem IS NOT NULL").select(F.lit(table).alias("table_name"), file.alias("file"), "problem"))
        if seen.get["rows"]:
            rows = read_table(spark, study, table)
            records = F.count_distinct("contig") if table == "ref_sequences" else F.count("*")
            counted = rows.groupBy(name.alias("source")).agg(records.alias("records"), F.sum(_bases(table)).alias("bases"))
            reports.append(counted.select(F.lit(table).alias("table_name"), "source", "records", "bases"))
    listed = spark.createDataFrame([], "table_name string, file string, problem string")
    reduce(DataFrame.union, problems, listed).write.parquet(table_path(study, "load_problems"))
    sizes = read_table(spark, study, "ref_sequences").where(F.col("path") == genome)
    sizes = sizes.groupBy(F.col("contig").alias("chrom")).agg(F.max(F.col("offset") + F.length("seq")).alias("size"))
    sizes.write.parquet(table_path(study, "chrom_sizes"))
    empty = spark.createDataFrame([], "table_name string, source string, records long, bases long")
    return reduce(DataFrame.union, reports, empty)
