"""Lines of text files, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def files_in(spark: SparkSession, path: str, names: str):
    """Reader of the files below a folder whose names match a pattern, or of one file."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names)


def relative_name(spark: SparkSession, path: str, file: Column) -> Column:
    """A file's path below the folder ``path``; its base name if ``path`` is the file itself."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/")
    name = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    below = F.substring(name, F.instr(name, root + "/") + F.lit(len(root) + 1), F.length(name))
    return F.when(F.contains(name, F.lit(root + "/")), below).otherwise(F.regexp_extract(name, "[^/]*$", 0))


def text_lines(spark: SparkSession, path: str, names: str) -> DataFrame:
    """``(file, block, value)``: lines in file order within each partition.

    ``block`` is the byte at which the part of the file begins that one task reads;
    packed files that cannot be split have one. Carriage returns at line ends are dropped.
    """
    lines = files_in(spark, path, names).option("lineSep", "\n").text(path)
    return lines.select(
        relative_name(spark, path, F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("value"),
    )


def line_problem(reason: str, line: Column | str = "value") -> Column:
    """Why a line was not loaded, with its beginning."""
    return F.concat(F.lit(f"{reason}: "), F.substring(line, 1, 200))
