"""Run metadata from comma-separated text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.sources.lines import files_in, relative_name

RUN_COLUMNS = {
    **dict.fromkeys(
        ("run", "sample_accession", "library_layout", "organism", "study", "source_name", "cell_line", "treatment",
         "time_point", "replicate", "sample_title"),
        "string",
    ),
    "spots": "long", "bases": "long", "release_date": "timestamp_ntz", "row_order": "long",
}

_EMPTY = "\x01"  # tells quoted empty fields from missing ones


def read_run_table(spark: SparkSession, path: str, names: str = "*.csv") -> DataFrame:
    """One row per line of the run table, columns matched by name; those that the file lacks are null.

    Quoted fields may hold commas, quotes (doubled) and line breaks. An unquoted empty field is
    null, a quoted one is empty text. Lines without a run, or with text where a number or time
    belongs, come back with a ``problem``.
    """
    csv = files_in(spark, path, names).options(header=True, multiLine=True, escape='"', lineSep="\n", emptyValue=_EMPTY)
    if files_in(spark, path, names).format("binaryFile").load(path).select("path").isEmpty():
        csv = csv.schema("run string")  # no file, no header
    files = csv.csv(path)  # reads the header only
    raw = {c: F.replace(F.col(f"`{c}`"), F.lit(_EMPTY), F.lit("")) if c in files.columns else F.lit(None).cast("string") for c in RUN_COLUMNS}
    typed = {c: raw[c] if kind == "string" else raw[c].try_cast(kind) for c, kind in RUN_COLUMNS.items()}
    problem = F.when(F.coalesce(F.trim(raw["run"]), F.lit("")) == "", "line without run")
    for c, kind in RUN_COLUMNS.items():
        if kind != "string":
            problem = problem.when((raw[c] != "") & typed[c].isNull(), F.concat(F.lit(f"{c} of "), raw["run"], F.lit(": "), raw[c]))
    return files.select(
        relative_name(spark, path, F.col("_metadata.file_path")).alias("file"),
        *(v.alias(c) for c, v in typed.items()),
        problem.alias("problem"),
    )
