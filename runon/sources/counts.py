"""Count tables with one column per sample, as other tools write them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_counts(spark: SparkSession, path: str, keys: Sequence[str], samples: Sequence[str] | None = None) -> DataFrame:
    """A tab-separated wide table as ``(*keys, sample, count)`` rows.

    The first columns are the region's and get the names ``keys``; the header names the
    others. A table without header needs ``samples``, its sample columns in order. A value of '.'
    is null. Positions become numbers; a count that isn't a whole number is an error.
    """
    table = spark.read.csv(path, sep="\t", header=samples is None, nullValue=".", enforceSchema=False)
    named = list(samples) if samples is not None else table.columns[len(keys) :]
    if len(table.columns) != len(keys) + len(named) or len(set(named)) < len(named):
        raise ValueError(f"{path} has {len(table.columns)} columns, not {len(keys)} for the region and one for each of {named}")
    table = table.toDF(*(f"k{k}" for k in range(len(keys))), *(f"s{k}" for k in range(len(named))))
    regions = [F.col(f"k{k}").cast("long" if name in ("start", "end") else "string").alias(name) for k, name in enumerate(keys)]
    counts = F.array(*(F.struct(F.lit(name).alias("sample"), F.col(f"s{k}").cast("long").alias("count")) for k, name in enumerate(named)))
    return table.select(*regions, F.inline(counts))
