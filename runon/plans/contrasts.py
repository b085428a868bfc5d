"""Tests of every pair of conditions, starting from count files."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.operators import model, samples
from runon.plans.analysis import CONTROL, Analysis
from runon.plans.counts import Normalisation
from runon.session import stored
from runon.sources.counts import read_counts

DESERT_KEYS = ("chrom", "start", "end")
GENE_KEYS = (*DESERT_KEYS, "gene_id", "score", "strand")


def condition_pairs(conditions: Sequence[str], control: str = CONTROL) -> list[tuple[str, str]]:
    """Every pair of conditions once, as (case, control): the usual control if it is one of them, else the first by name."""
    return [(b, a) if b != control else (a, b) for a, b in combinations(sorted(conditions), 2)]


def compare_count_files(
    spark: SparkSession,
    folder: str,
    exclude: Sequence[str] = (),
    pairs: Sequence[tuple[str, str]] | None = None,
    sample_names: Sequence[str] | None = None,
) -> DataFrame:
    """Differential transcription between pairs of conditions: a row per pair and gene.

    The folder holds three wide count tables: ``deserts`` and ``long_gene_ends`` give the
    samples' factors, ``filtered_bodies`` is tested. Their sample columns may differ in order.
    One model is fitted over all samples but the excluded ones, and every pair (case, control) is
    tested from it. ``sample_names`` is for tables without header.
    """

    def table(name: str, keys: Sequence[str]) -> DataFrame:
        return stored(read_counts(spark, os.path.join(folder, name), keys, sample_names), name)

    deserts, ends, bodies = table("deserts", DESERT_KEYS), table("long_gene_ends", GENE_KEYS), table("filtered_bodies", GENE_KEYS)
    names = F.array_sort(F.collect_set("sample"))
    counted = ends.agg(names.alias("s")).union(bodies.agg(names)).union(deserts.agg(names)).collect()
    if len({tuple(r["s"]) for r in counted if r["s"]}) > 1:
        raise ValueError("the count tables have different samples")
    every = max((r["s"] for r in counted), key=len)
    norm = Normalisation(deserts, ends, F.array(*map(F.lit, every)).cast("array<string>"), exclude=tuple(exclude))
    design = samples.derive_design(spark.createDataFrame([(s,) for s in every], "sample string"))
    known = {r["condition"] for r in design.where(~F.col("sample").isin(*exclude)).select("condition").distinct().collect()}
    reference = CONTROL if CONTROL in known else min(known)
    analysis = Analysis(counts=bodies, design=design, norm=norm, control=reference)
    return analysis.compared(list(pairs) if pairs is not None else condition_pairs(analysis.conditions()))


def write_contrasts(results: DataFrame, out: str) -> None:
    """Results, MA table and regulation summary of each pair, in a folder per pair."""
    pair = ["case_condition", "control_condition"]
    tables = {"results": results, "ma_table": model.ma_table(results, by=pair), "regulation_summary": model.regulation_summary(results, by=pair)}
    for name, table in tables.items():
        table.write.partitionBy(*pair).parquet(os.path.join(out, name))
