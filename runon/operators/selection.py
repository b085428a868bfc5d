"""Choosing one active transcript per gene and its isolated gene body."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runon.operators.intervals import closest
from runon.operators.regions import restore_transcripts

PROMOTER_KEYS = ["chrom", "start", "end", "gene_id", "transcript_id", "strand"]


def rpm(promoter_counts: DataFrame) -> DataFrame:
    """Reads per million, scaled by each sample's total over promoter rows.

    A window shared by several transcripts adds to the total once per row.
    A zero total gives null.
    """
    totals = promoter_counts.groupBy("sample").agg(F.sum("count").alias("_total"))
    joined = promoter_counts.join(totals, "sample")
    return joined.select(
        *PROMOTER_KEYS,
        "sample",
        F.try_divide(F.col("count").cast("double"), F.col("_total") / F.lit(1e6)).alias("rpm"),
    )


def mean_over_samples(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Mean of the non-null ``value`` per key, summed in sample order.

    Summing a sample-sorted array makes equal vectors give bit-identical
    means regardless of how rows were partitioned.
    """
    grouped = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("sample", F.col(value).alias("v")))).alias("_vals")
    )
    vals = F.filter(F.transform("_vals", lambda x: x["v"]), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return grouped.select(*keys, F.when(F.size(vals) > 0, total / F.size(vals)).alias(out))


def active_promoters(promoter_rpm: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Promoter rows whose mean RPM over samples is strictly above ``threshold``."""
    means = mean_over_samples(promoter_rpm, PROMOTER_KEYS, "rpm", "mean_rpm")
    return means.filter(F.col("mean_rpm") > threshold)


def top_transcript(active: DataFrame) -> DataFrame:
    """One transcript per gene: highest mean RPM, then most downstream start, then transcript id."""
    downstream = F.when(F.col("strand") == "+", -F.col("start")).otherwise(F.col("end"))
    w = Window.partitionBy("gene_id").orderBy(F.col("mean_rpm").desc(), downstream, F.col("transcript_id"))
    return (
        active.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("gene_id", "transcript_id", "strand", "mean_rpm")
    )


def select_bodies(body_counts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Body counts of the chosen transcripts; a chosen transcript without a body drops its gene."""
    return body_counts.join(chosen.select("transcript_id").distinct(), "transcript_id", "left_semi")


def unselected_genes(genes: DataFrame, selected: DataFrame) -> DataFrame:
    """Genes whose id has no selected body; the neighbours the distance filter compares with."""
    return genes.join(selected.select("gene_id").distinct(), "gene_id", "left_anti").select(genes.columns)


def neighbour_filter(
    selected: DataFrame,
    unselected: DataFrame,
    sizes: DataFrame | None,
    distance: int = 1000,
    mode: str = "isolated",
) -> DataFrame:
    """Selected bodies whose transcript lies more than ``distance`` from the nearest unselected gene.

    Bodies are widened back to their transcripts, the nearest unselected
    genes (other id, ties kept) are found, and the body is kept when no
    neighbour exists or, in mode 'isolated', the nearest is farther than
    ``distance``; mode 'legacy' keeps a body when a nearest signed distance
    is above ``-distance``.
    """
    bodies = selected.select(*PROMOTER_KEYS).distinct()
    widened = restore_transcripts(
        bodies.withColumn("body_start", F.col("start")).withColumn("body_end", F.col("end")), sizes
    )
    near = closest(widened, unselected.select("chrom", "start", "end", "gene_id"))
    if mode == "isolated":
        passing = F.abs(F.col("distance")) > distance
    elif mode == "legacy":
        passing = F.col("distance") > -distance
    else:
        raise ValueError(f"unknown mode {mode!r}")
    summary = near.groupBy("chrom", "body_start", "body_end", "gene_id", "transcript_id", "strand").agg(
        F.min(F.abs(F.col("distance"))).alias("nearest_distance"),
        F.max(F.when(F.col("distance").isNull() | passing, 1).otherwise(0)).alias("_keep"),
    )
    return summary.filter(F.col("_keep") == 1).select(
        "chrom",
        F.col("body_start").alias("start"),
        F.col("body_end").alias("end"),
        "gene_id",
        "transcript_id",
        "strand",
        F.col("nearest_distance").cast("long").alias("nearest_distance"),
    )


def selection_funnel(active: DataFrame, promoters: DataFrame, selected: DataFrame, bodies: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows kept after the RPM threshold, best-transcript choice and distance filter."""
    def stage(name: str, kept_df: DataFrame, total_df: DataFrame) -> DataFrame:
        total = total_df.agg(F.count(F.lit(1))).scalar()
        return kept_df.agg(F.count(F.lit(1)).alias("kept")).select(
            F.lit(name).alias("stage"), "kept", total.alias("total")
        )

    out = (
        stage("rpm", active, promoters)
        .unionByName(stage("best_transcript", selected.select(*PROMOTER_KEYS).distinct(), bodies))
        .unionByName(stage("distance", kept, bodies))
    )
    return out.withColumn("pct", F.try_divide(100.0 * F.col("kept"), F.col("total")).cast("double"))
