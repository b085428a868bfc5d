"""Region sets derived from the annotation: genes, transcripts, promoters,
gene bodies, long-gene ends, gene deserts and density windows.

All outputs are 0-based half-open. Strand-dependent recipes emit nothing for
a strand other than '+' or '-'.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runon.operators.intervals import merge_intervals, nearest_candidates, slop
from runon.sources.annotation import attribute



def _plus():
    return F.col("strand") == "+"


def _stranded():
    return F.col("strand").isin("+", "-")


def gene_regions(annotation: DataFrame, drop_prefix: str | None = "H") -> DataFrame:
    """Gene features as BED6 (``chrom, start, end, gene_id, score, strand``).

    Contigs whose name starts with ``drop_prefix`` (patches and alternate
    haplotypes) are dropped; the rule applies to genes only.
    """
    genes = annotation.filter(F.col("feature") == "gene")
    if drop_prefix:
        genes = genes.filter(~F.col("seqname").startswith(drop_prefix))
    return genes.select(
        F.col("seqname").alias("chrom"),
        (F.col("start") - 1).cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        attribute("attributes", "gene_id").alias("gene_id"),
        F.lit(None).cast("double").alias("score"),
        "strand",
    )


def transcript_regions(annotation: DataFrame) -> DataFrame:
    """Transcript features with gene and transcript ids, on every contig."""
    return annotation.filter(F.col("feature") == "transcript").select(
        F.col("seqname").alias("chrom"),
        (F.col("start") - 1).cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        attribute("attributes", "gene_id").alias("gene_id"),
        attribute("attributes", "transcript_id").alias("transcript_id"),
        "strand",
    )


def promoters(
    transcripts: DataFrame, sizes: DataFrame | None, half_width: int = 250, keep: Sequence[str] = ()
) -> DataFrame:
    """The transcription start base widened by ``half_width`` each way, clamped to the contig.

    ``keep`` names further columns to carry along.
    """
    tss = F.when(_plus(), F.col("start")).otherwise(F.col("end") - 1)
    windows = transcripts.filter(_stranded()).withColumn("_tss", tss).select(
        "chrom",
        (F.col("_tss") - half_width).alias("start"),
        (F.col("_tss") + half_width + 1).alias("end"),
        "gene_id",
        "transcript_id",
        "strand",
        *keep,
    )
    return slop(windows, sizes, 0, 0, stranded=False)


def gene_bodies(
    transcripts: DataFrame, tss_shift: int = 2500, tes_shift: int = 500, min_length: int = 5000
) -> DataFrame:
    """Transcript bodies of at least ``min_length`` bases without the start and end zones."""
    long_enough = transcripts.filter(_stranded() & ((F.col("end") - F.col("start")) >= min_length))
    return long_enough.select(
        "chrom",
        F.when(_plus(), F.col("start") + tss_shift).otherwise(F.col("start") + tes_shift).alias("start"),
        F.when(_plus(), F.col("end") - tes_shift).otherwise(F.col("end") - tss_shift).alias("end"),
        "gene_id",
        "transcript_id",
        "strand",
    )


def affected_length(treatment_min: float) -> int:
    """Bases newly transcribed during treatment: 6,000 per minute."""
    return int(6000 * treatment_min)


def long_gene_threshold(treatment_min: float) -> int:
    """Smallest gene length that still has an unaffected far end: L rounded up to 100 kb."""
    return int(math.ceil(affected_length(treatment_min) / 1e5) * 100_000)


def long_gene_ends(
    genes: DataFrame, treatment_min: float = 10, threshold: int | None = None, margin: int = 10_000
) -> DataFrame:
    """Far ends of long genes, beyond the reach of newly started polymerase.

    '+': ``[s + L + margin, e - margin)``; '-': ``[s + margin, e - L - margin)``.
    Empty results are dropped.
    """
    reach = affected_length(treatment_min)
    t = threshold if threshold is not None else long_gene_threshold(treatment_min)
    longs = genes.filter(_stranded() & ((F.col("end") - F.col("start")) >= t))
    ends = longs.select(
        "chrom",
        F.when(_plus(), F.col("start") + reach + margin).otherwise(F.col("start") + margin).alias("start"),
        F.when(_plus(), F.col("end") - margin).otherwise(F.col("end") - reach - margin).alias("end"),
        "gene_id",
        "score",
        "strand",
    )
    return ends.filter(F.col("end") > F.col("start"))


def density_windows(genes: DataFrame, min_length: int = 2500, offset: int = 1000, width: int = 23_000) -> DataFrame:
    """Windows near the start of genes longer than ``min_length``.

    '+': ``[s + 1000, min(s + 24000, e - 1000))``; '-': ``[max(e - 24000, s + 1000), e - 1000)``.
    """
    reach = offset + width
    longer = genes.filter(_stranded() & ((F.col("end") - F.col("start")) > min_length))
    return longer.select(
        "chrom",
        F.when(_plus(), F.col("start") + offset)
        .otherwise(F.greatest(F.col("end") - reach, F.col("start") + offset))
        .alias("start"),
        F.when(_plus(), F.least(F.col("start") + reach, F.col("end") - offset))
        .otherwise(F.col("end") - offset)
        .alias("end"),
        "gene_id",
        "score",
        "strand",
    )


def gene_deserts(genes: DataFrame, min_gap: int = 1_000_000, margin: int = 10_000) -> DataFrame:
    """Gene-free stretches beside genes whose nearest other gene is over ``min_gap`` away.

    For each stranded gene and side, ``d`` is the distance to the nearest
    other gene on that side (gap + 1; 0 when another gene shares a base,
    which blocks both sides). The trimmed gaps are merged.
    """
    near = nearest_by_side(genes)
    right = near.filter(F.col("right_d") > min_gap).select(
        "chrom", (F.col("end") + margin).alias("start"), (F.col("end") + F.col("right_d") - margin).alias("end")
    )
    left = near.filter(F.col("left_d") > min_gap).select(
        "chrom", (F.col("start") - F.col("left_d") + margin).alias("start"), (F.col("start") - margin).alias("end")
    )
    return merge_intervals(right.unionByName(left))


def nearest_by_side(genes: DataFrame) -> DataFrame:
    """Per stranded gene, unsigned distance to the nearest other gene on each side.

    Overlapping other genes put 0 on both sides; a side with no gene is null.
    """
    keyed = genes.select("chrom", "start", "end", "gene_id", "strand")
    found = nearest_candidates(keyed.filter(_stranded()), keyed)
    sides = found.groupBy("chrom", "start", "end", "gene_id").agg(
        F.max(F.when(F.col("_side") == "overlap", 1).otherwise(0)).alias("_overlap"),
        F.min(F.when(F.col("_side") == "right", F.col("_dist"))).alias("_right"),
        F.min(F.when(F.col("_side") == "left", F.col("_dist"))).alias("_left"),
    )
    stranded = genes.filter(_stranded()).select("chrom", "start", "end", "gene_id").distinct()
    joined = stranded.join(sides, ["chrom", "start", "end", "gene_id"], "left")
    return joined.select(
        "chrom",
        "start",
        "end",
        "gene_id",
        F.when(F.col("_overlap") == 1, F.lit(0)).otherwise(F.col("_right")).alias("right_d"),
        F.when(F.col("_overlap") == 1, F.lit(0)).otherwise(F.col("_left")).alias("left_d"),
    )


def restore_transcripts(bodies: DataFrame, sizes: DataFrame | None, tss_shift: int = 2500, tes_shift: int = 500) -> DataFrame:
    """Widen gene bodies back to their transcripts (stranded), clamped to the contig."""
    return slop(bodies, sizes, tss_shift, tes_shift, stranded=True)
