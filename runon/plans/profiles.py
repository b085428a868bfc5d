"""Where run-on signal lies around transcription starts, and how alike samples are.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runon.operators import regions, samples
from runon.operators.intervals import overlap_join
from runon.operators.reads import TILE, reverse_complement, sequence_tiles
from runon.plans.counts import Normalisation, Selection
from runon.plans.reads import GENOME
from runon.plans.study import Study
from runon.plans.tracks import strand_runs
from runon.session import stored

SHARED = ("promoters", "bodies", "deserts", "long_gene_ends")
FLANK = 1000
#: Bases on each side of a pause site that are reported with it.
MOTIF = 10


def _start_sites(study: Study, bodies: DataFrame) -> DataFrame:
    """``bodies`` with ``site``, the first base of the transcript along its strand."""
    own = F.struct(F.col("start").alias("s"), F.col("end").alias("e")).alias("own")
    widened = regions.restore_transcripts(bodies.select("*", own), study.chrom_sizes)
    site = F.when(F.col("strand") == "+", F.col("start")).otherwise(F.col("end") - 1)
    return widened.withColumns({"site": site, "start": F.col("own.s"), "end": F.col("own.e")}).drop("own")


def _marks_near(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row per base of a run inside a window: ``pos``, with the columns of both. Windows are ``chrom, w_start, w_end``..."""
    met = overlap_join(runs, windows, ("start", "end"), ("w_start", "w_end"))
    bases = F.sequence(F.greatest("start", "w_start"), F.least("end", "w_end") - 1)
    return met.withColumn("pos", F.explode(bases))


def _along(strand: Column, distance: Column) -> Column:
    return F.when(strand == "+", distance).otherwise(-distance)


def metagene_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal around the start sites of active, isolated genes: per sample, strand and position from -1000 to 1000.

    ``marks`` sums the depth over genes; ``mean_signal`` divides it by their number and the sample's
    factor. ``sense`` is true for signal on the gene's strand.
    """
    study = Study(spark, data_dir, share_counts=SHARED)
    genes = stored(_start_sites(study, Selection(study).kept.select("chrom", "start", "end", "strand")), "start-sites")
    windows = genes.select(
        "chrom", "site", F.col("strand").alias("gene_strand"), (F.col("site") - FLANK).alias("w_start"), (F.col("site") + FLANK + 1).alias("w_end")
    )
    # Only starts inside the genome have bins, so windows are cut at 0.
    marks = _marks_near(strand_runs(study), windows.withColumn("w_start", F.greatest("w_start", F.lit(0))))
    found = marks.groupBy(
        "sample",
        (F.col("strand") == F.col("gene_strand")).alias("sense"),
        _along(F.col("gene_strand"), F.col("pos") - F.col("site")).cast("int").alias("position"),
    ).agg(F.sum("depth").alias("marks"))
    grid = spark.range(1).select(F.explode(study.samples).alias("sample"))
    grid = grid.withColumn("sense", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("position", F.explode(F.sequence(F.lit(-FLANK), F.lit(FLANK))))
    factors = Normalisation.of_study(study).model_factors().select("sample", "size_factor")
    every = grid.join(found, ["sample", "sense", "position"], "left").fillna(0, ["marks"]).join(F.broadcast(factors), "sample", "left")
    mean = F.try_divide(F.col("marks").cast("double"), F.lit(genes.count())) / F.col("size_factor")
    return every.select("sample", "sense", "position", "marks", mean.alias("mean_signal"))


def pause_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base with most signal in each active, isolated gene's promoter, over all samples, and the sequence around it.

    Ties go to the base furthest upstream. ``site_offset`` is its distance from the start site along
    the strand. ``sequence`` reads along the strand; what isn't a known base is N.
    """
    study = Study(spark, data_dir, share_counts=SHARED)
    keys = ["chrom", "start", "end", "gene_id", "transcript_id", "strand"]
    genes = stored(_start_sites(study, Selection(study).kept.select(*keys)), "start-sites")
    transcripts = genes.withColumns({"row": F.struct(*keys), "start": F.col("site"), "end": F.col("site") + 1})
    windows = regions.promoters(transcripts, study.chrom_sizes, keep=("row",)).select(
        "chrom", F.col("start").alias("w_start"), F.col("end").alias("w_end"), F.col("strand").alias("gene_strand"), "row"
    )
    marks = _marks_near(strand_runs(study), windows).where("strand = gene_strand").groupBy("row", "pos").agg(F.sum("depth").alias("marks"))
    upstream = -_along(F.col("row.strand"), F.col("pos"))
    best = marks.groupBy("row").agg(
        F.max_by(F.struct("pos", "marks"), F.struct("marks", upstream)).alias("best"), F.sum("marks").alias("promoter_marks")
    )
    sites = best.select(F.col("row.*"), F.col("best.pos").alias("peak"), F.col("best.marks").alias("marks"), "promoter_marks")
    found = genes.join(sites, keys, "left").fillna(0, ["marks", "promoter_marks"])

    genome = study.table("ref_sequences").where(F.col("path") == GENOME)
    tiles = sequence_tiles(genome, ["contig"], overlap=2 * MOTIF + 1).select(F.col("contig").alias("chrom"), "tile", "offset", "text")
    first = F.greatest(F.col("peak") - MOTIF, F.lit(0))
    placed = found.withColumn("tile", F.floor(first / TILE).cast("long")).join(tiles, ["chrom", "tile"], "left")
    there = F.substr("text", (first - F.col("offset") + 1).cast("int"), (F.col("peak") + MOTIF + 1 - first).cast("int"))
    missing = F.repeat(F.lit("N"), (MOTIF - F.col("peak") + first).cast("int"))
    around = F.regexp_replace(F.rpad(F.concat(missing, there), 2 * MOTIF + 1, "N"), "[^ACGT]", "N")
    motif = F.when(F.col("strand") == "-", reverse_complement(around)).otherwise(around)
    return placed.select(
        *keys,
        F.col("peak").alias("site"),
        _along(F.col("strand"), F.col("peak") - F.col("site")).alias("site_offset"),
        "marks",
        "promoter_marks",
        motif.alias("sequence"),
    )


def sample_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rank correlation of gene-body counts for every pair of samples.

    Ties share their mean rank. It is null where a sample has the same count everywhere.
    ``regions`` counts those with a read in either sample.
    """
    study = Study(spark, data_dir, share_counts=("promoters", "bodies"))
    counts = Selection(study).filtered_counts()
    return compared_samples(counts, study.samples, samples.derive_design(study.alignments))


def compared_samples(counts: DataFrame, names: Column, design: DataFrame) -> DataFrame:
    """See ``sample_similarity``. ``counts`` has every sample's count for every region (``chrom, start, end, gene_id, strand``).

    Each task sums the products of ranks over its regions for all pairs at once, so what is
    shuffled after that has one row per pair and task.
    """
    region = ["chrom", "start", "end", "gene_id", "strand"]
    by_count, alike = Window.partitionBy("sample").orderBy("count"), Window.partitionBy("sample", "count")
    middle = (F.count("*").over(Window.partitionBy("sample")) + 1) / 2
    rank = F.rank().over(by_count) + (F.count("*").over(alike) - 1) / 2 - middle
    ranked = counts.select(*region, "sample", "count", rank.alias("rank"))
    row = F.array_sort(F.collect_list(F.struct("sample", "rank", (F.col("count") > 0).cast("double").alias("seen"))))
    rows = ranked.groupBy(*region).agg(row.alias("r")).select("r.sample", "r.rank", "r.seen")

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order, total = None, 0
        for batch in batches:
            if len(batch):
                order = list(batch["sample"].iloc[0])
                x, seen = np.stack(batch["rank"].to_numpy()), np.stack(batch["seen"].to_numpy())
                total = total + np.stack([x.T @ x, len(seen) - (1 - seen).T @ (1 - seen)])
        if order:
            a, b = np.triu_indices(len(order))
            names = np.array(order, dtype=object)
            yield pd.DataFrame({"sample_a": names[a], "sample_b": names[b], "xy": total[0][a, b], "regions": total[1][a, b]})

    sums = rows.mapInPandas(products, "sample_a string, sample_b string, xy double, regions double")
    sums = stored(sums.groupBy("sample_a", "sample_b").agg(F.sum("xy").alias("xy"), F.sum("regions").cast("long").alias("regions")), "rank-products")
    own = sums.where("sample_a = sample_b")
    one = counts.sparkSession.range(1).select(F.explode(names).alias("sample_a"), names.alias("names"))
    pairs = one.select("sample_a", F.explode(F.filter("names", lambda s: s > F.col("sample_a"))).alias("sample_b"))
    for side in "ab":
        name = f"sample_{side}"
        pairs = pairs.join(own.select(F.col("sample_a").alias(name), F.col("xy").alias(f"xx_{side}")), name, "left")
        pairs = pairs.join(design.select(F.col("sample").alias(name), F.col("condition").alias(f"condition_{side}")), name, "left")
    correlation = F.try_divide(F.col("xy"), F.sqrt(F.col("xx_a") * F.col("xx_b")))
    return pairs.join(sums, ["sample_a", "sample_b"], "left").select(
        "sample_a",
        "sample_b",
        F.col("condition_a").eqNullSafe(F.col("condition_b")).alias("same_condition"),
        F.coalesce("regions", F.lit(0)).alias("regions"),
        F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )
