"""Size factors from long-gene ends above desert background, and normalised counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_END_KEYS = ["chrom", "start", "end", "gene_id", "strand"]


def background_cutoff(desert_counts: DataFrame, samples: Column, factor: float = 10.0) -> DataFrame:
    """Per sample, the unweighted mean over deserts of ``factor * count / length``.

    Deserts of non-positive length are skipped; a sample with none left gets null.
    """
    density = desert_counts.filter(F.col("end") > F.col("start")).select(
        "sample", (F.lit(factor) * F.col("count") / (F.col("end") - F.col("start"))).alias("_d")
    )
    per_sample = density.groupBy("sample").agg(F.avg("_d").alias("cutoff"))
    every = desert_counts.sparkSession.range(1).select(F.explode(samples).alias("sample"))
    return every.join(per_sample, "sample", "left").select("sample", F.col("cutoff").cast("double"))


def expressed_long_genes(long_end_counts: DataFrame, cutoffs: DataFrame, rule: str = "all") -> DataFrame:
    """Long-gene ends whose density ``count / length`` exceeds the sample's cutoff.

    ``rule='all'`` needs every sample above its cutoff (a null cutoff fails),
    ``'any'`` at least one.
    """
    joined = long_end_counts.join(cutoffs, "sample", "left")
    length = F.col("end") - F.col("start")
    above = F.coalesce(
        F.when(length > 0, F.col("count") / length > F.col("cutoff")), F.lit(False)
    )
    agg = F.bool_and(above) if rule == "all" else F.bool_or(above)
    if rule not in ("all", "any"):
        raise ValueError(f"unknown rule {rule!r}")
    return joined.groupBy(*LONG_END_KEYS).agg(agg.alias("_keep")).filter("_keep").drop("_keep")


def size_factors(long_end_counts: DataFrame, expressed: DataFrame, samples: Column) -> DataFrame:
    """``(sample, total, size_factor, basis, model_factor)``: scale of each sample, from reads in long-gene ends.

    ``size_factor`` is the sample's total over the expressed ends divided by the mean total (not
    median-of-ratios), null if no end is expressed. ``model_factor`` is the factor that tests use:
    the same, or else the total over all long-gene ends divided by its mean, null if there are no
    reads at all. ``basis`` says which: 'expressed', 'all_long_ends' or null.
    """
    kept = expressed.select(*LONG_END_KEYS, F.lit(True).alias("_kept")).distinct()
    marked = long_end_counts.join(kept, LONG_END_KEYS, "left")
    totals = marked.groupBy("sample").agg(F.sum(F.when(F.col("_kept"), F.col("count"))).alias("total"), F.sum("count").alias("_all"))
    every = long_end_counts.sparkSession.range(1).select(F.explode(samples).alias("sample"))
    totals = every.join(totals, "sample", "left").fillna(0, ["total", "_all"])
    means = totals.agg(F.struct(F.avg("total").alias("total"), F.avg("_all").alias("all"))).scalar()
    strict = F.try_divide(F.col("total").cast("double"), means["total"])
    every_end = F.try_divide(F.col("_all").cast("double"), means["all"])
    basis = F.when(strict.isNotNull(), "expressed").when(every_end.isNotNull(), "all_long_ends")
    return totals.select(
        "sample",
        F.col("total").cast("long"),
        strict.alias("size_factor"),
        basis.alias("basis"),
        F.coalesce(strict, every_end).alias("model_factor"),
    )


def normalize_counts(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """``count / size_factor`` per gene and sample, with the gene's mean and sample variance."""
    joined = counts.join(factors.select("sample", "size_factor"), "sample", "left")
    normalized = F.when(F.col("size_factor") != 0, F.col("count") / F.col("size_factor"))
    w = Window.partitionBy("gene_id")
    out = joined.select("gene_id", "sample", "count", normalized.alias("normalized"))
    return out.withColumn("base_mean", F.avg("normalized").over(w)).withColumn(
        "variance", F.var_samp("normalized").over(w)
    )
