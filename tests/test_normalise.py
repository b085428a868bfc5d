"""Size factors on totals that can be checked by hand."""

from pyspark.sql import functions as F

from runon.operators import normalise


def factors(spark, totals, expressed):
    ends = [("chr1", 0, 100, gene, "+", s, n) for gene, counts in totals.items() for s, n in zip("ab", counts)]
    ends = spark.createDataFrame(ends, "chrom string, start long, end long, gene_id string, strand string, sample string, count long")
    kept = ends.where(F.col("gene_id").isin(*expressed)) if expressed else ends.where("false")
    got = normalise.size_factors(ends, kept, F.array(F.lit("a"), F.lit("b"))).collect()
    return {r.sample: (r.total, r.size_factor and round(r.size_factor, 6), r.basis, r.model_factor and round(r.model_factor, 6)) for r in got}


def test_from_expressed_ends(spark):
    got = factors(spark, {"g": [100, 1000], "h": [300, 400], "low": [5, 0]}, ["g", "h"])
    assert got == {"a": (400, 0.444444, "expressed", 0.444444), "b": (1400, 1.555556, "expressed", 1.555556)}


def test_from_all_ends_when_none_is_expressed(spark):
    assert factors(spark, {"g": [20, 4], "h": [10, 6]}, []) == {"a": (0, None, "all_long_ends", 1.5), "b": (0, None, "all_long_ends", 0.5)}


def test_no_reads_no_factor(spark):
    assert factors(spark, {"g": [0, 0]}, []) == {"a": (0, None, None, None), "b": (0, None, None, None)}
