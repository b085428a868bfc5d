"""Count jobs against plain range-join SQL statements."""

import pytest

from compare import duck, sql_text
from runon.plans import counts as jobs
from runon.plans.study import Study


@pytest.mark.parametrize("broadcast,bin_size", [(True, 16384), (False, 16384), (True, 1000), (False, 250000)])
def test_overlap_join_independent_of_strategy_and_bin(spark, odd, broadcast, bin_size):
    from pyspark.sql import functions as F

    from runon.operators import intervals
    from runon.plans.study import Study
    from runon.sources.alignments import mapped_records

    study = Study(spark, odd)
    rec = mapped_records(study.alignments).select("sample", "qname", "chrom", "start", "end")
    genes = study.genes.select("chrom", F.col("start").alias("gs"), F.col("end").alias("ge"), "gene_id")
    got = intervals.overlap_join(rec, genes, ("start", "end"), ("gs", "ge"), bin_size=bin_size, broadcast_right=broadcast)
    expected = duck(odd, sql_text("overlap_join"))
    assert got.count() == len(expected)


def test_second_strand_library_gives_the_same_bodies(spark, data_root, tmp_path):
    # The same study with every read on the other strand: the inferred rule turns with it.
    source = data_root / "sf0.001"
    for table in ("annotation", "chrom_sizes"):
        (tmp_path / f"{table}.parquet").symlink_to(source / f"{table}.parquet")
    reads = spark.read.parquet(str(source / "alignments.parquet"))
    reads.selectExpr("* except (flag)", "if(rname = '*', flag, flag ^ 16) AS flag").write.parquet(str(tmp_path / "alignments.parquet"))
    results = []
    for folder in (source, tmp_path):
        study = Study(spark, str(folder), share_counts=True)
        bodies = jobs.Selection(study).filtered_counts().select("gene_id", "start", "sample", "count").collect()
        factors = jobs.Normalisation.of_study(study).model_factors().select("sample", "size_factor", "basis").collect()
        results.append((study.library_type, sorted(map(tuple, bodies)), sorted(map(tuple, factors))))
    assert [r[0] for r in results] == ["fr-firststrand", "fr-secondstrand"]
    assert results[0][1:] == results[1][1:] and results[0][1]
