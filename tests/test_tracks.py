"""Coverage and record-report jobs against plain SQL statements."""

import re

import pytest

from compare import assert_same, duck, sql_text
from runon.operators import coverage
from runon.operators.intervals import spread
from runon.plans import analysis, tracks

TRACK_JOBS = ["raw_coverage", "coverage_tracks", "five_prime_tracks", "exclude_blacklist", "unmapped_pairs", "alignment_summary"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_derive_design_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(analysis.derive_design(spark, data_dir), duck(data_dir, sql_text("derive_design")))


def test_coverage_area_equals_record_lengths(spark, sf001):
    from pyspark.sql import functions as F

    from runon.plans.study import Study
    from runon.sources.alignments import mapped_records

    runs = tracks.raw_coverage(spark, sf001)
    area = runs.groupBy("sample").agg(F.sum((F.col("end") - F.col("start")) * F.col("depth")).alias("a"))
    lengths = mapped_records(Study(spark, sf001).alignments).groupBy("sample").agg(
        F.sum(F.col("end") - F.col("start")).alias("a")
    )
    assert sorted(area.collect()) == sorted(lengths.collect())


def test_rows_are_dealt_out_before_tasks_group_them(spark, sf001):
    assert spread(spark.range(100_000), "id", rows=1000).rdd.getNumPartitions() == 100
    for job, keys in {"alignment_summary": "sample, qname", "coverage_tracks": "sample, chrom, tile", "strand_tracks": "sample, strand, chrom, tile"}.items():
        plan = getattr(tracks, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        dealt = [re.sub(r"#\d+L?", "", line) for line in plan.splitlines() if "RepartitionByExpression" in line]
        assert any(f"[{keys}]" in line for line in dealt), (job, dealt)


def test_intervals_are_dealt_out_whole(spark, monkeypatch):
    rows = [("s", "c", 10 * k, 10 * k + 15) for k in range(50)] + [("s", "c", 990, 1010), ("s", "c", 950, 1000), ("s", "c", 1000, 3500)]
    dealt = []
    monkeypatch.setattr(coverage, "spread", lambda df, *keys, **options: dealt.append(df.count()) or spread(df, *keys, **options))
    runs = coverage.depth_runs(spark.createDataFrame(rows, "sample string, chrom string, start long, end long"), tile=1000).collect()
    assert dealt == [len(rows) + 3]  # only those with ends in two tiles go to both
    got = {at: r.depth for r in runs for at in range(r.start, r.end)}
    expected = [sum(start <= at < end for *_, start, end in rows) for at in range(3600)]
    assert [got.get(at, 0) for at in range(3600)] == expected
