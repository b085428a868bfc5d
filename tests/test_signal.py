"""Tracks per strand, pausing, stored regions and read distributions, against direct counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck, sql_text
from runon.operators import coverage, intervals, reads
from runon.plans import counts, profiles, tracks
from runon.plans.study import Study
from runon.sources.alignments import parse_alignments, read_region, write_sorted_alignments


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_strand_tracks_mark_every_record_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = duck(data_dir, sql_text("exclude_blacklist"))
    records = records[records["flag"] & 128 == 0]
    turned = {"+": "-", "-": "+"} if Study(spark, data_dir).library_type == "fr-firststrand" else {"+": "+", "-": "-"}
    at = records["start"].where(records["strand"] == "+", records["end"] - 1)
    want = Counter(zip(records["sample"], records["strand"].map(turned), records["chrom"], at))
    factors = {r.sample: r.model_factor for r in counts.size_factors(spark, data_dir).collect()}
    got, ends = Counter(), set()
    for r in tracks.strand_tracks(spark, data_dir).collect():
        got.update({(r.sample, r.strand, r.chrom, k): r.depth for k in range(r.start, r.end)})
        ends.add((r.sample, r.strand, r.chrom, r.end, r.depth))
        assert (r.sample, r.strand, r.chrom, r.start, r.depth) not in ends or r.start == r.end
        assert abs(r.signal - r.depth / factors[r.sample]) < 1e-9
    assert got == want


def test_depths_of_two_strands(spark):
    rows = [("a", "chr1", 10, 40, "+"), ("a", "chr1", 10, 30, "+"), ("a", "chr1", 0, 12, "-")]
    marks = coverage.five_prime_marks(spark.createDataFrame(rows, "sample string, chrom string, start long, end long, strand string"))
    runs = coverage.depth_runs(marks, by=("sample", "strand")).select("strand", "start", "end", "depth").collect()
    assert sorted(map(tuple, runs)) == [("+", 10, 11, 2), ("-", 11, 12, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pausing_index_counts_promoter_and_body(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    study = Study(spark, data_dir)
    opposite = study.library_type == "fr-firststrand"
    records = study.counted.select("sample", "chrom", "start", "end", "strand").toPandas()
    sizes = {r.chrom: r.size for r in study.chrom_sizes.collect()}
    samples = set(study.alignments.toPandas()["sample"])
    kept = {(r.chrom, r.start, r.end, r.gene_id, r.transcript_id, r.strand) for r in counts.neighbour_filter(spark, data_dir).collect()}
    got = counts.pausing_index(spark, data_dir).collect()
    assert {tuple(r)[:7] for r in got} == {(*k, s) for k in kept for s in samples} and len(got) == len(kept) * len(samples)
    for r in got[:200]:
        start = max(r.start - 2500, 0) if r.strand == "+" else min(r.end + 2500, sizes[r.chrom]) - 1
        low, high = max(start - 250, 0), min(start + 251, sizes[r.chrom])
        own = records[(records["sample"] == r.sample) & (records["chrom"] == r.chrom) & ((records["strand"] != r.strand) == opposite)]
        promoter = ((own["start"] < high) & (own["end"] > low)).sum()
        body = ((own["start"] < r.end) & (own["end"] > r.start)).sum()
        assert (r.promoter_count, r.body_count) == (promoter, body)
        want = promoter / (high - low) / (body / (r.end - r.start)) if body else None
        assert r.pausing_index == pytest.approx(want)


def test_piled_up_reads_are_split_and_counted(spark, monkeypatch):
    monkeypatch.setattr(intervals, "BIN_ROWS", 7)
    left = [("chr1", 100, 150, s) for s in "+-" for _ in range(300)] + [("chr1", 90 + k, 110 + k, "+") for k in range(60)]
    right = [("chr1", 0, 105, "+", "a"), ("chr1", 120, 121, "-", "b"), ("chr1", 149, 40_000, "-", "c"), ("chr2", 0, 500, "+", "d")]
    a = spark.createDataFrame(left, "chrom string, start long, end long, strand string")
    b = spark.createDataFrame(right, "chrom string, r_start long, r_end long, r_strand string, name string")
    for rule in ("any", "same", "opposite"):
        want = Counter(
            (s, e, d, n) for c, s, e, d in left for rc, rs, re, rd, n in right
            if c == rc and s < re and rs < e and (rule == "any" or (d == rd) == (rule == "same"))
        )
        rows = intervals.overlap_join(a, b, broadcast_right=False, strand=rule).select("start", "end", "strand", "name").collect()
        assert Counter(map(tuple, rows)) == want
        folded = intervals.overlap_join(a, b, broadcast_right=False, strand=rule, weight="n")
        assert {tuple(r)[:4]: r.n for r in folded.groupBy("start", "end", "strand", "name").agg(F.sum("n").alias("n")).collect()} == want


def test_mask_removes_what_it_touches(spark):
    mask = [("chr1", 100, 200), ("chr1", 150, 300), ("chr1", 10**6, 10**6 + 5), ("chr2", 0, 1), ("chr1", 50, 50)]
    records = [("chr1", -1, 101), ("chr1", 0, 100), ("chr1", 300, 10**6), ("chr1", 299, 310), ("chr1", 400, 10**6 + 1), ("chr1", 10**6 + 5, 10**7)]
    records += [("chr1", 150, 150), ("chr2", 1, 9), ("chr2", 0, 9), ("chr3", 0, 9), ("chr1", 49, 51)]
    got = coverage.exclude_overlapping(
        spark.createDataFrame(records, "chrom string, start long, end long"), spark.createDataFrame(mask, "chrom string, start long, end long")
    )
    want = [r for r in records if r[1] == r[2] or not any(r[0] == c and r[1] < e and s < r[2] for c, s, e in mask if s < e)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_region_reads_only_the_files_it_needs(spark, odd, tmp_path):
    parsed = parse_alignments(spark.read.parquet(odd + "/alignments.parquet"))
    path = str(tmp_path / "store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_sorted_alignments(parsed, path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(path + "/mapped").count() + spark.read.parquet(path + "/unmapped").count() == parsed.count()
    every = len(spark.read.parquet(path + "/mapped").inputFiles())
    busiest = parsed.where("chrom IS NOT NULL").groupBy("chrom").count().orderBy(F.desc("count")).first().chrom
    middle = parsed.where(F.col("chrom") == busiest).agg(F.median("start").cast("long")).first()[0]
    for chrom, start, end in ((busiest, middle, middle + 300), (busiest, 10**9, 10**9 + 1), ("none", 0, 9)):
        found = read_region(spark, path, chrom, start, end)
        want = parsed.where((F.col("chrom") == chrom) & (F.col("start") < end) & (F.col("end") > start))
        columns = parsed.columns
        assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
        assert len(found.inputFiles()) <= 3 < every


def test_read_distributions(spark):
    rows = [("a", 1, "ACGT"), ("a", 1, "acgt"), ("a", 1, "GGN"), ("a", 2, "AAAAAAAG"), ("b", 0, "C")]
    got = reads.read_distributions(spark.createDataFrame(rows, "sample string, mate int, seq string"))
    assert sorted(tuple(r)[1:] for r in got.where("sample = 'a'").collect()) == [
        (1, "copies", 1, 1), (1, "copies", 2, 2), (1, "gc_percent", 50, 2), (1, "gc_percent", 67, 1), (1, "length", 3, 1), (1, "length", 4, 2),
        (2, "copies", 1, 1), (2, "gc_percent", 13, 1), (2, "length", 8, 1),
    ]


def direct_marks(data_dir, turned):
    """Marked bases by the masked records, one by one."""
    records = duck(data_dir, sql_text("exclude_blacklist"))
    records = records[records["flag"] & 128 == 0]
    at = records["start"].where(records["strand"] == "+", records["end"] - 1)
    return Counter(zip(records["sample"], records["strand"].map(turned), records["chrom"], at))


def test_profiles_around_start_sites(spark, odd):
    study = Study(spark, odd)
    assert study.library_type == "fr-firststrand"
    marks = direct_marks(odd, {"+": "-", "-": "+"})
    sizes = {r.chrom: r.size for r in study.chrom_sizes.collect()}
    genes = []
    for r in counts.neighbour_filter(spark, odd).collect():
        site = max(r.start - 2500, 0) if r.strand == "+" else min(r.end + 2500, sizes[r.chrom]) - 1
        genes.append((r, site, 1 if r.strand == "+" else -1))
    by_place = {}
    for (sample, strand, chrom, at), n in marks.items():
        by_place.setdefault((chrom, at), []).append((sample, strand, n))

    want = Counter()
    for r, site, way in genes:
        for k in range(-1000, 1001):
            for sample, strand, n in by_place.get((r.chrom, site + way * k), ()):
                want[sample, strand == r.strand, k] += n
    got = profiles.metagene_profile(spark, odd).collect()
    samples = {r.sample for r in got}
    assert len(got) == len(samples) * 2 * 2001 and sum(r.marks for r in got) == sum(want.values()) > 0
    factors = {r.sample: r.model_factor for r in counts.size_factors(spark, odd).collect()}
    for r in got:
        assert r.marks == want[r.sample, r.sense, r.position]
        assert r.mean_signal == pytest.approx(r.marks / len(genes) / factors[r.sample])

    genome = {}
    for c in sorted(spark.read.parquet(odd + "/ref_sequences.parquet").where("path = 'ref/genome.fa'").distinct().collect()):
        genome[c.contig] = genome.get(c.contig, "") + c.seq.upper()
    found = {(r.chrom, r.start, r.transcript_id): r for r in profiles.pause_sites(spark, odd).collect()}
    assert len(found) == len(genes)
    for r, site, way in genes:
        own = {}
        for k in range(-250, 251):
            n = sum(n for _, strand, n in by_place.get((r.chrom, site + way * k), ()) if strand == r.strand)
            if n:
                own[k] = n
        row = found[r.chrom, r.start, r.transcript_id]
        if not own:
            assert (row.site, row.site_offset, row.marks, row.promoter_marks, row.sequence) == (None, None, 0, 0, None)
            continue
        best = min(own, key=lambda k: (-own[k], k))
        at = site + way * best
        motif = "".join(genome[r.chrom][p] if 0 <= p < len(genome[r.chrom]) else "N" for p in range(at - 10, at + 11))
        if way < 0:
            motif = motif[::-1].translate(str.maketrans("ACGT", "TGCA"))
        assert (row.site, row.site_offset, row.marks, row.promoter_marks, row.sequence) == (at, best, own[best], sum(own.values()), motif)


def test_rank_correlation_of_samples(spark):
    table = {"a": [0, 0, 5, 9], "b": [1, 2, 3, 4], "c": [0, 0, 10, 18], "d": [7, 7, 7, 7]}
    rows = [("chr1", k, k + 1, f"g{k}", "+", s, n) for s, values in table.items() for k, n in enumerate(values)]
    df = spark.createDataFrame(rows, "chrom string, start long, end long, gene_id string, strand string, sample string, count long")
    design = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "x"), ("d", "y")], "sample string, condition string")
    names = F.array(*map(F.lit, table))
    got = {(r.sample_a, r.sample_b): r for r in profiles.compared_samples(df, names, design).collect()}
    assert {k: r.same_condition for k, r in got.items()} == {(a, b): (a + b) in ("ac", "bd") for a in "abcd" for b in "abcd" if a < b}
    assert got["a", "b"].correlation == pytest.approx(0.948683, abs=1e-6) and got["a", "c"].correlation == pytest.approx(1)
    assert got["a", "d"].correlation is None and (got["a", "c"].regions, got["a", "b"].regions) == (2, 4)
    assert {r.regions for r in profiles.compared_samples(df.where("false"), names, design).collect()} == {0}
