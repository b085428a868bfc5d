"""Read operators against direct Python versions of their rules on reads built here."""

import random

from pyspark.sql import functions as F

from runon.operators import reads as ops

SCHEMA = "sample string, run string, mate int, read_id string, record_no long, seq string, qual string"


def _keep_quality(qual, q=30):
    s, best, c = 0, 0, len(qual)
    for i in range(len(qual) - 1, -1, -1):
        s += q - (ord(qual[i]) - 33)
        if s < 0:
            break
        if s > best:
            best, c = s, i
    return c


def _random_reads(n, seed=5):
    """Made-up reads with random bases and qualities."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        length = rng.randint(0, 80)
        seq = "".join(rng.choice("ACGTN") for _ in range(length))
        qual = "".join(chr(33 + rng.randint(2, 41)) for _ in range(length))
        rows.append(("S", "R", 0, f"r{i}", i, seq, qual))
    return rows


def test_trim_quality_matches_rule(spark):
    rows = _random_reads(500)
    rows.append(("S", "R", 0, "ex", 999, "ACGTA", "II5D+"))  # qualities 40, 40, 20, 35, 10 keep 2
    out = {r["record_no"]: r for r in ops.trim_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for _, _, _, _, no, seq, qual in rows:
        c = _keep_quality(qual)
        assert out[no]["seq"] == seq[:c] and out[no]["qual"] == qual[:c]
    assert out[999]["seq"] == "AC"


def test_filter_read_length_pairs(spark):
    rows = [
        ("S", "R", 0, "single_ok", 0, "A" * 20, "I" * 20),
        ("S", "R", 0, "single_short", 1, "A" * 19, "I" * 19),
        ("S", "P", 1, "pair_ok", 0, "A" * 25, "I" * 25),
        ("S", "P", 2, "pair_ok", 0, "C" * 20, "I" * 20),
        ("S", "P", 1, "pair_short", 1, "A" * 25, "I" * 25),
        ("S", "P", 2, "pair_short", 1, "C" * 10, "I" * 10),
        ("S", "P", 1, "pair_orphan", 2, "A" * 30, "I" * 30),
    ]
    out = ops.filter_read_length(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["read_id"], r["mate"]) for r in out.collect()) == [("pair_ok", 1), ("pair_ok", 2), ("single_ok", 0)]


def test_contig_kmers_match_direct_scan(spark):
    rng = random.Random(2)
    # Made-up contig with soft-masked and N stretches, in three chunks.
    text = "".join(rng.choice("ACGTacgtN") for _ in range(2500))
    chunks = [("ref/x.fa", "c1", off, text[off : off + 1000]) for off in range(0, len(text), 1000)]
    df = spark.createDataFrame(chunks, "path string, contig string, offset long, seq string")
    got = sorted((r["pos"], r["kmer"]) for r in ops.contig_kmers(df, 25).collect())
    up = text.upper()
    expect = [(p, up[p : p + 25]) for p in range(len(up) - 24) if set(up[p : p + 25]) <= set("ACGT")]
    assert got == expect


def test_deplete_rrna_matches_direct_scan(spark):
    rng = random.Random(4)
    # Made-up ribosomal contig and reads for this test.
    rrna = "".join(rng.choice("ACGT") for _ in range(600))
    rc = rrna[::-1].translate(str.maketrans("ACGT", "TGCA"))
    rows = []
    for i in range(60):
        kind = i % 4
        if kind == 0:
            p = rng.randrange(0, 550)
            seq = rrna[p : p + 40]
        elif kind == 1:
            p = rng.randrange(0, 550)
            seq = rc[p : p + 40]
        else:
            seq = "".join(rng.choice("ACGT") for _ in range(40))
        rows.append(("S", "R", 0, f"r{i}", i, seq, "I" * 40))
    # A pair with one rRNA mate stays under rule 'both' and goes under 'either'.
    rows.append(("S", "P", 1, "pair", 0, rrna[100:140], "I" * 40))
    rows.append(("S", "P", 2, "pair", 0, "ACGT" * 10, "I" * 40))
    reads = spark.createDataFrame(rows, SCHEMA)
    ref = spark.createDataFrame([("ref/rrna.fa", "r1", 0, rrna)], "path string, contig string, offset long, seq string")
    words = {rrna[p : p + 25] for p in range(len(rrna) - 24)} | {rc[p : p + 25] for p in range(len(rc) - 24)}

    def hit(seq):
        return any(seq[p : p + 25] in words for p in range(len(seq) - 24))

    kept, _ = ops.deplete_rrna(reads, ref, pair_rule="both")
    singles = {r["read_id"] for r in kept.collect() if r["mate"] == 0}
    assert singles == {r[3] for r in rows if r[2] == 0 and not hit(r[5])}
    assert {(r["read_id"], r["mate"]) for r in kept.collect() if r["mate"] > 0} == {("pair", 1), ("pair", 2)}
    kept_either, _ = ops.deplete_rrna(reads, ref, pair_rule="either")
    assert not [r for r in kept_either.collect() if r["mate"] > 0]


def test_read_qc_laws(spark):
    rows = _random_reads(300, seed=9)
    qc = ops.read_qc(spark.createDataFrame(rows, SCHEMA).filter(F.length("seq") > 0)).orderBy("position").collect()
    for r in qc:
        assert abs(r["frac_a"] + r["frac_c"] + r["frac_g"] + r["frac_t"] + r["frac_n"] - 1) < 1e-9
    counts = [r["n_bases"] for r in qc]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == sum(1 for r in rows if len(r[5]) > 0)


def test_only_the_other_mate_decides(spark):
    # A repeated record of mate 1 is short; the long one stays, because mate 2 is long.
    rows = [
        ("S", "P", 1, "a", 0, "A" * 25, "I" * 25),
        ("S", "P", 1, "a", 1, "A" * 5, "I" * 5),
        ("S", "P", 2, "a", 0, "C" * 20, "I" * 20),
    ]
    out = ops.filter_read_length(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["mate"], len(r["seq"])) for r in out) == [(1, 25)]


def test_trim_adapter_matches_a_direct_search(spark):
    adapter, rng = "TGGAATTCTCGG", random.Random(4)
    seqs = ["".join(rng.choices("ACGT", k=rng.randrange(2, 30))) for _ in range(150)]
    seqs = [s + ("".join(c if rng.random() > 0.05 else "A" for c in adapter) + "ACGT")[: rng.randrange(0, 17)] for s in seqs]
    rows = [("S", "R", 0, str(i), i, s, "I" * len(s)) for i, s in enumerate(seqs)]
    chosen = spark.createDataFrame([("S", adapter)], "sample string, adapter string")

    def cut(seq):
        for at in range(len(seq) - 1):  # an overlap of two bases or more, a tenth of it wrong at most
            part = seq[at : at + len(adapter)]
            if sum(a != b for a, b in zip(part, adapter)) <= len(part) // 10:
                return seq[:at]
        return seq

    got = {int(r["read_id"]): r["seq"] for r in ops.trim_adapter(spark.createDataFrame(rows, SCHEMA), chosen).collect()}
    assert got == {i: cut(s) for i, s in enumerate(seqs)}
