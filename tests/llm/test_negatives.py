"""Hard negatives, against a direct search."""

import random
from math import floor, isfinite

from pyspark.sql import functions as F

from runon.llm import negatives


def direct(rows):
    good = [
        (i, label, [floor(256 * c) for c in v])
        for i, v, label in rows
        if i is not None and label is not None and v and all(c is not None and isfinite(c) for c in v)
    ]
    out, seen = [], set()
    for a, label, x in good:
        if a % 10 or a in seen:
            continue
        seen.add(a)
        scored = [(-sum(p * q for p, q in zip(x, y)), i, own) for i, own, y in good if len(y) == len(x)]
        scored.sort(key=lambda s: s[:2])
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def test_same_as_direct_search(spark, monkeypatch):
    r = random.Random(5)
    # Few distinct values, so that many scores tie.
    rows = [(k, [r.choice([-0.5, 0.1, 0.3, 1.0]) for _ in range(4)], r.randrange(3)) for k in range(-20, 120)]
    rows += [(130, [1.0, 1.0], 0), (131, [1.0, 0.5], 0), (132, [0.9, 0.9], 1)]  # another length
    rows += [(140, None, 0), (141, [], 0), (142, [1.0, None, 0.0, 0.0], 0), (150, [float("nan")] * 4, 0), (None, [1.0] * 4, 0)]
    rows += [(160, [1.0] * 4, None), (170, [0.0] * 4, 1), (180, [2.0] * 4, 9), rows[20], rows[25]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("x", F.lit("clash"))
    is_anchor = F.col("vec_id") % 10 == 0
    rows = [(i, v and [c if c is None else r32(c) for c in v], label) for i, v, label in rows]
    want = direct(rows)
    assert len(want) > 100
    assert sorted(map(tuple, negatives.mine(table, is_anchor).collect())) == want
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 6)  # several passes over the rows
    assert sorted(map(tuple, negatives.mine(table, is_anchor).collect())) == want
    assert negatives.mine(table.where("false"), is_anchor).count() == 0


def r32(c):
    from numpy import float32

    return float(float32(c))


def test_keys_sort_as_they_should():
    keys = [(a, -s, not p, i) for a in (-5, 0, 7) for s in (-(2**40), -1, 0, 9) for p in (True, False) for i in (-3, 4)]
    assert sorted(keys) == sorted(keys, key=lambda k: negatives.packed_key(k[0], -k[1], not k[2], k[3]))
