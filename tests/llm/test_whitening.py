"""Whitened vectors and their eigenvalues, against a dense solver."""

import numpy as np
import pytest

from runon.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 2, 1, 0, 0, 0], [3], [0, 0], [1, 1 - 1e-9, 1e-3, 1e-9], [7] * 10, list(range(40, 0, -1))])
def test_eigenvalues_and_their_numbers(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = turn * np.array(values, dtype=float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix)
    want = [v for v in sorted(values, reverse=True) if v > 0][:8]
    assert np.allclose(found, want, rtol=1e-6, atol=1e-13 * max(values)) and len(found) == len(want)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values[0], 1))
    for shift in (0.5, 1.5, 4.5, 8.5):
        assert whitening.count_above(matrix, shift) == sum(v > shift for v in values)


def test_same_as_a_dense_solver(spark):
    r = np.random.default_rng(1)
    v = r.normal(size=(9000, 12)) * np.arange(1, 13) / 10
    rows = [(k, x.tolist(), "x") for k, x in enumerate(v)] + [(None, v[5].tolist(), "x"), (5, v[5].tolist(), "x")]
    bad = [(90_000, None, ""), (90_001, [], ""), (90_002, [None] * 12, ""), (90_003, [float("inf")] + [0.0] * 11, "")]
    other = [(100_000 + k, r.normal(size=2).tolist(), "") for k in range(20)]  # another length is a table of its own
    got = whitening.whiten(spark.createDataFrame(rows + bad + other, SCHEMA)).collect()
    assert len(got) == 9002 * 8 + 20 * 2
    x = np.floor(1024 * np.array([row[1] for row in rows])) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    for g in got:
        if g.vec_id is None or g.vec_id >= 100_000:
            continue
        want = centred[g.vec_id] @ vectors[:, -g.component] / values[-g.component] ** 0.5
        assert abs(abs(g.whitened) - abs(want)) < 1e-9
        assert g.n == 9002 and g.identity_error < 1e-9
        assert g.deviation == sum(int(d) ** 2 for d in 9002 * x[g.vec_id] - x.sum(axis=0))
        assert abs(g.explained - values[-g.component] / values.sum()) < 1e-12


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], "") for k in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.where("false")).count() == 0
    huge = spark.createDataFrame([(1, [1e12, 0.0], ""), (2, [-1e12, 1.0], "")], SCHEMA)
    assert {r.deviation for r in whitening.whiten(huge).collect()} == {None}
