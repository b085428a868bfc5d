"""Whitening of embeddings along their leading principal directions.

The covariance is summed over all vectors in whole numbers, centred before multiplying, so it
is the same however the rows are spread. Its leading eigenvalues are found by spectrum
slicing. By Sylvester's law the block-diagonal factor of ``LDLᵀ = V - shift * I`` has as many
positive eigenvalues as the covariance has above the shift. Such counts narrow an interval
until it holds the wanted eigenvalue alone, Rayleigh quotient iteration converges in it,
cubically, and two more counts certify the eigenvalue's number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runon.session import stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
ROWS_AT_ONCE = 1024
#: Relative distance at which eigenvalues count as equal, and below which one counts as zero.
EQUAL = 1e-13
_PIVOT = (1 + 17**0.5) / 8  # bounds the growth of the factors


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``: positive ones in D of LDLᵀ, pivoted by 1 x 1 and 2 x 2 blocks."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        k = int(diagonal.argmax())
        off = np.abs(np.tril(a, -1))
        i, j = np.unravel_index(int(off.argmax()), off.shape)
        if not off[i, j] and not diagonal[k]:
            break
        block = [k] if diagonal[k] >= _PIVOT * off[i, j] else [j, i]
        pivot = a[np.ix_(block, block)]
        above += int(pivot[0, 0] > 0) if len(block) == 1 else 1  # such a 2 x 2 block has one eigenvalue of each sign
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
        a = (a + a.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, shift: float, before: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector near ``shift``, at right angles to the rows of ``before``."""
    size = len(matrix)
    v = np.random.default_rng(0).normal(size=size)
    value, scale = shift, np.abs(matrix).max()
    for step in range(30):
        v -= before.T @ (before @ v)
        v /= np.linalg.norm(v)
        if step > 2:  # the first steps keep the shift, so that the iteration starts near the wanted vector
            value = v @ matrix @ v
        if np.linalg.norm(matrix @ v - value * v) <= 8 * np.finfo(float).eps * size * scale and step > 3:
            break
        try:
            v = np.linalg.solve(matrix - value * np.eye(size), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            v = np.linalg.solve(matrix - (value + np.finfo(float).eps * size * scale) * np.eye(size), v)
    v -= before.T @ (before @ v)
    v /= np.linalg.norm(v)
    return float(v @ matrix @ v), v


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues of zero are left out. Equal ones share their interval; their vectors are some
    orthonormal basis of the common space. Each vector's largest entry is positive.
    """
    size = len(covariance)
    values, vectors = np.empty(0), np.empty((0, size))
    top = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    least = top * EQUAL * size
    high = top * (1 + EQUAL) + least
    for k in range(1, min(most, size, count_above(covariance, least) if top else 0) + 1):
        low, high = least, min(high, values[-1] + least) if k > 1 else high
        while True:
            alone = count_above(covariance, low) == k and count_above(covariance, high) == k - 1
            if alone or high - low <= least:
                value, vector = _rayleigh(covariance, (low + high) / 2, vectors)
                certain = count_above(covariance, value - least) >= k > count_above(covariance, value + least)
                if certain or high - low <= least:
                    break
            middle = (low + high) / 2
            if count_above(covariance, middle) >= k:
                low = middle
            else:
                high = middle
        values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


class Whitening(NamedTuple):
    """A fit: number of vectors, sums per dimension, covariance, and its leading eigenvalues and vectors."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``, rounded once: the whole part of the mean is taken off in whole numbers."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n for s in self.sums], dtype=float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)


def _added(partials: DataFrame, width: int) -> np.ndarray:
    """Sum of one row of exact numbers per task, added up in a tree of tasks."""
    rows = partials.rdd.map(lambda r: np.array([int(v) for v in r["sums"]], dtype=object))
    return rows.treeAggregate(np.zeros(width, dtype=object), np.add, np.add)


def _outer_sums(rows: DataFrame, width: int, shift: np.ndarray) -> np.ndarray:
    """Exact sum of ``(x - shift)(x - shift)ᵀ``."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), dtype=object)
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                y = np.stack(batch["x"].to_numpy()[k : k + ROWS_AT_ONCE]) - shift
                small = float(np.abs(y).max()) ** 2 * len(y) < 2**53
                total += np.rint(y.T.astype(float) @ y).astype(np.int64) if small else y.T.astype(object) @ y.astype(object)
        yield pd.DataFrame({"sums": [[str(v) for v in total.ravel()]]})

    return _added(rows.mapInPandas(multiply, "sums array<string>"), width * width).reshape(width, width)


def fit(rows: DataFrame, width: int, most: int = COMPONENTS) -> Whitening:
    """Fit to whole-number vectors ``x`` of one length. The covariance, width x width numbers, is solved on the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width + 1, dtype=object)
        for batch in batches:
            if len(batch):
                total += np.append(len(batch), np.stack(batch["x"].to_numpy()).astype(object).sum(axis=0))
        yield pd.DataFrame({"sums": [[str(v) for v in total]]})

    n, *sums = _added(rows.mapInPandas(add, "sums array<string>"), width + 1)
    shift = [s // n for s in sums]  # whole numbers next to the means
    rest = np.array([s - n * c for s, c in zip(sums, shift)], dtype=object)
    exact = n * _outer_sums(rows, width, np.array(shift, dtype=np.int64)) - np.outer(rest, rest)  # n² times the covariance
    covariance = np.array([[v / (n * n) for v in row] for row in exact])
    return Whitening(n, sums, covariance, *leading_components(covariance, most))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = COMPONENTS,
    scale: int = SCALE, shift: int = SHIFT,
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: a row per vector and component.

    Components become whole numbers first, ``floor(scale * c) + shift``. ``deviation`` is the sum
    of ``(n * x - sums)²`` over the dimensions, null if it doesn't fit 64 bits. ``explained`` is a component's share of the
    variance. ``identity_error`` is the largest absolute entry of the whitened rows' measured
    covariance minus the identity. Vectors that are null or empty or hold null or non-finite
    numbers are left out. Vectors of different lengths are whitened apart, each length by its own
    fit. Directions without variance have no rows, so a table of equal vectors has none.
    Repeated rows count each.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(shift))
    rows = stored(vectors.where((F.size(x) > 0) & finite).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x")), "vectors")
    out = []
    for r in rows.groupBy(F.size("x").alias("width")).count().collect():  # one row per length
        own = rows.where(F.size("x") == r["width"])
        out.append(_whitened(own, fit(own, r["width"], most)))
    if not out:
        return _whitened(rows, Whitening(1, [], np.eye(0), np.empty(0), np.empty((0, 0))))
    for more in out[1:]:
        out[0] = out[0].union(more)
    return out[0]


def _whitened(rows: DataFrame, found: Whitening) -> DataFrame:
    k = len(found.values)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch) if k else 0, ROWS_AT_ONCE):
                part = batch[start : start + ROWS_AT_ONCE]
                x = np.stack(part["x"].to_numpy())
                ids = part["vec_id"].astype("Int64").array
                yield pd.DataFrame({"vec_id": ids, "deviation": _deviations(x, found), "w": list(found.whitened(x))})

    projected = rows.mapInPandas(project, "vec_id long, deviation long, w array<double>")
    error = _identity_error(projected, k) if k else 0.0
    shares = F.array(*(F.lit(float(e / np.trace(found.covariance))) for e in found.values)).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("w").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _deviations(x: np.ndarray, found: Whitening) -> pd.Series:
    """Exact sums of squares, in Python's numbers where 64 bits might not hold them."""
    sums = np.array(found.sums, dtype=object)
    most = max(found.n * int(x.max()) - min(found.sums), max(found.sums) - found.n * int(x.min()))
    if most * most * x.shape[1] < 2**63 and most < 2**62 and max(map(abs, found.sums)) < 2**62:
        return pd.Series(((found.n * x - sums.astype(np.int64)) ** 2).sum(axis=1), dtype="Int64")
    exact = ((found.n * x.astype(object) - sums) ** 2).sum(axis=1)
    return pd.Series([v if v < 2**63 else None for v in exact], dtype="Int64")


def _identity_error(projected: DataFrame, k: int) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, from one pass over them."""
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    w = [F.get("w", F.lit(i)) for i in range(k)]
    row = projected.agg(*(F.covar_pop(w[i], w[j]) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(row, pairs))


def whitened_vectors(spark, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every vector of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
