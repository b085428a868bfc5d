"""Near-duplicate vectors through an index of pivot permutations.

Every vector is described by its nearest reference points (pivots) in order of
closeness. Similar vectors see the pivots alike, so candidates are vectors that
share at least three of their nearest ones. Pivots lie far apart: seen from a large
group of near copies, pivots out of that group would all be about equally close, and
their order chance. The inverted lists are kept per set of
three pivots; the number of pivots grows with the cube root of the number of
vectors, which keeps the lists short at any size. Candidates are then compared
exactly, each pair once however many lists it shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runon.llm.graph import connected_components
from runon.session import stored

LEAST_COSINE = 0.95
NEAREST = 8  # pivots that describe a vector
SHARED = 3  # of them that candidates must have in common
PIVOTS_PER_ROOT, MOST_PIVOTS = 8, 8192
PIVOT_COSINE = 2 * LEAST_COSINE**2 - 1  # of two pivots, at most: no vector is similar to both


def _usable(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision, or None where no cosine exists."""
    if vector is None or not len(vector):
        return None
    v = np.asarray([np.nan if x is None else x for x in vector] if getattr(vector, "dtype", object) == object else vector, float)
    return v if np.isfinite(v).all() and v.any() else None


def _identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for vec, vector in zip(batch["vec"], batch["vector"]):
            v = _usable(vector)
            same = None if v is None else hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest()
            rows.append((vec, same, None if v is None else v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max()))
        yield pd.DataFrame(rows, columns=["vec", "same", "unit"]).astype({"vec": "Int64"})


def fit_pivots(units: DataFrame) -> dict[int, np.ndarray]:
    """Reference points for each length of vectors: 8 times the cube root of their number, 8192 at most.

    They are vectors drawn at random, without those close to one drawn before. Where
    too few are left, as in a table that is mostly one group, random directions follow.
    """
    sizes = units.groupBy(F.size("unit").alias("size")).agg(F.count("*").alias("n")).where("n > 1").collect()
    pivots = {}
    for size, n in sorted(map(tuple, sizes)):  # embeddings come in few lengths
        wanted = min(MOST_PIVOTS, int(np.ceil(PIVOTS_PER_ROOT * n ** (1 / 3))))
        drawn = units.where(F.size("unit") == size).orderBy(F.xxhash64("same")).limit(2 * wanted)
        pivots[size] = spread_pivots(np.array([r["unit"] for r in drawn.select("unit").collect()], dtype=float), wanted)
    return pivots


def spread_pivots(drawn: np.ndarray, wanted: int) -> np.ndarray:
    """``wanted`` unit vectors: the first of ``drawn`` that lie far apart, then random directions."""
    pivots = np.random.default_rng(0).normal(size=(wanted, drawn.shape[1]))
    pivots /= np.linalg.norm(pivots, axis=1)[:, None]
    n = 0
    for unit in drawn:
        if n < wanted and (pivots[:n] @ unit <= PIVOT_COSINE).all():
            pivots[n] = unit
            n += 1
    return pivots


def pivot_lists(units: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``(same, unit, nearest)``: the nearest pivots of each vector, closest first.

    Pivots are numbered through, so vectors of different lengths never share one. A vector
    that is the only one of its length has no partner and is left out.
    """
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())])))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["unit"].map(len)
            for size in set(sizes) & set(pivots):
                own = batch[sizes == size]
                closeness = np.stack(own["unit"].to_numpy()) @ pivots[size].T
                nearest = first[size] + np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST]
                yield own.assign(nearest=list(nearest.astype(np.int32)))

    return units.select("same", "unit").mapInPandas(describe, "same binary, unit array<double>, nearest array<int>")


def similar_pairs(described: DataFrame) -> DataFrame:
    """``(a, b)``: pairs of different vectors with a cosine of at least 0.95 that share three nearest pivots.

    Near copies mostly have the same nearest pivots. So sets of pivots meet first, each
    pair of sets once, and then the vectors that they describe.
    """
    k = range(NEAREST)
    keys = F.filter(
        F.array(*(F.array(*(F.get("p", F.lit(i)) for i in chosen)) for chosen in combinations(k, SHARED))),
        lambda s: F.get(s, F.lit(SHARED - 1)).isNotNull(),
    )
    members = described.select("same", "unit", F.array_sort("nearest").alias("p"))
    listed = members.select("p").distinct().select("p", F.explode(keys).alias("key"))
    a, b = listed.select("key", F.col("p").alias("p_a")), listed.select("key", F.col("p").alias("p_b"))
    first_common = F.slice(F.array_intersect("p_a", "p_b"), 1, SHARED)  # the one list that answers for the pair
    sets = a.join(b, (a["key"] == b["key"]) & (F.col("p_a") <= F.col("p_b")) & (first_common == a["key"])).select("p_a", "p_b")
    cosine = F.aggregate(F.zip_with("u", "v", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    once = (F.col("p_a") < F.col("p_b")) | (F.col("a") < F.col("b"))
    met = sets.join(members.select(F.col("p").alias("p_a"), F.col("same").alias("a"), F.col("unit").alias("u")), "p_a")
    others = members.select(F.col("p").alias("of_b"), F.col("same").alias("b"), F.col("unit").alias("v"))
    return met.join(others, (F.col("p_b") == F.col("of_b")) & once & (cosine >= LEAST_COSINE)).select("a", "b")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per vector.

    ``n_links`` counts the other vectors linked directly, equal ones included;
    ``component_id`` is the smallest id reachable; ``kept`` marks that vector.
    Vectors that are null, empty, zero, or hold null or non-finite numbers have no
    links. Equal vectors are compared once and count as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("vector"))
    rows = stored(rows.mapInPandas(_identified, "vec long, same binary, unit array<double>"), "vectors")
    classes = stored(
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("vec").alias("lowest"), F.count("*").alias("copies"), F.first("unit").alias("unit")),
        "distinct-vectors",
    )
    pivots = fit_pivots(classes)
    links = stored(similar_pairs(stored(pivot_lists(classes, pivots), "pivot-lists")), "vector-links")
    own = classes.select("same", "lowest", "copies")
    both = links.union(links.select("b", "a"))
    linked = both.join(own.select(F.col("same").alias("b"), "copies"), "b").groupBy(F.col("a").alias("same")).agg(
        F.sum("copies").alias("others")
    )
    groups = connected_components(links).withColumnRenamed("node", "same")
    first = groups.join(own, "same").groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = (
        own.join(linked, "same", "left")
        .join(groups.join(first, "component").select("same", "component_id"), "same", "left")
        .select(
            "same",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "lowest").alias("component_id"),
        )
    )
    return rows.select("vec", "same").join(labels, "same", "left").select(
        F.col("vec").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec").alias("component_id"),
        (F.coalesce("component_id", "vec") == F.col("vec")).alias("kept"),
    )


def similar_vectors(spark, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
