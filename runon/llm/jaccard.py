"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles have a similarity of at
least 0.75. If two sets of sizes n link, then under *any* total order of the
shingles their first ``n - ceil(0.75 n) + 1`` elements share one. The join uses
several such orders at once: a pair must share a prefix element under each of
them before its full sets are compared.

All orders put shingles that many documents hold last, by counts over the whole
corpus, and differ in how they order the rest. So a passage that thousands of
documents quote makes no candidates among them unless it makes up the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runon.llm.graph import connected_components
from runon.llm.words import in_parts, mixed, window_hashes, word_hashes
from runon.session import stored

SHINGLE_WORDS = 5
PERCENT = 75  # least similarity
#: Shingles are counted in this many cells, whatever the size of the corpus.
CELLS, CHUNK = 1 << 20, 1 << 14
#: Sets of at most this size may list too few elements for a partner that is one larger, so they need no look-up.
SMALL = 4
#: One number per global order.
ORDERS = (1, 2, 3)
#: Rounds that compare each document with one other before all remaining pairs are compared.
HUB_ROUNDS = 2


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z lower-cased; null and blank texts have none."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def _identity(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def _first(shingles: np.ndarray, popularity: np.ndarray, order: int, k: int) -> np.ndarray:
    """The first ``k`` elements of a set under global order ``order``."""
    if k >= len(shingles):
        return shingles
    cell = popularity[shingles & np.uint64(CELLS - 1)].astype(np.uint64)
    rank = (cell << np.uint64(58)) | (mixed(shingles + np.uint64(order)) >> np.uint64(6))
    return shingles[np.argpartition(rank, k - 1)[:k]]


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document and, at a task's end, its counts of shingles per cell."""
    cells = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"]):
            s = shingle_set(text)
            np.add.at(cells, (s & np.uint64(CELLS - 1)).view(np.int64), 1)
            rows.append((doc, len(s), _identity(s) if len(s) else None, None, None))
        yield pd.DataFrame(rows, columns=["doc", "n", "same", "chunk", "counts"]).astype({"doc": "Int64"})
    if cells.any():
        parts = cells.reshape(-1, CHUNK)
        yield pd.DataFrame(
            [(None, None, None, k, p.astype("<i8").tobytes()) for k, p in enumerate(parts)],
            columns=["doc", "n", "same", "chunk", "counts"],
        )


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, p in zip(batch["chunk"], batch["counts"]):
            sums[k] = sums.get(k, 0) + np.frombuffer(p, dtype="<i8")
    if sums:
        yield pd.DataFrame({"chunk": list(sums), "counts": [v.tobytes() for v in sums.values()]})


def _popularity(profile: DataFrame) -> np.ndarray:
    """Per cell: 0 for an ordinary count, then one more for each doubling above twice the mean (63 at most)."""
    parts = profile.where("chunk IS NOT NULL").select("chunk", "counts").repartition("chunk")
    total = np.zeros(CELLS, dtype=np.int64)
    for row in parts.mapInPandas(_summed, "chunk int, counts binary").collect():  # CELLS numbers in all
        total[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], dtype="<i8")
    usual = max(total.mean(), 1) * 2 + 8  # small counts vary by chance
    return np.clip(np.ceil(np.log2(np.maximum(total, 1) / usual)), 0, 63).astype(np.uint8)


def _tried(batches: Iterator[pd.DataFrame], popularity: np.ndarray) -> Iterator[pd.DataFrame]:
    """Elements to look up in other documents, and how many may be found there before a link is possible.

    A document with a link has fewer elements of its own than its prefix is long.
    So it has none if that many of the elements tried are in no other document.
    Very common elements need no look-up. If too few others are left, a link is possible whatever
    is found, and ``spare`` is negative; partners still look for those that are left.
    """
    for batch in in_parts(batches):
        rows = []
        for doc, text in zip(batch["doc"], batch["text"]):
            s = shingle_set(text)
            if len(s):
                own = _prefix_length(len(s))
                tried = _first(s, popularity, ORDERS[0], own + own // 2)
                tried = tried[popularity[tried & np.uint64(CELLS - 1)] == 0]
                spare = len(tried) - own if len(s) > SMALL else -1
                rows.append((doc, spare, tried.view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc", "spare", "tokens"]).astype({"doc": "Int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_parts(batches):
        found = [s for s in map(shingle_set, batch["text"]) if len(s)]
        yield pd.DataFrame({"same": [_identity(s) for s in found], "tokens": [s.view(np.int64) for s in found]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row per document.

    ``n_shingles`` is the size of the document's set; ``component_id`` is the
    smallest id reachable over links, its own included. A text of fewer than five
    words is one shingle. Null and blank texts have no shingles and no links.
    Repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profile = stored(
        texts.mapInPandas(_profile, "doc long, n long, same binary, chunk int, counts binary"), "shingle-profile"
    )
    popularity = _popularity(profile)
    rows = profile.where("chunk IS NULL").select("doc", "n", "same")
    classes = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("doc").alias("first"))

    # Documents that may have a link. Elements below the popularity limit have few
    # holders, so that each window is small.
    tried = texts.mapInPandas(partial(_tried, popularity=popularity), "doc long, spare int, tokens array<long>")
    tokens = tried.select("doc", "spare", F.explode_outer("tokens").alias("token"))
    same_token = Window.partitionBy(F.coalesce("token", F.xxhash64("doc")))
    shared = tokens.withColumn("holders", F.count("*").over(same_token)).where("holders > 1 OR spare < 0")
    possible = shared.groupBy("doc").agg((F.count("*") > F.min("spare")).alias("possible"))
    lowest = classes.select(F.col("first").alias("doc")).distinct()
    found = possible.where("possible").select(F.col("doc").alias("other")).distinct()
    wanted = stored(lowest.join(found, F.col("doc").eqNullSafe(F.col("other")), "left_semi"), "candidates")

    sets = stored(
        texts.join(wanted.withColumnRenamed("doc", "other"), F.col("doc").eqNullSafe(F.col("other")), "left_semi")
        .mapInPandas(_sets, "same binary, tokens array<long>")
        .dropDuplicates(["same"])
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    groups = _linked(sets).join(sets.select("node", "same"), "node").join(classes, "same")
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    component = groups.join(lowest, "component").select("same", "component_id")
    labels = classes.join(component, "same", "left").select("same", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(labels, "same", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"),
    )


def _prefixes(sets: DataFrame) -> DataFrame:
    """``(node, n, order1, order2, ...)``: what each set must share with a partner, under each order.

    Here the orders go by the exact number of holders. Elements without a second
    holder come first and are left out, and with them all sets whose prefix has no others.
    ``held`` counts a set's elements that others have too. ``weight`` is the mean logarithm of the holders over a set's elements: among edited
    copies of a document it is highest for the document itself.
    """
    n = sets.select("node", F.size("tokens").alias("n"))
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    held = tokens.withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1")
    shared = held.groupBy("node").agg(F.collect_list(F.struct("holders", "token")).alias("shared")).join(n, "node")
    least = F.ceil(F.col("n") * PERCENT / 100)
    length = F.size("shared") - least + 1  # the prefix without the elements that no other set has
    orders = (
        F.transform(
            F.slice(F.array_sort(F.transform("shared", lambda s: F.struct(s.holders, F.xxhash64(s.token, F.lit(k)), s.token.alias("token")))), 1, length.cast("int")),
            lambda s: s.token,
        ).alias(f"order{k}")
        for k in ORDERS
    )
    weight = F.aggregate("shared", F.lit(0.0), lambda total, s: total + F.log2(s.holders)) / F.col("n")
    return shared.where(length > 0).select("node", "n", F.size("shared").alias("held"), weight.alias("weight"), *orders)


def _linked(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of the sets that have links.

    Many near copies of one document would make a number of pairs that is
    quadratic in their number, though most of these link only with the document.
    Members of one component need no further comparison. So each element names a
    hub among its holders, by weight in the first round and at random after it; each
    set is compared with the hub that most of its elements name; and the last round
    compares all pairs whose components still differ.
    """
    prefixes = stored(_prefixes(sets), "prefixes")
    postings = prefixes.select("node", "n", "held", "weight", F.posexplode(f"order{ORDERS[0]}").alias("at", "token"))
    # A pair has no more in common than either set holds from their first common element on.
    postings = postings.withColumn("rest", F.col("held") - F.col("at"))
    groups = links = None
    for turn in range(HUB_ROUNDS + 1):
        placed = postings.withColumn("component", F.col("node"))
        if groups is not None:
            placed = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if turn < HUB_ROUNDS:
            rank = F.struct(F.xxhash64("node", F.lit(turn)) if turn else F.col("weight"), "node")
            hubs = placed.groupBy("token").agg(F.max_by(F.struct("node", "n", "held", "component"), rank).alias("hub"))
            hubs = hubs.select("token", *(F.col(f"hub.{c}").alias(f"{c}_a") for c in ("node", "n", "held", "component")))
            met = hubs.join(_side(placed, "b", "token"), "token").where(_may_link("held") & (F.col("component_a") != F.col("component_b")))
            pairs = met.groupBy(F.col("node_b").alias("b")).agg(F.mode("node_a", True).alias("a"))
        else:
            pairs = _across(placed)
        new = stored(_verified(pairs.select("a", "b"), prefixes, sets), "links")
        if groups is None or not new.isEmpty():
            links = new if links is None else links.union(new)
            groups = stored(connected_components(links), "components")
    return groups


def _side(postings: DataFrame, side: str, *keys: str) -> DataFrame:
    return postings.select(*(F.col(c) if c in keys else F.col(c).alias(f"{c}_{side}") for c in postings.columns))


def _may_link(common: str) -> Column:
    """Whether sides a and b are similar enough if they share as many elements as ``common`` allows."""
    most = F.least(f"{common}_a", f"{common}_b")
    return (100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))


def _across(placed: DataFrame) -> DataFrame:
    """``(a, b)``: pairs that may link and lie in different components.

    Components meet first, by the best that their members could reach, so that
    members of one component are never paired with each other. Before that, those go that
    could not even link with the smallest set that holds the element: a passage that many
    documents quote then makes no pairs unless it makes up the documents.
    """
    placed = placed.select("token", "component", "node", "n", "rest")
    best = placed.groupBy("token", "component").agg(F.min("n").alias("n"), F.max("rest").alias("rest"))
    least = best.groupBy("token").agg(F.min("n").alias("least"))
    able = (100 + PERCENT) * F.col("rest") >= PERCENT * (F.col("n") + F.col("least"))
    best = best.join(least, "token").where(able).drop("least")
    met = _side(best, "a", "token").join(_side(best, "b", "token"), "token")
    met = met.where(_may_link("rest") & (F.col("component_a") < F.col("component_b")))
    for side in "ab":  # members take the place of their component's best, so the bound tightens twice
        met = met.drop(f"n_{side}", f"rest_{side}").join(_side(placed, side, "token"), ["token", f"component_{side}"])
        met = met.where(_may_link("rest"))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _verified(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share a prefix element under every order and are similar enough."""
    rest = [f"order{k}" for k in ORDERS[1:]]
    for side in "ab":
        pairs = pairs.join(prefixes.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in rest)), side)
    for c in rest:
        pairs = pairs.where(F.arrays_overlap(f"{c}_a", f"{c}_b"))
    pairs = pairs.select("a", "b")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    compared = pairs.select("a", "b", common.alias("common"), (F.size("tokens_a") + F.size("tokens_b")).alias("sizes"))
    return compared.where(100 * F.col("common") >= PERCENT * (F.col("sizes") - F.col("common"))).select("a", "b")


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
