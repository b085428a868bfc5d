"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An anchor's positives are its best rows of the same label. A negative is hard for a positive
if its score lies in the window below the positive's. Every row is scored against every
anchor, but only what can count is shuffled: a task keeps its best positives of each anchor,
and then, once the anchors' positives are known, its first negatives in each window.

The scores are packed into keys (anchor, descending score, id) and sorted by the shuffle
itself. One pass over the sorted keys then opens a window at each positive and closes it when
it is full or the scores have fallen below it, so that no anchor's rows are held in memory.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runon.session import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80  # of the positive's score that a negative has at least
#: Anchors sent to the tasks for one pass over the rows, on average, and rows scored against them at once.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1024, 2048

_BIAS = 1 << 63
_KEY = ">QQBQ"  # sorts as (anchor, -score, positives first, id)

def usable_rows(rows: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, label, x, anchor)`` with each component as ``floor(scale * component)``.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them unless the components are huge."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if most < 2**53:
        return np.rint(anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _needed(scores: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], most: int) -> np.ndarray:
    """Places of the first ``most`` rows with a score in each window: highest first, ties by smaller id."""
    chosen = np.zeros(len(scores), dtype=bool)
    for low, high in windows:
        found = np.flatnonzero((scores >= low) & (scores <= high))
        if len(found) > most:
            found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
            found = found[np.lexsort((ids[found], -scores[found]))[:most]]
        chosen[found] = True
    return np.flatnonzero(chosen)


def best_rows(rows: DataFrame, anchors: list, windows: dict[int, list[tuple[int, int]]] | None = None) -> DataFrame:
    """``(anchor, id, score)``: what each task keeps for each anchor of a bounded list.

    Without ``windows`` these are its first positives, with them the first negatives of
    each window. Vectors of another length than the anchor's have no score with it.
    """
    labels = {label: code for code, label in enumerate({a["label"] for a in anchors})}
    most, whole = (NEGATIVES, []) if windows is not None else (POSITIVES, [(-(1 << 63), (1 << 63) - 1)])

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = {a["id"]: (np.empty(0, np.int64), np.empty(0, np.int64)) for a in anchors}
        by_size: dict[int, list] = {}
        for a in anchors:
            by_size.setdefault(len(a["x"]), []).append(a)
        for batch in batches:
            sizes = batch["x"].map(len)
            for size, own in by_size.items():
                same_size = batch[sizes == size]
                x = np.array([a["x"] for a in own], dtype=np.int64)
                for k in range(0, len(same_size), ROWS_AT_ONCE):
                    part = same_size[k : k + ROWS_AT_ONCE]
                    ids, codes = part["id"].to_numpy(), part["label"].map(labels).fillna(-1).to_numpy()
                    for a, scores in zip(own, _scores(x, np.stack(part["x"].to_numpy()))):
                        alike = codes == labels[a["label"]]
                        fits = alike & (ids != a["id"]) if windows is None else ~alike
                        before = kept[a["id"]]
                        scores, found = np.append(before[0], scores[fits]), np.append(before[1], ids[fits])
                        first = _needed(scores, found, whole or windows.get(a["id"], []), most)
                        kept[a["id"]] = scores[first], found[first]
        for anchor, (scores, ids) in kept.items():
            if len(ids):
                yield pd.DataFrame({"anchor": anchor, "id": ids, "score": scores})

    return rows.mapInPandas(keep, "anchor long, id long, score long")


def _least(positive: int) -> int:
    """Lowest score of a negative for a positive of this score."""
    return -(-positive * LEAST_PERCENT // 100)


def packed_key(anchor: int, score: int, positive: bool, row: int) -> bytes:
    """Key that sorts by anchor, falling score, positives before negatives, and id."""
    return struct.pack(_KEY, anchor + _BIAS, _BIAS - 1 - score, not positive, row + _BIAS)


def hard_negatives(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(anchor, positive, rank, negative, positive's score, negative's score)`` from sorted keys."""
    current, positives, windows = None, 0, []
    for key, _ in keys:
        anchor, score, negative, row = struct.unpack(_KEY, key)
        anchor, score, row = anchor - _BIAS, _BIAS - 1 - score, row - _BIAS
        if anchor != current:
            current, positives, windows = anchor, 0, []
        if not negative:
            if positives < POSITIVES:
                windows.append([row, score, 0])
            positives += 1
            continue
        windows = [w for w in windows if w[2] < NEGATIVES and score >= _least(w[1])]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], row, window[1], score


def mine(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` says which rows are anchors. Rows that share an anchor's id are not its
    positives; of repeated anchors one counts, other repeated rows count each. Rows with a
    null or unusable value take no part (see ``usable_rows``). Anchors without a positive, and
    positives without a negative in their window, have no rows. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    usable = stored(usable_rows(rows, is_anchor, id_col, vector_col, label_col), "rows")
    anchors = stored(usable.where("anchor").dropDuplicates(["id"]), "anchors")
    blocks = anchors.count() // ANCHORS_AT_ONCE + 1
    found = []
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect()
        first = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        positives = stored(best_rows(usable, block).withColumn("n", first).where(F.col("n") <= POSITIVES).drop("n"), "positives")
        windows: dict[int, list[tuple[int, int]]] = {}
        for r in positives.collect():  # five for each anchor of the block
            windows.setdefault(r["anchor"], []).append((_least(r["score"]), r["score"]))
        negatives = stored(best_rows(usable, block, windows), "negatives")
        found.append(positives.withColumn("positive", F.lit(True)).union(negatives.withColumn("positive", F.lit(False))))
    keys = reduce(DataFrame.union, found).rdd.map(lambda r: (packed_key(r["anchor"], r["score"], r["positive"], r["id"]), None))
    ordered = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: portable_hash(key[:8])
    )
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(ordered.mapPartitions(hard_negatives), names)
