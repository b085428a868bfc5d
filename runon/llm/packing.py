"""Packing documents into token sequences of fixed length with little padding.

A piece's length is at most the capacity, so the lengths of any number of pieces
fit a table of ``capacity`` counts. Best-two-fit packs that table: it fills a bin
greedily with the longest pieces that fit, then replaces the bin's smallest piece
with two unpacked ones that fill the gap better, and repeats the bin as often as
the counts allow. Spark then numbers the pieces of each length and looks up the
place of each number, so that no task sees more than a share of the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runon.llm.words import in_parts
from runon.operators.intervals import BROADCAST_MAX_ROWS, at_most_rows
from runon.session import stored

CAPACITY = 2048
END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces numbered by one task at most, on average.
SHARD_ROWS = 200_000


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, path: str, id_type: str = "<u4") -> bytes:
    """Token ids of a text, little-endian 32-bit numbers by default; control strings in it are ordinary text."""
    return np.array(_encoding(path).encode_ordinary(text or ""), dtype=id_type).tobytes()


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    vocabulary: str | None = None,
    id_type: str = "<u4",
    numbered: bool = False,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's token ids and an end id, cut to fit a sequence.

    Only documents over ``capacity`` are cut: the first piece takes what the full
    pieces leave. ``ids`` holds little-endian unsigned numbers, of 32 bits or as ``id_type``
    says; '<u2' halves what later steps move, for vocabularies of up to 65,536 ids. A null text
    is an empty one, which is its end id alone. ``vocabulary`` is a rank file that
    every executor can read; by default the one in the folder TOKENIZER_DIR.

    With ``numbered``, ``_nth`` and ``_lot`` follow: how many pieces of the same length the
    task made before, and the task. Store the table before use, as these hold for one run only.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = np.array([END], dtype=id_type).tobytes()
    width = len(end)
    names = ["doc_id", "piece", "start", "length", "ids", *["_nth"] * numbered]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = [count() for _ in range(capacity + 1)]
        for batch in in_parts(batches):
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                ids = token_ids(text, path, id_type) + end
                total = len(ids) // width
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, k, a, b - a, ids[width * a : width * b], next(made[b - a]))[: len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        _encoding.cache_clear()  # workers live on, and other steps need the memory

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    if numbered:
        return texts.mapInPandas(encode, f"{schema}, _nth long").withColumn("_lot", F.spark_partition_id())
    return texts.mapInPandas(encode, schema)


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Bins for ``counts[length]`` pieces of each length, as ``(repeats, lengths)``.

    Ties go to the longer first piece. The bins hold every piece exactly once.
    """
    left = np.array(counts, dtype=np.int64)
    bins = []
    while left.any():
        used = np.zeros_like(left)
        lengths: list[int] = []
        gap = capacity
        while len(fits := np.flatnonzero(left[1 : gap + 1] > used[1 : gap + 1])):
            lengths.append(int(fits[-1]) + 1)
            used[lengths[-1]] += 1
            gap -= lengths[-1]
        while gap:
            smallest, room = lengths[-1], gap + lengths[-1]
            two = _two_within(left - used, room)
            if two is None or sum(two) <= smallest:
                break
            used[lengths.pop()] -= 1
            for length in two:
                used[length] += 1
            lengths = sorted([*lengths, *two], reverse=True)
            gap = capacity - sum(lengths)
        need = np.flatnonzero(used)
        repeats = int((left[need] // used[need]).min())
        left[need] -= repeats * used[need]
        bins.append((repeats, lengths))
    return bins


def _two_within(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two free lengths with the largest sum of at most ``room``."""
    lengths = np.arange(min(room, len(free) - 1) + 1)
    there = free[: len(lengths)] > 0
    there[0] = False
    below = np.maximum.accumulate(np.where(there, lengths, 0))  # longest free length up to each
    first = lengths[there]
    first = first[first < room]
    second = below[np.minimum(room - first, len(below) - 1)]
    alone = (second == first) & (free[first] < 2)
    second = np.where(alone, below[np.maximum(second - 1, 0)], second)
    first, second = first[second > 0], second[second > 0]
    if not len(first):
        return None
    k = int(np.argmax(first + second))
    return int(first[k]), int(second[k])


class _Places:
    """For each length, which sequence and offset its first, second, ... piece gets."""

    def __init__(self, bins: list[tuple[int, list[int]]]):
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        sequence = 0
        for repeats, lengths in bins:
            offset = 0
            for length in sorted(set(lengths), reverse=True):
                k = lengths.count(length)
                runs.setdefault(length, []).append((taken.get(length, 0), sequence, k, offset))
                taken[length] = taken.get(length, 0) + repeats * k
                offset += k * length
            sequence += repeats
        self.runs = {length: np.array(r, dtype=np.int64).T for length, r in runs.items()}

    def of(self, length: int, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins, sequence, k, offset = self.runs[length]
        run = np.searchsorted(begins, number, side="right") - 1
        nth = number - begins[run]
        return sequence[run] + nth // k[run], offset[run] + nth % k[run] * length


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, which is gapless from 0 in each sequence.

    Needs a ``length`` of 1 to ``capacity`` in every row; other columns pass
    through. Equal rows are separate pieces. An empty table stays empty. Pieces that
    come with ``_lot`` and ``_nth`` get their places where they lie; others are shuffled to be numbered.
    """
    columns = [c for c in pieces.columns if c not in ("_lot", "_nth")]
    if "_nth" not in pieces.columns:
        pieces = _numbered(pieces)
    sizes = stored(pieces.groupBy("length", "_lot").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row["length"]] = row["n"]
    places = _Places(best_two_fit(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        for value in length.unique():
            own = np.flatnonzero(length == value)
            out[own, 0], out[own, 1] = places.of(int(value), number.to_numpy()[own])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("_lot")) - F.col("n")
    key = F.col("_lot") * (capacity + 1) + F.col("length")
    firsts = sizes.select(key.alias("_key"), before.alias("_before"))
    firsts = F.broadcast(firsts) if at_most_rows(sizes, BROADCAST_MAX_ROWS) else firsts
    numbered = pieces.withColumn("_key", key).join(firsts, "_key")
    return numbered.select(*columns, place("length", F.col("_before") + F.col("_nth")).alias("place")).select(
        *columns, "place.sequence_id", "place.offset"
    )


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``_lot``, a share of them by hash, and ``_nth``, the number among those of one length in it."""
    lots = pieces.count() // SHARD_ROWS + 1
    lot = F.pmod(F.xxhash64(*[c for c, kind in pieces.dtypes if c != "ids"]), F.lit(lots))
    nth = F.row_number().over(Window.partitionBy("length", "_lot").orderBy("doc_id", "piece")) - 1
    return pieces.withColumn("_lot", lot).withColumn("_nth", nth)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, n_tokens, doc_ids, ids)``: whole training sequences from packed pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids", "length")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.aggregate("p.length", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.aggregate("p.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
    )


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"))
