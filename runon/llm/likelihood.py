"""Probability of a text under a subword model, summed over all ways to segment it.

The pieces are those of an existing vocabulary of byte strings. Their scores start
from the vocabulary's order and are fitted to the words of the training documents.
A word is a blank and its bytes; since no piece holds a blank after its first byte,
the lattice of a text splits into those of its words. A forward recursion in log
space sums all segmentations of a word, and the text's score adds up its words and
its end. Every byte is a piece, so no word is impossible.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runon.llm.words import spans, word_hashes
from runon.session import stored

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words with at least this share of all tokens are looked up in the task; there can be no more than its inverse.
FREQUENT = 2.0**-19
#: Words whose probability a task remembers, and words it counts before it hands them on.
REMEMBERED = 400_000
END = 0  # the end token's place among word hashes
#: Bits of a hash that lead to the pieces which share them.
CELL_BITS = 20
#: Characters of the texts that are scored together. Many words at once cost less than the same words in small lots.
CHARS_AT_ONCE = 6_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - CELL_BITS)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file in order, without those that hold a blank after the first byte or only blanks."""
    with open(path, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    return [p for p in pieces if len(p) == 1 or (not set(b" \t\n\x0b\x0c\r") & set(p[1:]))]


def _hashes(data: np.ndarray, start: int) -> Iterator[np.ndarray]:
    """For rows of bytes: hashes of what runs from ``start`` to each later place."""
    h = np.zeros(len(data), dtype=np.uint64)
    for end in range(start, data.shape[1]):
        h = h * _BASE + data[:, end] + np.uint64(1)
        yield h


class Lattice:
    """Natural log probability of each piece, and of the end of a text.

    Words of equal length are scored together: each step of the recursion is one
    operation over all of them.
    """

    def __init__(self, scores: dict[bytes, float], end: float):
        self.scores, self.end = scores, end
        self.pieces = list(scores)
        keys = np.zeros(len(scores), dtype=np.uint64)
        for n in {len(p) for p in scores}:
            own = [k for k, p in enumerate(self.pieces) if len(p) == n]
            *_, keys[own] = _hashes(_rows([self.pieces[k] for k in own]), 0)
        keys *= _BASE  # spreads the last byte over the leading bits
        self._order = np.argsort(keys)
        self._keys, self._values = keys[self._order], np.array(list(scores.values()))[self._order]
        self._longest = max(map(len, scores))
        cells, first, shared = np.unique(self._keys >> _SHIFT, return_index=True, return_counts=True)
        self._first = np.full(1 << CELL_BITS, -1, dtype=np.int32)
        self._first[cells.view(np.int64)] = first
        self._most = shared.max()

    def _forward(self, data: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Log probability of each prefix of each word, and the arcs as ``(start, end, rows, piece)``."""
        total = np.full((data.shape[1] + 1, len(data)), -np.inf)
        total[0] = 0
        arcs = []
        for start in range(data.shape[1]):
            for end, h in enumerate(_hashes(data[:, : start + self._longest], start), start + 1):
                h = h * _BASE
                place = self._first.take((h >> _SHIFT).view(np.int64))
                rows = np.flatnonzero(place >= 0)
                place, wanted = place[rows], h[rows]
                for _ in range(self._most - 1):  # pieces of one cell follow each other
                    place += self._keys.take(place) < wanted
                    np.minimum(place, len(self._keys) - 1, out=place)
                found = self._keys.take(place) == wanted
                rows, place = rows[found], place[found]
                if len(rows):
                    total[end, rows] = np.logaddexp(total[end, rows], total[start, rows] + self._values[place])
                    arcs.append((start, end, rows, place))
        return total, arcs

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations."""
        out = np.empty(len(words))
        for own, data in _by_length(words):
            out[own] = self._forward(data)[0][-1]
        return out

    def piece_uses(self, words: list[bytes], n: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, in the order of ``pieces``, over words that occur ``n`` times."""
        uses = np.zeros(len(self._keys))
        for own, data in _by_length(words):
            total, arcs = self._forward(data)
            after = np.full_like(total, -np.inf)
            after[-1] = 0
            for start, end, rows, place in reversed(arcs):
                after[start, rows] = np.logaddexp(after[start, rows], after[end, rows] + self._values[place])
            for start, end, rows, place in arcs:
                share = np.exp(total[start, rows] + self._values[place] + after[end, rows] - total[-1, rows])
                np.add.at(uses, place, share * n[own][rows])
        out = np.empty_like(uses)
        out[self._order] = uses
        return out


def _rows(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1).astype(np.uint64)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words with a blank before each, as rows of bytes of one length, a few thousand at a time."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for k in range(0, len(group), 4096):
            own = group[k : k + 4096]
            yield own, _rows([b" " + words[i] for i in own])


def initial_lattice(pieces: list[bytes], end: float) -> Lattice:
    """Scores that fall with a piece's place in the vocabulary."""
    weight = {p: 1 / (k + 10) for k, p in enumerate(pieces)}
    norm = log(sum(weight.values()))
    return Lattice({p: log(w) - norm for p, w in weight.items()}, end)


def _tokens(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    data = (text or "").encode("utf-8", "replace").lower()
    starts, ends = spans(data)
    return data, starts, ends, word_hashes(data, starts).view(np.int64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, with about CHARS_AT_ONCE of text at a time."""
    for batch in batches:
        chars = np.cumsum([len(text or "") for text in batch["text"]], dtype=np.int64)
        for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(chars // CHARS_AT_ONCE)) + 1):
            if len(own):
                yield batch.iloc[own]


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, spelling, n)`` over all texts in column ``text``; the ends of texts are a word without spelling."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            yield pd.DataFrame({"word": list(n), "spelling": [spelling[w] for w in n], "n": list(n.values())})

        n: dict[int, int] = {}
        spelling: dict[int, bytes | None] = {END: None}
        for batch in batches:
            for text in batch["text"]:
                data, starts, ends, words = _tokens(text)
                found, first, times = np.unique(words, return_index=True, return_counts=True)
                n[END] = n.get(END, 0) + 1
                for w, k, t in zip(found.tolist(), first.tolist(), times.tolist()):
                    if w in n:
                        n[w] += t
                    else:
                        n[w] = t
                        spelling[w] = data[starts[k] : ends[k]]
            if len(n) > REMEMBERED:
                yield from rows()
                n, spelling = {}, {END: None}
        if n:
            yield from rows()

    counted = texts.mapInPandas(count, "word long, spelling binary, n long")
    return counted.groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))


def fit_lattice(words: DataFrame, pieces: list[bytes], first_passes: int = 3) -> Lattice:
    """Fit piece scores to counted words by expectation-maximisation, starting from the vocabulary's order.

    The first passes settle the scores on the frequent words; the last covers all words.
    """
    ends, total = words.agg(F.sum(F.when(F.col("word") == END, F.col("n"))), F.sum("n")).first()
    ends, total = ends or 0, total or 0
    spelled = words.where("spelling IS NOT NULL").select("spelling", "n")
    frequent = stored(spelled.where(F.col("n") >= total * FREQUENT), "frequent-words")
    lattice = initial_lattice(pieces, log(0.5))
    for chosen in [*[frequent] * first_passes, spelled]:

        def expect(batches: Iterator[pd.DataFrame], lattice: Lattice = lattice) -> Iterator[pd.DataFrame]:
            uses = np.zeros(len(lattice.pieces))
            for batch in batches:
                uses += lattice.piece_uses(batch["spelling"].tolist(), batch["n"].to_numpy())
            used = np.flatnonzero(uses)
            yield pd.DataFrame({"piece": used, "uses": uses[used]})

        weight = {p: 0.01 for p in pieces}
        expected = chosen.mapInPandas(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        for row in expected.collect():  # no more rows than pieces
            weight[pieces[row["piece"]]] += row["uses"]
        norm = log(sum(weight.values()) + ends + 1)
        lattice = Lattice({p: log(n) - norm for p, n in weight.items()}, log(ends + 1) - norm)
    return lattice


def score_texts(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """``(row, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``row`` is its id. Tokens are the words, A-Z lower-cased, and one end. ``score`` is the log10 probability of the text
    under the lattice; ``base_score`` that of its tokens under add-one smoothed
    counts, for comparison. A null text is an empty one, which is its end alone.
    ``vocabulary`` is a rank file; by default the one in the folder TOKENIZER_DIR.
    """
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    words = stored(count_words(training.select(F.col(text_col).alias("text"))), "words")
    lattice = fit_lattice(words, pieces)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = log10(total + distinct + 1)
    often = words.where(F.col("n") >= max(total * FREQUENT, 2)).select("word", "n").toPandas().sort_values("word")
    frequent, counts = often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, float] = {}
        gain = np.log10(counts + 1.0)
        for batch in _parts(batches):
            if len(known) > REMEMBERED:
                known.clear()
            known[END] = lattice.end
            found, spans_of = [], []
            for text in batch["text"]:
                data, starts, ends, words = _tokens(text)
                words, first, times = np.unique(np.append(words, END), return_index=True, return_counts=True)
                found.append((len(starts) + 1, words, times))
                spans_of.append((data, starts, ends, first))
            begins = np.cumsum([0, *(len(words) for _, words, _ in found)])
            distinct, at, place_of = np.unique(np.concatenate([f[1] for f in found]), return_index=True, return_inverse=True)
            owner = np.searchsorted(begins, at, side="right") - 1
            new = {}
            for w, k, own in zip(distinct.tolist(), (at - begins[owner]).tolist(), owner.tolist()):
                if w not in known:
                    data, starts, ends, first = spans_of[own]
                    new[w] = data[starts[first[k]] : ends[first[k]]]
            known.update(zip(new, lattice.word_scores(list(new.values())).tolist()))
            values = np.array([known[w] for w in distinct.tolist()])[place_of]
            rows = []
            for doc, begin, (n, words, times) in zip(batch["id"], begins.tolist(), found):
                value = float(times @ values[begin : begin + len(words)])
                place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
                here = frequent[place] == words if len(frequent) else np.zeros(len(words), dtype=bool)
                gained = float(times[here] @ gain[place[here]]) if here.any() else 0.0
                rows.append((doc, n, int(times[here].sum()), gained, value / log(10), words[~here], times[~here]))
            columns = ["id", "n_tokens", "n_known", "gain", "score", "rare", "times"]
            yield pd.DataFrame(rows, columns=columns).astype({"id": "Int64"})

    schema = "id long, n_tokens long, n_known long, gain double, score double, rare array<long>, times array<long>"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = stored(texts.mapInPandas(score, schema).withColumn("nth", F.monotonically_increasing_id()), "scored")
    # Rare words are no hot keys: their counts come by a join.
    rare = scored.select("nth", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "nth", F.col("r.rare").alias("word"), F.col("r.times").alias("times")
    )
    found = rare.join(words.select("word", "n"), "word").groupBy("nth").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_gain")
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(found, "nth", "left").select(
        F.col("id").alias("row"),
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (plus("gain", "more_gain") - F.col("n_tokens") * norm).alias("base_score"),
        "score",
    )


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out("doc_id")))
    return scores.select(F.col("row").alias("doc_id"), held_out("row").alias("held_out"), *scores.columns[1:])
