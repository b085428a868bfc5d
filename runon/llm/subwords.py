"""Byte-pair encoding by a deterministic automaton, and decoding.

A merge file says which pairs of adjacent symbols join, in which order. It is compiled
once, by one gadget per merge, into an automaton whose arcs are tokens and whose paths
are exactly the right token sequences. At first every symbol may follow every other: one
state with a loop for each. The merge of ``u`` and ``v`` then

* adds the arc ``uv`` wherever ``u`` leaves, to the state that ``v`` leads to, and
* redirects ``u`` to a copy of its state without the arc ``v``, and without the later arcs
  that begin as ``v`` does, because ``v`` has joined ``u`` before they could form.

So all arcs of one token lead to the same state, and a state differs from the one it was
copied from by a set of missing arcs. Arcs are numbered such that each gadget removes one
range of numbers; a state's table is the sorted bounds of its missing ranges.

Every beginning of a word has exactly one path. So encoding follows the arcs that match
from each place that it reaches, longest first, and never reaches a place twice: its work
is at most the word's length times that of the longest token.
"""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

VOCABULARY = "word_bpe_49k.json"
#: Encoded words that a Python process remembers between texts, each of at most 32 characters.
REMEMBERED, SHORT = 200_000, 32
#: Texts that a task holds in encoded form at once.
ROWS_AT_ONCE = 256


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    """The compiled merges of a vocabulary.

    ``merges`` lists pairs of token strings in order; ``vocabulary`` numbers all tokens.
    Every merge must come after those that make its parts. ``word_end`` marks the last
    symbol of a word.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        parts = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        made_by = {y: k for k, (_, _, y) in enumerate(parts)}
        if len(made_by) < len(parts) or any(made_by.get(p, -1) >= k for k, (u, v, _) in enumerate(parts) for p in (u, v)):
            raise ValueError("each token must come from one merge, after the merges that make its parts")
        self.symbols = [[vocabulary[c] for c in byte_letters()], [vocabulary[c + word_end] for c in byte_letters()]]
        self._number_arcs(parts, [y for y in vocabulary.values() if y not in made_by])
        live, states = self._add_gadgets(parts)
        self._build_tables(parts, live, states)

    def _number_arcs(self, parts, symbols) -> None:
        """Number tokens such that those that begin with the same token, latest merge first, follow it directly."""
        starts_with: dict[int, list[tuple[int, int]]] = {}
        for k, (u, _, y) in enumerate(parts):
            starts_with.setdefault(u, []).append((k, y))
        self.number: dict[int, int] = {}
        self.later: dict[int, tuple[list[int], list[int]]] = {}  # merges that extend a token, latest first: -merge, last number
        todo = [(y, False, None, 0) for y in reversed(symbols)]
        while todo:
            y, done, of, k = todo.pop()
            if not done:
                self.number[y] = len(self.number)
                todo.append((y, True, of, k))
                todo += [(z, False, y, m) for m, z in starts_with.get(y, [])]  # the latest is popped first
            elif of is not None:
                merged, ends = self.later.setdefault(of, ([], []))
                merged.append(-k)
                ends.append(len(self.number))

    def _missing(self, v: int, k: int) -> tuple[int, int]:
        """Range of arcs that begin with ``v`` and form at merge ``k`` or later, ``v`` included."""
        merged, ends = self.later.get(v, ([], []))
        n = bisect_right(merged, -k)
        return self.number[v], ends[n - 1] if n else self.number[v] + 1

    def _add_gadgets(self, parts):
        """State of each token that has arcs. A state is None at a word's end, else (state copied from, missing range)."""
        last = set(self.symbols[1]) - set(self.symbols[0])
        live = {y: None if y in last else () for side in self.symbols for y in side}
        for k, (u, v, y) in enumerate(parts):
            if u not in live or v not in live or live[u] is None:
                continue
            arc, state = self.number[v], live[u]
            while state and not state[1] <= arc < state[2]:
                state = state[0]
            if state:  # v never follows u, so this merge never happens
                continue
            live[y] = live[v]
            live[u] = (live[u], *self._missing(v, k))
        return live, {id(s): s for s in live.values()}

    def _build_tables(self, parts, live, states) -> None:
        bounds, where = [], {}
        for key, state in states.items():
            missing = []
            while state:
                missing.append(state[1:])
                state = state[0]
            begin, reach = len(bounds), -1
            for start, stop in sorted(missing):
                if start > reach:
                    bounds += [start, stop]
                elif stop > reach:
                    bounds[-1] = stop
                reach = max(reach, stop)
            where[key] = (begin, len(bounds))
        self.bounds = bounds
        self.ids = [0] * len(self.number)
        self.state = [(0, 0)] * len(self.number)
        for y, state in live.items():
            self.ids[self.number[y]] = y
            self.state[self.number[y]] = where[id(state)]
        spelled = {y: (end, b) for end, side in enumerate(self.symbols) for b, y in enumerate(side)}
        spelled = {y: (b + 256 * end,) for y, (end, b) in spelled.items()}
        for u, v, y in parts:
            spelled[y] = spelled[u] + spelled[v]
        self.spellings: dict = {}  # symbol -> (token spelled so far or -1, what may follow)
        for y in sorted(live, key=lambda y: len(spelled[y])):
            *begin, last = spelled[y]
            place = self.spellings
            for symbol in begin:
                token, after = place.get(symbol, (-1, None))
                if after is None:
                    after = {}
                    place[symbol] = (token, after)
                place = after
            place[last] = (self.number[y], None)
        del self.number, self.later, self.symbols

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        symbols = list(word.encode())
        if not symbols:
            return []
        symbols[-1] += 256
        n = len(symbols)
        arrived, came_from = [-1] * (n + 1), [0] * (n + 1)
        fitting: list[tuple[int, int, int]] = []  # arcs to try: (from, to, arc), the longest last
        place = 0
        while place < n:
            after, end = self.spellings, place
            while after:
                arc, after = after.get(symbols[end], (-1, None)) if end < n else (-1, None)
                end += 1
                if arc >= 0:
                    fitting.append((place, end, arc))
            while True:
                start, place, arc = fitting.pop()
                low, high = self.state[arrived[start]] if start else (0, 0)
                if not (bisect_right(self.bounds, arc, low, high) - low) & 1:
                    break
            arrived[place], came_from[place] = arc, start
        ids = []
        while n:
            ids.append(self.ids[arrived[n]])
            n = came_from[n]
        return ids[::-1]


class _Known(dict):
    """Encoded ids of the short words seen so far."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __reduce__(self):
        return _Known, (self.automaton,)

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.automaton.encode(word), dtype="<u4").tobytes()
        if len(word) <= SHORT:
            self[word] = ids
        return ids


class Subwords:
    """Encoder and decoder of a vocabulary file: lower-cased words, each with an end mark on its last symbol.

    The file holds the pattern of words, the merges and the special tokens, whose strings in
    a text stand for their ids. Characters that no word matches, white space among them, leave
    no token.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.automaton = MergeAutomaton(model["vocab"], list(map(tuple, model["merges"])), model["end_of_word_suffix"] or "")
        self.special = {t: np.array([k], dtype="<u4").tobytes() for t, k in added.items()}
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.exact = Sequence([NFC(), Lowercase()]), Split(Regex(pattern), "removed", invert=True)
        self.assigned: set[str] = set()
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        self.known = _Known(self.automaton)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text; a null or empty text has none."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(
            self.special.get(part) or b"".join(map(self.known.__getitem__, self.split(part)))
            for part in self.marks.split(text or "")
        )

    def split(self, text: str) -> list[str]:
        """Lower-cased words of a text.

        The libraries know different versions of Unicode. They agree on all characters that
        Python's own tables have; texts with newer ones take the slower way through the
        library whose vocabulary this is.
        """
        new = set(text) - self.assigned
        if any(unicodedata.category(c) == "Cn" for c in new):
            normal, words = self.exact
            return [word for word, _ in words.pre_tokenize_str(normal.normalize_str(text))]
        self.assigned |= new
        # Letters are lowered one by one, so the sigma that ends a word is not special.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def encode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """``(doc_id, ids)``: token ids of every whole text, as little-endian unsigned 32-bit numbers.

    A null text has no ids, like an empty one. Repeated rows are encoded each; other columns
    are left out. ``vocabulary`` is a file that the driver can read, by default the one in the
    folder TOKENIZER_DIR; the compiled automaton, some megabytes, is broadcast.
    """
    subwords = docs.sparkSession.sparkContext.broadcast(Subwords(_path(vocabulary)))

    def ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[k : k + ROWS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part["doc"].astype("Int64"), "ids": [subwords.value.encode(t) for t in part["text"]]})

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInPandas(ids, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the labels of the arcs that the ids name, with a space between.

    Labels are the vocabulary's own strings, in which letters stand for bytes and an end
    mark closes each word. No ids or null ids give an empty text.
    """
    with open(_path(vocabulary), encoding="utf-8") as f:
        file = json.load(f)
    names = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
    labels = encoded.sparkSession.sparkContext.broadcast([t for t, _ in sorted(names.items(), key=lambda x: x[1])])

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[k : k + ROWS_AT_ONCE]
                label = labels.value.__getitem__
                text = [" ".join(map(label, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in part["ids"]]
                yield part.assign(doc_id=part["doc_id"].astype("Int64"), text=text)

    return encoded.select("doc_id", "ids").mapInPandas(texts, "doc_id long, ids binary, text string")


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
