"""Words and word sequences of a text as 64-bit hashes, computed with NumPy inside a task.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return: ``[^\\x20\\x09-\\x0D]+`` on the text. Equal words
have equal hashes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Documents whose results a task holds at once.
ROWS_AT_ONCE = 256
SPACES = b" \t\n\x0b\x0c\r"
#: The same words as a regular expression for Spark's JVM functions.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[list(SPACES)] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, a few at a time, so that results of long texts don't pile up in a task."""
    for batch in batches:
        for k in range(0, len(batch), ROWS_AT_ONCE):
            yield batch[k : k + ROWS_AT_ONCE]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection, so equality is kept)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    gap = np.ones(len(text) + 2, dtype=bool)
    _IS_SPACE.take(np.frombuffer(text, dtype=np.uint8), out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, starts: np.ndarray | None = None) -> np.ndarray:
    """One hash per word of the text, in order."""
    if starts is None:
        starts = spans(text)[0]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    steps = np.diff(starts, append=len(text))
    place = np.ones(len(text) - starts[0], dtype=np.int64)  # place of each byte in its word
    place[0] = 0
    place[starts[1:] - starts[0]] -= steps[:-1]
    np.cumsum(place, out=place)
    data = np.frombuffer(text, dtype=np.uint8)[starts[0] :]
    return mixed(np.add.reduceat(_VALUE.take(data) * _power(int(steps.max())).take(place), starts - starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one run, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    last = len(words) - size + 1
    out = words[:last].copy()
    for k in range(1, size):
        out = mixed(out * _BASE + words[k : last + k])
    return out
