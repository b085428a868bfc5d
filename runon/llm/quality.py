"""Rules that reject documents of poor quality, applied as a short-circuit cascade.

A rule says what it rejects and nothing about when it runs. ``plan_cascade`` tries
all rules on a sample, notes what each costs and how much it rejects, and puts
those first that reject most per second. A document leaves at the first rule that
rejects it. The order changes the time taken, never which documents are kept.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runon.llm.words import SPACES, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
_LETTERS = re.compile(r"[^\W\d_]+")


class Text:
    """A text and the measures that rules share; each is taken when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> np.ndarray:
        return word_hashes(self.text.encode("utf-8", "replace"))

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(chr(c)) for c in SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES.decode())]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of three that the text holds twice or more."""
        if self.n_words < 4:
            return 0
        _, place, count = np.unique(window_hashes(self.words, 3), return_inverse=True, return_counts=True)
        again = count[place] > 1
        covered = np.zeros(self.n_words, dtype=bool)
        for k in range(3):
            covered[k : k + len(again)] |= again
        return int(covered.sum())

    @cached_property
    def letters(self) -> str:
        return "".join(_LETTERS.findall(self.text))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


#: A text must be long enough to judge and not repeat itself.
BASE_RULES = (
    Rule("short", lambda t: t.n_words < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Signs of tables, markup, menus, shouting and data dumps. Ordinary prose stays far from each limit.
RULES = BASE_RULES + (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 4 * len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("few_letters", lambda t: 2 * len(t.letters) < t.word_chars),
    Rule("shouting", lambda t: 2 * sum(map(str.isupper, t.letters)) > len(t.letters)),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plan_cascade(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> tuple[Rule, ...]:
    """The rules by rejections per second of work, measured on at most ``sample_rows`` documents.

    Rules that reject nothing there come last, cheapest first. An empty table
    leaves the order as it is.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cost, hits = np.zeros(len(rules)), np.zeros(len(rules), dtype=int)
            for text in batch["text"]:
                for k, rule in enumerate(rules):
                    fresh = Text(text)  # a rule pays for every measure that it needs
                    began = time.perf_counter()
                    hits[k] += bool(rule.rejects(fresh))
                    cost[k] += time.perf_counter() - began
            yield pd.DataFrame({"rule": range(len(rules)), "cost": cost, "hits": hits})

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    found = sample.mapInPandas(measure, "rule int, cost double, hits long")
    totals = {r["rule"]: (r["cost"], r["hits"]) for r in found.groupBy("rule").agg(
        F.sum("cost").alias("cost"), F.sum("hits").alias("hits")).collect()}
    if not totals:
        return rules
    order = sorted(totals, key=lambda k: (-totals[k][1] / max(totals[k][0], 1e-9), totals[k][0]))
    return tuple(rules[k] for k in order)


def judged(text: Column | str, cascade: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = ()) -> Column:
    """Struct of the asked ``measures``, ``kept``, and the first rule in ``cascade`` that rejects the text.

    A null text counts as an empty one. Only the text column is sent to Python;
    measures that are not asked for are taken only if a rule gets to them.
    """
    fields = "".join(f"{m} long, " for m in measures)

    @F.pandas_udf(f"{fields}kept boolean, rejected_by string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in map(Text, texts):
            by = next((rule.name for rule in cascade if rule.rejects(t)), None)
            rows.append((*(getattr(t, m) for m in measures), by is None, by))
        return pd.DataFrame(rows, columns=[*measures, "kept", "rejected_by"])

    return judge(text)


def judged_documents(spark, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    verdict = judged("text", plan_cascade(docs), MEASURES)
    short_or_repeated = (F.col("q.n_words") < 50) | (100 * F.col("q.n_repeat_words") > 50 * F.col("q.n_words"))
    return docs.select("doc_id", verdict.alias("q")).select(
        "doc_id", *(f"q.{m}" for m in MEASURES), short_or_repeated.alias("base_failed"), "q.kept", "q.rejected_by"
    )
