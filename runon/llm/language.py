"""Languages of a document as a mixture.

Labelled documents give each language a distribution over letter trigrams. A
document is then taken as a mixture of languages: expectation-maximisation finds
the proportions that explain its trigrams best, and a language joins the set only
if the likelihood gains more than a penalty. So a quotation or a few shared words
do not change the answer, while a half-translated page shows both languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams share this many cells, which bounds the model whatever the corpus.
CELLS = 1 << 15
#: Expected number of labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000
STEPS = 25
PENALTY = 3.0  # per added language, times the log of the number of trigrams
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigram_cells(text: str) -> np.ndarray:
    """Cell of each three-byte run of the lower-cased text, with all but letters as single blanks."""
    data = f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-8", "replace")
    a = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    return ((a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761)) >> np.uint32(32 - 15)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    chance: np.ndarray  # cells x languages

    def mixture(self, text: str | None) -> tuple[list[tuple[str, float]], float]:
        """The languages of a text with their shares, largest first, and the largest share before selection.

        No languages for a null text, one without a letter, or an empty model.
        """
        if not self.languages or text is None or not _LETTER.search(text):
            return [], 0.0
        cells, n = np.unique(trigram_cells(text), return_counts=True)
        p, total = self.chance[cells], n.sum()
        shares, _ = _fit(p, n)
        by_share = np.argsort(-shares, kind="stable")
        best = None
        for size in range(1, len(by_share) + 1):
            chosen = by_share[:size]
            own, likelihood = _fit(p[:, chosen], n)
            value = likelihood - PENALTY * size * np.log(total)
            if best is not None and value <= best[0]:
                break
            best = (value, chosen, own)
        _, chosen, own = best
        order = np.argsort(-own, kind="stable")
        return [(self.languages[chosen[k]], float(own[k])) for k in order], float(shares[chosen[order[0]]])


def _fit(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of ``p`` for counts ``n``, and the log-likelihood."""
    weights = np.full(p.shape[1], 1 / p.shape[1])
    if p.shape[1] > 1:
        for _ in range(STEPS):
            weights = weights * ((n / (p @ weights)) @ p) / n.sum()
    return weights / weights.sum(), float(n @ np.log(p @ weights))


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Trigram distributions from about ``sample_rows`` of the rows that have a text and a language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    n = rows.select("lang").count()
    if n > sample_rows:
        rows = rows.sample(fraction=sample_rows / n, seed=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if text:
                    own = cells.setdefault(lang, np.zeros(CELLS, dtype=np.int64))
                    own += np.bincount(trigram_cells(text), minlength=CELLS)
        for lang, own in cells.items():
            k = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "cell": k, "n": own[k]})

    counted = rows.mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most CELLS rows a language
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.full((CELLS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts[own["cell"], k] += own["n"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def languages(text: Column | str, model: LanguageModel) -> Column:
    """Struct ``lang``, ``score`` (its share, 0 to 1) and ``mixture`` (all selected languages with their shares).

    ``lang`` is ``und`` with score 0 where the text is null or has no letter.
    """

    @F.pandas_udf("lang string, score double, mixture array<struct<lang: string, share: double>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, score = model.mixture(text)
            rows.append(
                (found[0][0] if found else UNDETERMINED, min(score, 1.0), [{"lang": a, "share": b} for a, b in found])
            )
        return pd.DataFrame(rows, columns=["lang", "score", "mixture"])

    return identify(text)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that carry a label."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture"
    )
