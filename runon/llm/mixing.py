"""Mixing sources to target weights.

Each source's documents stand in a fixed random order, cut into blocks of words.
A source that should fill the mix beyond its size is read again from the start, so
its quota is a number of blocks. A splitting tree deals the quotas of all sources
to output shards: at each node a multivariate hypergeometric draw decides how many
blocks of each source go left, exactly as if all blocks had been shuffled. Each
shard then takes its own permuted blocks, and its documents are shuffled there.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runon.llm.words import WORD_PATTERN

#: Words in a block at least; blocks grow with the corpus, as no more than MOST_BLOCKS can be drawn.
BLOCK_WORDS, MOST_BLOCKS = 4096, 500_000_000
#: Output shards at least, and words in a shard of a large corpus.
SHARDS, SHARD_WORDS = 64, 500_000_000
CYCLE = (5.0, 2.0, 1.0)
TOTAL_SHARE, MOST_REPEATS = 1.5, 2.0


@dataclass(frozen=True)
class Source:
    name: str | None
    rows: int
    size: int
    target: float


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``repeats`` times its size.

    What a capped source leaves goes to the others by weight. If the caps hold
    less than ``total``, every source is at its cap.
    """
    caps, weights = repeats * np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    free = weights > 0
    targets = np.zeros(len(caps))
    while free.any():
        share = (total - targets[~free].sum()) * weights * free / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        free &= ~over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """``shards`` x sources: blocks of each source for each shard.

    Columns add up to ``quotas`` and shard sizes differ by one block at most.
    """
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def split(own: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = own
            return
        middle = (first + last) // 2
        n = int(own.sum())
        left = n * (middle - first) // (last - first)
        draw = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(own, left, method="marginals")
        split(draw, first, middle)
        split(own - draw, middle, last)

    split(np.asarray(quotas, dtype=np.int64), 0, shards)
    return out


def block_quotas(targets: list[float]) -> tuple[int, np.ndarray]:
    """Words in a block, and the number of blocks of each source that hold its target."""
    words = max(BLOCK_WORDS, -(-int(sum(targets)) // MOST_BLOCKS))
    return words, np.array([-(-int(np.ceil(t)) // words) for t in targets], dtype=np.int64)


def plan_sources(docs: DataFrame, size: str, source: str, weights: dict[str | None, float] | None) -> list[Source]:
    """Totals and target of each source, by code point with null last. Without weights they follow ``CYCLE``."""
    found = docs.groupBy(source).agg(F.count("*").alias("rows"), F.sum(size).alias("words")).collect()
    found = sorted(found, key=lambda r: (r[0] is None, r[0] or ""))  # one row a source
    share = [CYCLE[k % len(CYCLE)] if weights is None else weights.get(r[0], 0.0) for k, r in enumerate(found)]
    sizes = np.array([r["words"] for r in found], dtype=float)
    targets = capped_targets(sizes, np.array(share), TOTAL_SHARE * sizes.sum(), MOST_REPEATS)
    return [Source(r[0], r["rows"], r["words"], float(t)) for r, t in zip(found, targets)]


def mix(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    text_col: str = "text",
    source_col: str = "source",
    shards: int | None = None,
    seed: int = 0,
    size_col: str | None = None,
) -> DataFrame:
    """``(row, size, source_size, target, taken, draws)``: one row per document.

    ``row`` is the whole input row, so that its column names clash with nothing.
    ``taken`` counts the words that the mix takes from the document, repeats
    included, and ``draws`` lists for each time its ``shard``, ``place`` in the
    shard and ``words``. One document a source may be cut where its quota ends;
    all others come whole. Same rows, same result. Documents without words are
    never drawn; a null source is a source of its own. ``size_col`` names a column
    that already holds the word counts; the texts are then not needed. Without ``shards`` their
    number follows the size of the mix.
    """
    content = f"row.`{size_col or text_col}`"
    size = F.col(content).cast("long") if size_col else word_count(content)
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", size.alias("size"), F.col(f"row.`{source_col}`").alias("source")
    )
    sources = plan_sources(sized, "size", "source", weights)
    spark = docs.sparkSession
    # Buckets, and documents in each, both grow with the square root of a source's documents.
    # An Arrow table needs no Python workers to become rows, and those would keep their memory after that.
    table = spark.createDataFrame(
        pa.table(
            {
                "k": pa.array(range(len(sources)), pa.int32()),
                "name": pa.array([s.name for s in sources], pa.string()),
                "source_size": pa.array([s.size for s in sources], pa.int64()),
                "target": pa.array([s.target for s in sources], pa.float64()),
                "buckets": pa.array([isqrt(s.rows) + 1 for s in sources], pa.int64()),
            }
        )
    )
    block_words, quotas = block_quotas([s.target for s in sources])
    shards = shards or max(SHARDS, int(sum(s.target for s in sources) // SHARD_WORDS))
    ends = split_quotas(quotas, shards, seed).cumsum(axis=0)

    # Words before each document in its source's random order: sums over buckets, then within one.
    order = F.xxhash64(F.lit(seed), content, *[f"row.`{c}`" for c, t in docs.dtypes if t in ("bigint", "int")])
    keyed = (
        sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("order", order)
        .withColumn("bucket", F.pmod("order", "buckets"))
    )
    sums = keyed.groupBy("k", "bucket").agg(F.sum("size").alias("words"))
    offsets = sums.select(
        "k", "bucket", (F.sum("words").over(Window.partitionBy("k").orderBy("bucket")) - F.col("words")).alias("before")
    )
    within = F.sum("size").over(
        Window.partitionBy("k", "bucket").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = keyed.withColumn("within", within - F.col("size")).join(offsets, ["k", "bucket"])

    @F.pandas_udf("int")
    def shard_of(k: pd.Series, block: pd.Series) -> pd.Series:
        out = np.empty(len(k), dtype=np.int32)
        for source in k.unique():
            own = np.flatnonzero(k == source)
            out[own] = np.searchsorted(ends[:, source], _permuted(block.to_numpy()[own], int(quotas[source])), side="right")
        return pd.Series(out)

    at = F.col("before") + F.col("within")
    turns = F.sequence(F.lit(0), F.ceil(F.lit(MOST_REPEATS)).cast("int") - 1)
    words = lambda turn: F.greatest(
        F.lit(0), F.least("size", F.round("target").cast("long") - turn * F.col("source_size") - at)
    )
    starts = F.transform(turns, lambda t: F.struct((t * F.col("source_size") + at).alias("start"), words(t).alias("words")))
    # Spark copies a deterministic function into the filters on its result, and each copy takes
    # a Python worker of its own in every task.
    once = shard_of.asNondeterministic()
    columns = ["row", "size", "source_size", "target"]
    drawn = placed.select(*columns, "k", "order", F.filter(starts, lambda d: d.words > 0).alias("d"))
    block = lambda n: F.coalesce(F.floor(F.get("d", F.lit(n)).start / block_words), F.lit(0)).cast("long")
    repeats = int(np.ceil(MOST_REPEATS))
    drawn = drawn.select("*", *(once("k", block(n)).alias(f"shard{n}") for n in range(repeats)))
    draws = F.transform(
        "d",
        lambda d, n: F.struct(
            F.get(F.array(*(f"shard{n}" for n in range(repeats))), n).alias("shard"),
            F.xxhash64("order", n).alias("place"),
            d.words.alias("words"),
        ),
    )
    taken = F.aggregate("d", F.lit(0).cast("long"), lambda a, d: a + d.words)
    return drawn.select(*columns, taken.alias("taken"), draws.alias("draws"))


def _permuted(block: np.ndarray, n: int) -> np.ndarray:
    """A fixed permutation of the block numbers below ``n``."""
    step = int(n * 0.618) | 1
    while np.gcd(step, n) > 1:
        step += 2
    return (np.minimum(block, n - 1) * step + n // 3) % max(n, 1)


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: input rows, each as often as it was drawn, shard by shard in shuffled order.

    A document that its source's quota cuts by half or more is left out, any other comes whole.
    """
    drawn = mixed.select("row", "size", F.explode("draws").alias("draw")).where("2 * draw.words > size")
    return drawn.repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.place").select("row.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    return mix(sized, size_col="words").select("row.doc_id", "size", "source_size", "target", "taken", "draws")
