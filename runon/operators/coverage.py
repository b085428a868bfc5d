"""Read-depth tracks as runs of equal depth, and blacklist masking.

Depth is never expanded to single bases: interval ends become +1/-1 events,
events are summed per position, and a running sum inside fixed genome tiles
gives the depth. A small per-tile table carries the depth entering each tile
and the first event of the next tile, so no window spans a whole chromosome
of a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runon.operators.intervals import BROADCAST_MAX_ROWS, TASK_ROWS, at_most_rows, merge_intervals, spread
from runon.session import reuse

TILE = 1_000_000
#: Bases per bin of the list that masked regions are looked up in.
MASK_BIN = 65_536


def depth_runs(intervals: DataFrame, tile: int = TILE, by: Sequence[str] = ("sample",)) -> DataFrame:
    """Maximal runs of equal non-zero depth per track and chromosome.

    ``intervals``: ``sample, chrom, start, end`` (one row per covering record;
    repeats count). Output: ``sample, chrom, start, end, depth``. ``by`` names the
    columns that tell tracks apart, if not the sample alone.
    """
    iv = intervals.filter(F.col("end") > F.col("start"))
    tile_of = lambda c: F.floor(F.col(c) / tile).cast("long")
    # Nearly every event has a position of its own, so tiles are dealt out before events are summed. Intervals are
    # dealt out whole, to the tiles of their ends: a task that reads them holds half as many rows.
    touched = F.explode(F.array_distinct(F.array(tile_of("start"), tile_of("end")))).alias("tile")
    dealt = spread(iv.select(*by, "chrom", "start", "end", touched), *by, "chrom", "tile", rows=TASK_ROWS // 2)
    ends = F.array(*(F.struct(F.col(c).alias("pos"), F.lit(d).alias("d")) for c, d in (("start", 1), ("end", -1))))
    events = dealt.select(*by, "chrom", "tile", F.inline(ends)).where(tile_of("pos") == F.col("tile"))
    deltas = events.groupBy(*by, "chrom", "tile", "pos").agg(F.sum("d").alias("delta")).filter(F.col("delta") != 0)
    tiles = deltas.groupBy(*by, "chrom", "tile").agg(
        F.sum("delta").alias("_tsum"), F.min("pos").alias("_tfirst")
    )
    wt = Window.partitionBy(*by, "chrom").orderBy("tile")
    tiles = tiles.select(
        *by,
        "chrom",
        "tile",
        F.coalesce(F.sum("_tsum").over(wt.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_tfirst").over(wt).alias("_next_first"),
    )
    w = Window.partitionBy(*by, "chrom", "tile").orderBy("pos")
    joined = deltas.join(tiles, [*by, "chrom", "tile"])
    runs = joined.select(
        *by,
        "chrom",
        F.col("pos").alias("start"),
        F.coalesce(F.lead("pos").over(w), F.col("_next_first")).alias("end"),
        (F.col("_offset") + F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("long").alias("depth"),
    )
    return runs.filter((F.col("depth") != 0) & F.col("end").isNotNull())


def exclude_overlapping(records: DataFrame, mask: DataFrame) -> DataFrame:
    """Records (``chrom, start, end``...) that share no base with any ``mask`` interval.

    Merged, the mask is a sorted list of apart intervals, and a record can only touch the first
    one that ends after the record's start. So each interval is listed in the bins from the end of
    the one before to its own end, and a record looks in the bin of its start alone: one pass
    over the records, without a shuffle while the list, about a row per bin of the genome, is small.
    """
    before = F.lag("end", 1, -1).over(Window.partitionBy("chrom").orderBy("start"))
    merged = merge_intervals(mask.where(F.col("end") > F.col("start"))).withColumn("before", before)
    bins = F.sequence(F.floor(F.col("before") / MASK_BIN), F.floor((F.col("end") - 1) / MASK_BIN))
    listed = reuse(merged.select(F.col("chrom").alias("_mc"), F.col("start").alias("_ms"), F.col("end").alias("_me"), F.explode(bins).alias("_mb")))
    listed = F.broadcast(listed) if at_most_rows(listed, BROADCAST_MAX_ROWS) else listed
    first = (F.col("chrom") == F.col("_mc")) & (F.floor(F.col("start") / MASK_BIN) == F.col("_mb"))
    touches = (F.col("_ms") < F.col("end")) & (F.col("start") < F.col("_me")) & (F.col("start") < F.col("end"))
    return records.join(listed, first & touches, "left_anti")


def five_prime_marks(records: DataFrame) -> DataFrame:
    """The 5' base of each record as a 1-base interval: start on '+', end - 1 on '-'."""
    base = F.when(F.col("strand") == "-", F.col("end") - 1).otherwise(F.col("start"))
    return records.withColumns({"start": base, "end": base + 1})
