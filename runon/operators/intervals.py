"""Interval algebra on 0-based half-open ``[start, end)`` intervals.

Catalyst has no interval join, so overlaps are found by an equi-join on
``(chrom, bin)`` followed by the exact range test; nearest neighbours are
found with sorted windows (an as-of join), never by pairing all intervals
of a chromosome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runon.functions.columns import natural_key
from runon.session import reuse

DEFAULT_BIN = 16384
# Largest number of binned rows of the region side that is broadcast to every
# task of an overlap join; larger region sets use a shuffled join instead.
BROADCAST_MAX_ROWS = 2_000_000
# Distinct rows of one (chrom, bin) that a task takes when both sides are shuffled;
# fuller bins are split.
BIN_ROWS = 500_000
# Rows that a task groups by many different keys.
TASK_ROWS = 500_000


def at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than that many."""
    return df.limit(max_rows + 1).count() <= max_rows


def spread(df: DataFrame, *keys: str, rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many partitions as keep each at about ``rows`` rows.

    What a task then holds for its keys does not grow with the table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-df.count() // rows)), *keys)


def bin_intervals(df: DataFrame, start: str, end: str, bin_size: int, out: str = "_bin") -> DataFrame:
    """One row per fixed-size genomic bin an interval touches; empty intervals are dropped."""
    return df.filter(F.col(end) > F.col(start)).withColumn(
        out,
        F.explode(
            F.sequence(
                F.floor(F.col(start) / bin_size).cast("long"),
                F.floor((F.col(end) - 1) / bin_size).cast("long"),
            )
        ),
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_interval: tuple[str, str] = ("start", "end"),
    right_interval: tuple[str, str] = ("r_start", "r_end"),
    chrom: str = "chrom",
    bin_size: int = DEFAULT_BIN,
    broadcast_right: bool | None = None,
    strand: str = "any",
    strands: tuple[str, str] = ("strand", "r_strand"),
    weight: str | None = None,
) -> DataFrame:
    """All (left, right) row pairs on one chromosome sharing at least one base.

    ``strand`` restricts them to pairs on the 'same' or the 'opposite' strand, read from
    the two columns ``strands``; rows without '+' or '-' then have no pair.

    Both sides are cut into bins of ``bin_size`` bases and joined on
    ``(chrom, bin)``; a pair is emitted only in the bin holding the larger of
    the two starts, so no ``distinct`` is needed and repeated rows stay
    repeated. Column names other than ``chrom`` must differ between sides.
    The right side is broadcast when its binned size is proven small;
    otherwise both sides are shuffled (see ``_shuffled``). With ``weight``, equal
    left rows may come as one pair, and that column says how many they are.
    """
    if strand not in ("any", "same", "opposite"):
        raise ValueError(f"unknown strand rule {strand!r}")
    ls, le = left_interval
    rs, re = right_interval
    lb = bin_intervals(left, ls, le, bin_size, "_bin")
    rb = bin_intervals(right, rs, re, bin_size, "_bin")
    if broadcast_right is None:
        # The region side is cached so that the size check and the join read
        # it once; it is broadcast only when its row count is proven small.
        rb = reuse(rb)
        broadcast_right = at_most_rows(rb, BROADCAST_MAX_ROWS)
    if broadcast_right:
        joined = lb.join(F.broadcast(rb), [chrom, "_bin"], "inner").withColumn("_copies", F.lit(1).cast("long"))
    else:
        joined = _shuffled(left, rb, left_interval, chrom, bin_size)
    keep = (
        (F.col(ls) < F.col(re))
        & (F.col(rs) < F.col(le))
        & (F.col("_bin") == F.floor(F.greatest(F.col(ls), F.col(rs)) / bin_size))
    )
    if strand != "any":
        a, b = (F.col(c) for c in strands)
        keep = keep & a.isin("+", "-") & b.isin("+", "-") & ((a == b) if strand == "same" else (a != b))
    found = joined.filter(keep).drop("_bin")
    if weight:
        return found.withColumnRenamed("_copies", weight)
    if broadcast_right:
        return found.drop("_copies")
    return found.withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")


def _shuffled(left: DataFrame, right_binned: DataFrame, interval: tuple[str, str], chrom: str, bin_size: int) -> DataFrame:
    """Pairs in one bin, with both sides shuffled and ``_copies`` of each left row.

    Reads pile up at few places. So equal left rows are folded into one first, and the rows
    of each bin are counted: a bin with more than BIN_ROWS is split into as many parts as that
    takes, and only its own regions are copied to each part.
    """
    folded = reuse(left.groupBy(*left.columns).agg(F.count("*").alias("_copies")))
    binned = bin_intervals(folded, *interval, bin_size, "_bin")
    counted = binned.groupBy(chrom, "_bin").agg(F.ceil(F.count("*") / BIN_ROWS).alias("_parts"))
    full = F.broadcast(counted.where("_parts > 1"))  # at most one row per BIN_ROWS rows, and per bin of the genome
    parts = F.coalesce("_parts", F.lit(1))
    spread = binned.join(full, [chrom, "_bin"], "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts)).drop("_parts")
    each = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    copied = right_binned.join(full, [chrom, "_bin"], "left").withColumn("_part", each).drop("_parts")
    return spread.join(copied, [chrom, "_bin", "_part"]).drop("_part")


def slop(
    df: DataFrame,
    sizes: DataFrame | None,
    upstream: int,
    downstream: int,
    stranded: bool = True,
) -> DataFrame:
    """Widen intervals, upstream/downstream following the strand, clamped to ``[0, size]``.

    ``sizes`` has ``chrom, size``; contigs absent from it get no upper clamp.
    Unstranded widening treats every row as '+'.
    """
    minus = (F.col("strand") == "-") if stranded else F.lit(False)
    left = F.when(minus, F.lit(downstream)).otherwise(F.lit(upstream))
    right = F.when(minus, F.lit(upstream)).otherwise(F.lit(downstream))
    widened = df.withColumn("start", F.greatest(F.col("start") - left, F.lit(0)).cast("long")).withColumn(
        "end", (F.col("end") + right).cast("long")
    )
    if sizes is None:
        return widened
    cols = widened.columns
    sized = widened.join(F.broadcast(sizes.select("chrom", F.col("size").alias("_size"))), "chrom", "left")
    return sized.withColumn(
        "end", F.when(F.col("_size").isNull(), F.col("end")).otherwise(F.least(F.col("end"), F.col("_size")))
    ).select(*cols)


def merge_intervals(df: DataFrame, chrom: str = "chrom") -> DataFrame:
    """Union of overlapping or touching intervals per chromosome, strand ignored.

    A running maximum of earlier ends marks where a new merged interval
    begins; a running sum of those breaks numbers the groups.
    """
    w = Window.partitionBy(chrom).orderBy("start", "end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = df.select(chrom, "start", "end").withColumn("_prev_end", F.max("end").over(before))
    marked = marked.withColumn(
        "_break", F.when(F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end")), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(chrom, "_grp").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_grp")


def rank_in_order(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a dense 1..n row number in a total order without a single-partition window.

    Rows are range-partitioned and sorted; each partition numbers its rows
    locally in Arrow batches, and a tiny table of partition sizes gives each
    partition its offset.
    """
    spark = df.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    keyed = df.withColumns({f"_o{i}": c for i, c in enumerate(order)})
    keys = [f"_o{i}" for i in range(len(order))]
    ordered = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    schema = T.StructType(
        ordered.schema.fields
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())]
    )

    def number(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        seen = 0
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_pid"] = pid
            pdf["_local"] = range(seen, seen + len(pdf))
            seen += len(pdf)
            yield pdf

    numbered = reuse(ordered.mapInPandas(number, schema))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_offset", *keys)
    )


def sort_intervals(df: DataFrame, natural: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Order intervals by chromosome (natural or byte order), start, end and ``tie_break``, with a rank."""
    chrom_key = natural_key("chrom") if natural else F.col("chrom")
    order = [chrom_key, F.col("chrom"), F.col("start"), F.col("end"), *[F.col(c) for c in tie_break]]
    return rank_in_order(df, order)


def _nearest_ahead(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For each query the nearest target position at or beyond it whose name differs.

    queries: ``_qid, chrom, _pos, _name``; targets: ``chrom, _pos, _name``.
    Returns ``_qid, _hit`` (null when no target qualifies). Targets are cut
    into runs of consecutive positions sharing a name; a query whose nearest
    target has its own name jumps to the start of the following run.
    """
    events = targets.select("chrom", "_pos", "_name").distinct()
    asc = Window.partitionBy("chrom").orderBy("_pos", "_name")
    events = events.withColumn(
        "_chg", F.when(F.lag("_name").over(asc) == F.col("_name"), 0).otherwise(1)
    ).withColumn("_run", F.sum("_chg").over(asc.rowsBetween(Window.unboundedPreceding, 0)))
    runs = events.groupBy("chrom", "_run").agg(F.min("_pos").alias("_first"))
    runs = runs.withColumn("_next_first", F.lead("_first").over(Window.partitionBy("chrom").orderBy("_run")))

    tagged = queries.select(
        "chrom", "_pos", F.lit(0).alias("_kind"), "_name", "_qid", F.lit(None).cast("long").alias("_run")
    ).unionByName(
        events.select("chrom", "_pos", F.lit(1).alias("_kind"), "_name", F.lit(None).cast("long").alias("_qid"), "_run")
    )
    # Descending order with a backward frame: the last target seen before a
    # query is the nearest one at or beyond it (ties at one position go to
    # the smallest name, the first of them in ascending order).
    desc = (
        Window.partitionBy("chrom")
        .orderBy(F.col("_pos").desc(), F.col("_kind").desc(), F.col("_name").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    near = F.last(
        F.when(F.col("_kind") == 1, F.struct(F.col("_pos").alias("p"), F.col("_name").alias("n"), F.col("_run").alias("r"))),
        ignorenulls=True,
    ).over(desc)
    found = tagged.withColumn("_near", near).filter(F.col("_kind") == 0)
    found = found.join(
        runs.withColumnRenamed("_run", "_near_run"), (found["chrom"] == runs["chrom"]) & (F.col("_near.r") == F.col("_near_run")), "left"
    ).select(
        "_qid",
        F.when(F.col("_near").isNull(), F.lit(None))
        .when(F.col("_near.n") != F.col("_name"), F.col("_near.p"))
        .otherwise(F.col("_next_first"))
        .alias("_hit"),
    )
    return found


def nearest_candidates(
    a: DataFrame,
    b: DataFrame,
    a_name: str = "gene_id",
    b_name: str = "gene_id",
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Nearest other-named ``b`` rows on each side of every distinct ``a`` interval.

    ``a``: ``chrom, start, end, strand, <a_name>``; ``b``: ``chrom, start,
    end, <b_name>``. Returns ``chrom, start, end, strand, <a_name>, _bn, _bs,
    _be, _dist, _side`` where ``_side`` is 'overlap' (distance 0, any
    other-named b sharing a base), 'left' or 'right' (the tied nearest b
    entirely below or above, distance = gap + 1). Only ``a`` rows with a
    candidate appear.
    """
    qkeys = ["chrom", "start", "end", "strand", a_name]
    q = a.select(*qkeys).distinct().withColumn("_qid", F.xxhash64(*qkeys))
    tb = b.select(
        "chrom",
        F.col("start").alias("_bs"),
        F.col("end").alias("_be"),
        F.col(b_name).alias("_bn"),
    )
    over = overlap_join(q, tb, ("start", "end"), ("_bs", "_be"), bin_size=bin_size).filter(
        F.col("_bn") != F.col(a_name)
    )
    over = over.select(*qkeys, "_bn", "_bs", "_be", F.lit(0).cast("long").alias("_dist"), F.lit("overlap").alias("_side"))

    # The left side is the right side on mirrored coordinates.
    right_hit = _nearest_ahead(
        q.select("_qid", "chrom", F.col("end").alias("_pos"), F.col(a_name).alias("_name")),
        tb.select("chrom", F.col("_bs").alias("_pos"), F.col("_bn").alias("_name")),
    )
    left_hit = _nearest_ahead(
        q.select("_qid", "chrom", (-F.col("start")).alias("_pos"), F.col(a_name).alias("_name")),
        tb.select("chrom", (-F.col("_be")).alias("_pos"), F.col("_bn").alias("_name")),
    )
    qh = q.join(right_hit.withColumnRenamed("_hit", "_rhit"), "_qid").join(
        left_hit.withColumnRenamed("_hit", "_lhit"), "_qid"
    )
    right = (
        qh.filter(F.col("_rhit").isNotNull())
        .join(tb, (qh["chrom"] == tb["chrom"]) & (F.col("_bs") == F.col("_rhit")) & (F.col("_bn") != F.col(a_name)))
        .select(
            *[qh[k] for k in qkeys],
            "_bn",
            "_bs",
            "_be",
            (F.col("_bs") - F.col("end") + 1).alias("_dist"),
            F.lit("right").alias("_side"),
        )
    )
    left = (
        qh.filter(F.col("_lhit").isNotNull())
        .join(tb, (qh["chrom"] == tb["chrom"]) & (F.col("_be") == -F.col("_lhit")) & (F.col("_bn") != F.col(a_name)))
        .select(
            *[qh[k] for k in qkeys],
            "_bn",
            "_bs",
            "_be",
            (F.col("start") - F.col("_be") + 1).alias("_dist"),
            F.lit("left").alias("_side"),
        )
    )
    return over.unionByName(right).unionByName(left)


def closest(
    a: DataFrame,
    b: DataFrame,
    a_name: str = "gene_id",
    b_name: str = "gene_id",
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Nearest ``b`` rows (other name, same chromosome) for every ``a`` row; all ties kept.

    ``a``: ``chrom, start, end, strand, <a_name>`` and any other columns;
    ``b``: ``chrom, start, end, <b_name>``. Output: ``a``'s columns plus
    ``other_name, other_start, other_end, distance``. Distance is 0 when the
    intervals share a base, else the gap plus one, negative when ``b`` is
    upstream of ``a`` (left on '+' or '.', right on '-'). Rows of ``a`` with no
    candidate get nulls.
    """
    qkeys = ["chrom", "start", "end", "strand", a_name]
    cands = nearest_candidates(a, b, a_name, b_name, bin_size)
    best = cands.withColumn("_min", F.min("_dist").over(Window.partitionBy(*qkeys))).filter(
        F.col("_dist") == F.col("_min")
    )
    upstream = F.when(F.col("strand") == "-", F.col("_side") == "right").otherwise(F.col("_side") == "left")
    signed = F.when(F.col("_side") == "overlap", F.lit(0)).when(upstream, -F.col("_dist")).otherwise(F.col("_dist"))
    best = best.select(
        *qkeys,
        F.col("_bn").alias("other_name"),
        F.col("_bs").alias("other_start"),
        F.col("_be").alias("other_end"),
        signed.cast("long").alias("distance"),
    )
    return a.join(best, qkeys, "left")
