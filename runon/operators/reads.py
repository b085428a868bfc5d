"""Read processing: quality and adapter trimming, length filter, read QC,
k-mer tables and ribosomal depletion.

Per-read logic is written with Spark's higher-order array functions, so it
runs in the JVM rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runon.operators.intervals import at_most_rows
from runon.session import reuse, stored

# Adapters probed per sample, in tie-break order: Illumina universal, Nextera, small RNA.
ADAPTERS = (
    ("illumina", "AGATCGGAAGAGC"),
    ("nextera", "CTGTCTCTTATA"),
    ("small_rna", "TGGAATTCTCGG"),
)
DEFAULT_ADAPTER = "AGATCGGAAGAGC"
# Bases from the start of one tile of a contig to the next.
TILE = 4096
READ_COLUMNS = ["sample", "run", "mate", "read_id", "record_no", "seq", "qual"]


def quality_keep_length(qual: str = "qual", q: int = 30) -> Column:
    """Bases kept by the 3' running-sum rule at quality ``q`` (Phred+33).

    Walking from the 3' end, ``s`` accumulates ``q - phred``; the walk stops
    when ``s`` turns negative, and the cut is where ``s`` was largest.
    """
    return F.expr(
        f"""
        CASE WHEN length({qual}) = 0 THEN 0 ELSE
          aggregate(
            reverse(zip_with(sequence(0, length({qual}) - 1),
                             transform(split({qual}, ''), c -> {q} - (ascii(c) - 33)),
                             (i, d) -> named_struct('i', i, 'd', d))),
            named_struct('s', 0L, 'best', 0L, 'c', CAST(length({qual}) AS BIGINT), 'stop', false),
            (acc, x) -> CASE
              WHEN acc.stop THEN acc
              WHEN acc.s + x.d < 0 THEN named_struct('s', acc.s, 'best', acc.best, 'c', acc.c, 'stop', true)
              WHEN acc.s + x.d > acc.best
                THEN named_struct('s', acc.s + x.d, 'best', acc.s + x.d, 'c', CAST(x.i AS BIGINT), 'stop', false)
              ELSE named_struct('s', acc.s + x.d, 'best', acc.best, 'c', acc.c, 'stop', false)
            END,
            acc -> acc.c)
        END"""
    )


def trim_quality(reads: DataFrame, q: int = 30) -> DataFrame:
    """Cut low-quality 3' ends; seq and qual are cut at the same place."""
    keep = quality_keep_length("qual", q)
    return reads.withColumn("_keep", keep).select(
        *[c for c in reads.columns if c not in ("seq", "qual")],
        F.expr("substr(seq, 1, _keep)").alias("seq"),
        F.expr("substr(qual, 1, _keep)").alias("qual"),
    ).select(*reads.columns)


def detect_adapter(reads: DataFrame) -> DataFrame:
    """Per sample, reads containing each standard adapter and the commonest one."""
    seq = F.upper(F.col("seq"))
    counts = reads.groupBy("sample").agg(
        *[F.count_if(F.contains(seq, F.lit(a))).alias(f"n_{name}") for name, a in ADAPTERS]
    )
    best = F.greatest(*[F.col(f"n_{name}") for name, _ in ADAPTERS])
    choice = F.when(best == 0, F.lit(DEFAULT_ADAPTER))
    for name, a in ADAPTERS:
        choice = choice.when(F.col(f"n_{name}") == best, F.lit(a))
    return counts.select(
        "sample", choice.alias("adapter"), *[F.col(f"n_{name}").cast("long") for name, _ in ADAPTERS]
    )


def adapter_cut(seq: str = "seq", adapter: str = "adapter", error_rate: float = 0.1, min_overlap: int = 2) -> Column:
    """Leftmost start of the adapter (or its prefix at the read end) within the error rate.

    Only substitutions are allowed; an N in the read counts as a mismatch.
    Returns the read length when there is no match. Read and adapter are
    compared as arrays of bases.
    """
    return F.expr(
        f"""
        coalesce(
          CASE WHEN length({seq}) >= {min_overlap} THEN
            aggregate(
              sequence(0, length({seq}) - {min_overlap}),
              named_struct('r', split(upper({seq}), ''), 'a', split({adapter}, ''), 'hit', CAST(NULL AS INT)),
              (acc, i) -> CASE
                WHEN acc.hit IS NOT NULL THEN acc
                WHEN size(filter(sequence(0, least(size(acc.r) - i, size(acc.a)) - 1),
                                 k -> acc.r[i + k] != acc.a[k]))
                     <= floor({error_rate} * least(size(acc.r) - i, size(acc.a)))
                  THEN named_struct('r', acc.r, 'a', acc.a, 'hit', i)
                ELSE acc
              END,
              acc -> acc.hit)
          END,
          length({seq}))"""
    )


def adapter_pattern(adapter: str, error_rate: float = 0.1, min_overlap: int = 2) -> str:
    """Regular expression whose leftmost match is the adapter cut of ``adapter_cut``.

    For each overlap ``m`` (the whole adapter anywhere, shorter prefixes only
    at the read end) the alternatives allow ``floor(error_rate * m)``
    substituted positions; '.' also matches N, which counts as a mismatch.
    """
    from itertools import combinations

    alternatives = []
    for m in range(len(adapter), min_overlap - 1, -1):
        prefix = adapter[:m]
        allowed = int(error_rate * m + 1e-9)
        end = "" if m == len(adapter) else "$"
        for k in range(allowed, -1, -1):
            for spots in combinations(range(m), k):
                alt = "".join("." if j in spots else prefix[j] for j in range(m))
                alternatives.append(alt + end)
    return "(" + "|".join(dict.fromkeys(alternatives)) + ")"


def trim_adapter(reads: DataFrame, adapters: DataFrame, error_rate: float = 0.1, min_overlap: int = 2) -> DataFrame:
    """Remove the 3' adapter chosen for each sample (one adapter row per sample, broadcast).

    The standard adapters are matched with a precompiled regular expression
    (``regexp_instr`` gives the leftmost cut in the JVM); any other adapter
    falls back to the array comparison of ``adapter_cut``.
    """
    per_sample = adapters.select("sample", "adapter")
    joined = reads.join(F.broadcast(per_sample) if at_most_rows(per_sample, 100_000) else per_sample, "sample", "left")
    joined = joined.withColumn("adapter", F.coalesce(F.col("adapter"), F.lit(DEFAULT_ADAPTER)))
    useq = F.upper(F.col("seq"))
    cut = adapter_cut(error_rate=error_rate, min_overlap=min_overlap)
    for _, a in reversed(ADAPTERS):
        pos = F.regexp_instr(useq, F.lit(adapter_pattern(a, error_rate, min_overlap)), F.lit(0))
        cut = F.when(F.col("adapter") == a, F.coalesce(F.nullif(pos, F.lit(0)) - 1, F.length("seq"))).otherwise(cut)
    joined = joined.withColumn("_cut", cut)
    return joined.select(
        *[c for c in reads.columns if c not in ("seq", "qual")],
        F.expr("substr(seq, 1, _cut)").alias("seq"),
        F.expr("substr(qual, 1, _cut)").alias("qual"),
    ).select(*reads.columns)


def filter_read_length(reads: DataFrame, min_length: int = 20) -> DataFrame:
    """Drop short reads; a paired read also needs its other mate, with all records of it long enough."""
    long_enough = F.length("seq") >= min_length
    pair = Window.partitionBy("run", "read_id")
    shortest = {m: F.min(F.when(F.col("mate") == m, F.length("seq"))).over(pair) for m in (1, 2)}
    other = F.when(F.col("mate") == 1, shortest[2]).otherwise(shortest[1])
    paired = reads.filter(F.col("mate") != 0).withColumn("_other", other)
    single = reads.filter((F.col("mate") == 0) & long_enough)
    return single.unionByName(paired.filter(long_enough & (F.col("_other") >= min_length)).drop("_other"))


def trim_reads(reads: DataFrame, q: int = 30, min_length: int = 20) -> tuple[DataFrame, DataFrame]:
    """Quality trim, adapter trim with each sample's adapter, then the length filter.

    Returns the surviving reads and the adapter table (detected on the
    untrimmed reads of mates 0 and 1).
    """
    adapters = detect_adapter(reads.filter(F.col("mate").isin(0, 1)))
    qtrim = trim_quality(reads.select(*READ_COLUMNS), q)
    atrim = stored(trim_adapter(qtrim, adapters), "trimmed-reads", compression="zstd")  # read by the filter and by later steps
    return filter_read_length(atrim, min_length), adapters


def read_qc(reads: DataFrame) -> DataFrame:
    """Per (sample, mate, position): bases seen, mean quality and base shares."""
    pairs = F.expr("zip_with(split(upper(seq), ''), split(qual, ''), (b, q) -> named_struct('b', b, 'q', ascii(q) - 33))")
    exploded = reads.select("sample", "mate", F.posexplode(pairs).alias("pos", "x"))
    exploded = exploded.filter(F.col("x.b") != "")
    agg = exploded.groupBy("sample", "mate", (F.col("pos") + 1).alias("position")).agg(
        F.count(F.lit(1)).alias("n_bases"),
        F.avg("x.q").alias("mean_quality"),
        *[F.avg(F.when(F.col("x.b") == b, 1.0).otherwise(0.0)).alias(f"frac_{b.lower()}") for b in "ACGTN"],
    )
    return agg.select(
        "sample", F.col("mate").cast("int"), F.col("position").cast("int"), F.col("n_bases").cast("long"),
        "mean_quality", "frac_a", "frac_c", "frac_g", "frac_t", "frac_n",
    )


def read_distributions(reads: DataFrame) -> DataFrame:
    """``(sample, mate, metric, value, reads)``: how reads are distributed by length, GC content and copies.

    Metrics are 'length', 'gc_percent' (G and C among all bases, rounded half up) and 'copies', the
    number of reads of the sample and mate with the same sequence. Equal reads are folded
    first, so only distinct sequences are shuffled after partial aggregation.
    """
    distinct = reads.groupBy("sample", "mate", F.upper("seq").alias("seq")).agg(F.count("*").alias("copies"))
    size = F.length("seq").cast("long")
    gc = size - F.length(F.translate("seq", "GC", ""))
    metrics = {"length": size, "gc_percent": F.floor((200 * gc + size) / (2 * size)), "copies": F.col("copies")}
    values = F.array(*(F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()))
    found = distinct.select("sample", F.col("mate").cast("int").alias("mate"), "copies", F.inline(values))
    return found.groupBy("sample", "mate", "metric", "value").agg(F.sum("copies").alias("reads"))


def distinct_reads(reads: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Library complexity per sample: exact read count and HyperLogLog++ distinct sequences."""
    agg = reads.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.approx_count_distinct("seq", rsd).cast("double").alias("distinct_estimate"),
    )
    return agg.withColumn("duplicate_rate", 1 - F.col("distinct_estimate") / F.col("n_reads"))


def reverse_complement(seq: Column) -> Column:
    return F.translate(F.reverse(seq), "ACGTNacgtn", "TGCANtgcan")


def sequence_tiles(sequences: DataFrame, keys: list[str], overlap: int, size: int = TILE, joined: bool = True) -> DataFrame:
    """Sequence chunks of any length cut anew: ``keys, tile, offset, text`` (upper case).

    A tile starts every ``size`` bases and runs ``overlap`` bases into the next
    ones, however many chunks that takes, so that no word is lost at a border.
    If not ``joined``, a row is what one chunk adds to one tile: ``keys, tile, at, text``, as bytes.
    """
    chunks = sequences.where("length(seq) > 0").select(
        *keys, F.col("offset").cast("long").alias("o"), F.upper("seq").cast("binary").alias("s")
    )
    parts = F.expr(
        f"""transform(
              sequence(greatest(0L, floor((o - {overlap}) / {size})), floor((o + length(s) - 1) / {size})),
              t -> named_struct('tile', t, 'at', greatest(o, t * {size}), 'text', substring(s,
                     CAST(greatest(o, t * {size}) - o + 1 AS INT),
                     CAST(least(o + length(s), (t + 1) * {size} + {overlap}) - greatest(o, t * {size}) AS INT))))"""
    )
    pieces = chunks.select(*keys, F.explode(parts).alias("p")).select(*keys, "p.*")
    if not joined:
        return pieces
    text = F.expr("array_join(transform(array_sort(collect_set(struct(at, text))), x -> CAST(x.text AS STRING)), '')")
    tiles = pieces.groupBy(*keys, "tile").agg(text.alias("text"))
    return tiles.select(*keys, "tile", (F.col("tile") * size).alias("offset"), "text")


def contig_kmers(sequences: DataFrame, k: int = 25) -> DataFrame:
    """Every k-base word of each contig with its 0-based position, upper-cased, A/C/G/T only."""
    tiles = sequence_tiles(sequences, ["path", "contig"], overlap=k - 1)
    ext = tiles.select("path", "contig", "offset", F.substring("text", 1, TILE).alias("seq"), F.col("text").alias("_ext"))
    # Words are cut inside one array expression so that exploded rows carry a
    # single 25-base word, not a copy of the whole extended tile.
    return words_at_positions(ext, "seq", "_ext", k).filter(F.col("kmer").rlike(f"^[ACGT]{{{k}}}$")).select(
        "kmer", "path", "contig", "pos"
    )


def words_at_positions(ext: DataFrame, seq: str, extended: str, k: int, piece: int = 200) -> DataFrame:
    """The k-base word starting at every position of ``seq`` (read from ``extended``).

    Long chunks are first cut into ``piece``-base pieces overlapping by
    ``k - 1`` (one small array expression per chunk), so exploding positions
    copies short strings and every word is a short, code-generated substring.
    """
    pieces = ext.select(
        *[c for c in ext.columns if c not in (seq, extended)],
        F.posexplode(
            F.expr(
                f"transform(sequence(0, CAST(ceil(length({seq}) / {piece}) AS INT) - 1),"
                f" i -> substr({extended}, i * {piece} + 1, {piece} + {k - 1}))"
            )
        ).alias("_i", "_piece"),
        F.length(seq).alias("_len"),
    )
    per = pieces.select(
        *[c for c in pieces.columns if c not in ("_piece", "_i", "_len")],
        "_piece",
        (F.col("_i") * piece).alias("_base"),
        F.explode(F.sequence(F.lit(0), F.least(F.lit(piece), F.col("_len") - F.col("_i") * piece) - 1)).alias("_p"),
    )
    out = per.select(
        *[c for c in per.columns if c not in ("_piece", "_base", "_p", "offset")],
        F.expr(f"substr(_piece, _p + 1, {k})").alias("kmer"),
        (F.col("offset") + F.col("_base") + F.col("_p")).alias("pos"),
    )
    return out.filter(F.length("kmer") == k)


def read_kmers(reads: DataFrame, k: int = 25) -> DataFrame:
    """Distinct-free k-mers of each read (upper-cased, windows with N skipped), with the read key."""
    words = reads.select(
        "run",
        "mate",
        "record_no",
        F.explode(
            F.expr(
                f"filter(transform(sequence(0, greatest(length(seq) - {k}, -1)), p -> substr(upper(seq), p + 1, {k})),"
                f" w -> length(w) = {k} AND NOT contains(w, 'N'))"
            )
        ).alias("kmer"),
    )
    return words


def deplete_rrna(reads: DataFrame, rrna: DataFrame, k: int = 25, pair_rule: str = "both") -> tuple[DataFrame, DataFrame]:
    """Drop reads sharing a k-mer with rRNA on either strand; returns (kept reads, hits per record).

    Single-end reads that hit are dropped. Pairs (matched on run and read
    id) are dropped when both mates hit (``pair_rule='both'``) or when
    either does (``'either'``). The rRNA word set has a proven size bound
    (the ribosomal contigs), so it is broadcast.
    """
    fwd = contig_kmers(rrna, k).select("kmer")
    rc = fwd.select(reverse_complement(F.col("kmer")).alias("kmer"))
    words = fwd.unionByName(rc).distinct()
    words = reuse(words)
    small = at_most_rows(words, 20_000_000)
    hits = read_kmers(reads, k).join(F.broadcast(words) if small else words, "kmer", "left_semi")
    hit_keys = hits.select("run", "mate", "record_no").distinct().withColumn("_hit", F.lit(True))
    marked = reads.join(hit_keys, ["run", "mate", "record_no"], "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(False))
    )
    w = Window.partitionBy("run", "read_id")
    if pair_rule == "both":
        pair_drop = F.max(F.when((F.col("mate") == 1) & F.col("_hit"), 1).otherwise(0)).over(w) + F.max(
            F.when((F.col("mate") == 2) & F.col("_hit"), 1).otherwise(0)
        ).over(w) == 2
    elif pair_rule == "either":
        pair_drop = F.max(F.when((F.col("mate") != 0) & F.col("_hit"), 1).otherwise(0)).over(w) == 1
    else:
        raise ValueError(f"unknown pair rule {pair_rule!r}")
    # Single reads and pairs go through one pass, so reads are not shuffled once for each kind.
    drop = F.when(F.col("mate") == 0, F.col("_hit")).otherwise(pair_drop)
    kept = marked.filter("mate IS NOT NULL").withColumn("_drop", drop).filter(~F.col("_drop")).select(*reads.columns)
    return kept, marked.select("sample", "run", "mate", "record_no", "_hit")
