"""Counting alignments in regions, library strandedness and family sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runon.functions.columns import (
    DUPLICATE,
    QC_FAIL,
    SECOND_MATE,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    bit_set,
)
from runon.operators.intervals import overlap_join
from runon.sources.alignments import mapped_records

FIRSTSTRAND = "fr-firststrand"
SECONDSTRAND = "fr-secondstrand"
UNSTRANDED = "fr-unstranded"

ANY_STRAND = "*"


def sample_list(alignments: DataFrame) -> Column:
    """Scalar subquery: every sample of the alignments table, in byte order."""
    return alignments.select(F.sort_array(F.collect_set("sample"))).scalar()


def wanted_strand(library_type: str, region_strand: Column) -> Column:
    """Read strand that counts for a region: opposite, same or any ('*').

    Regions without a '+'/'-' strand count both strands.
    """
    stranded = region_strand.isin("+", "-")
    if library_type == FIRSTSTRAND:
        want = F.when(region_strand == "+", F.lit("-")).otherwise(F.lit("+"))
    elif library_type == SECONDSTRAND:
        want = region_strand
    else:
        return F.lit(ANY_STRAND)
    return F.when(stranded, want).otherwise(F.lit(ANY_STRAND))


def count_overlaps(
    regions: DataFrame,
    records: DataFrame,
    samples: Column,
    library_type: str = FIRSTSTRAND,
    stranded: bool = True,
) -> DataFrame:
    """Records per region row and sample, zeros included.

    ``regions`` has ``chrom, start, end`` and, when ``stranded``, ``strand``;
    ``records`` has ``sample, chrom, start, end, strand`` (one row per counted
    record; repeats count). Counting runs once per distinct interval and
    wanted strand, on a broadcast of the binned intervals when their size is
    proven small, so records are never shuffled before partial aggregation.
    ``samples`` is an array column of every sample to report.
    """
    strand_col = F.col("strand") if (stranded and "strand" in regions.columns) else F.lit(None).cast("string")
    keyed = regions.withColumn("_want", wanted_strand(library_type, strand_col) if stranded else F.lit(ANY_STRAND))
    intervals = keyed.select("chrom", F.col("start").alias("_rs"), F.col("end").alias("_re"), "_want").distinct()
    reads = records.select(
        "sample", "chrom", F.col("start").alias("_qs"), F.col("end").alias("_qe"), F.col("strand").alias("_qstrand")
    )
    pairs = overlap_join(reads, intervals, ("_qs", "_qe"), ("_rs", "_re"), weight="_n")
    pairs = pairs.filter((F.col("_want") == ANY_STRAND) | (F.col("_want") == F.col("_qstrand")))
    counts = pairs.groupBy("chrom", "_rs", "_re", "_want", "sample").agg(F.sum("_n").alias("count"))
    grid = keyed.withColumn("sample", F.explode(samples)).withColumn("_rs", F.col("start")).withColumn(
        "_re", F.col("end")
    )
    out = grid.join(counts, ["chrom", "_rs", "_re", "_want", "sample"], "left")
    return out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")).drop("_rs", "_re", "_want")


def counted_records(alignments: DataFrame) -> DataFrame:
    """Records counted in regions: mapped, not QC-failed, not duplicates; secondary hits and mates count."""
    return mapped_records(alignments, UNMAPPED | QC_FAIL | DUPLICATE)


def infer_strandedness(alignments: DataFrame, genes: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Per sample, share of gene-overlapping primary reads on the gene's and the opposite strand.

    Reads: primary, not QC-failed or duplicate, MAPQ >= 30; second mates are
    flipped. A read under genes of both strands is informative but neither.
    """
    records = mapped_records(alignments, UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE | SUPPLEMENTARY).filter(
        F.col("mapq") >= 30
    )
    flip = bit_set("flag", SECOND_MATE)
    records = records.withColumn(
        "strand",
        F.when(flip, F.when(F.col("strand") == "+", F.lit("-")).otherwise(F.lit("+"))).otherwise(F.col("strand")),
    )
    # A stable key per record row; repeated rows are told apart by their position in the input.
    records = records.withColumn("_rid", F.monotonically_increasing_id())
    gene_iv = genes.filter(F.col("strand").isin("+", "-")).select(
        "chrom", F.col("start").alias("_gs"), F.col("end").alias("_ge"), F.col("strand").alias("_gstrand")
    ).distinct()
    pairs = overlap_join(records, gene_iv, ("start", "end"), ("_gs", "_ge"))
    per_read = pairs.groupBy("sample", "_rid").agg(
        F.first("strand").alias("strand"),
        F.min("_gstrand").alias("_lo"),
        F.max("_gstrand").alias("_hi"),
    )
    kind = F.when(F.col("_lo") != F.col("_hi"), F.lit("neither")).when(
        F.col("_lo") == F.col("strand"), F.lit("same")
    ).otherwise(F.lit("opposite"))
    per_sample = per_read.groupBy("sample").agg(
        F.count(F.lit(1)).alias("informative"),
        F.count_if(kind == "same").alias("_same"),
        F.count_if(kind == "opposite").alias("_opp"),
    )
    all_samples = alignments.select("sample").distinct()
    out = all_samples.join(per_sample, "sample", "left").select(
        "sample",
        F.coalesce(F.col("informative"), F.lit(0)).cast("long").alias("informative"),
        F.try_divide(F.col("_same"), F.col("informative")).cast("double").alias("share_same"),
        F.try_divide(F.col("_opp"), F.col("informative")).cast("double").alias("share_opposite"),
    )
    return out.withColumn(
        "library_type",
        F.when(F.col("share_opposite") > threshold, F.lit(FIRSTSTRAND))
        .when(F.col("share_same") > threshold, F.lit(SECONDSTRAND))
        .otherwise(F.lit(UNSTRANDED)),
    )


def library_type_of(records: DataFrame, genes: DataFrame, samples: Column, threshold: float = 0.70) -> str:
    """Library type of the first sample (byte order) from informative placed records.

    ``records``: ``sample, chrom, start, end, strand`` already filtered to
    primary, unique records with second mates flipped.
    """
    gene_iv = genes.filter(F.col("strand").isin("+", "-")).select(
        "chrom", F.col("start").alias("_gs"), F.col("end").alias("_ge"), F.col("strand").alias("_gstrand")
    ).distinct()
    first = records.sparkSession.range(1).select(F.element_at(samples, 1).alias("sample"))
    mine = records.join(first, "sample", "left_semi").withColumn("_rid", F.monotonically_increasing_id())
    pairs = overlap_join(mine, gene_iv, ("start", "end"), ("_gs", "_ge"))
    per = pairs.groupBy("_rid").agg(F.first("strand").alias("s"), F.min("_gstrand").alias("lo"), F.max("_gstrand").alias("hi"))
    row = per.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("lo") == F.col("hi")) & (F.col("lo") == F.col("s"))).alias("same"),
        F.count_if((F.col("lo") == F.col("hi")) & (F.col("lo") != F.col("s"))).alias("opp"),
    ).first()
    if not row or not row["n"]:
        return UNSTRANDED
    if row["opp"] / row["n"] > threshold:
        return FIRSTSTRAND
    if row["same"] / row["n"] > threshold:
        return SECONDSTRAND
    return UNSTRANDED


# Name rewrites that reduce Pol III gene and transposon copy names to a family,
# applied in this order; a pattern that does not match leaves the name as is.
FAMILY_REWRITES = (
    (r".*gene_name (.*); transcript_type.*", "$1"),
    (r".*transcript_id (.*); family_id.*", "$1"),
    (r"(RNU6ATAC).*", "$1"),
    (r"(RNU6)-.*", "$1"),
)


def family_name(attributes: Column) -> Column:
    """Family of a region from its raw attribute text (quotes removed, then the rewrites)."""
    name = F.regexp_replace(attributes, '"', "")
    for pattern, repl in FAMILY_REWRITES:
        name = F.regexp_replace(name, pattern, repl)
    return name


def aggregate_families(family_counts: DataFrame) -> DataFrame:
    """Sum per-region counts by ``family`` and ``sample``."""
    return family_counts.groupBy("family", "sample").agg(F.sum("count").cast("long").alias("count"))
