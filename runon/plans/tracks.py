"""Coverage and alignment-record jobs over a study folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.functions.columns import FIRST_MATE, SECOND_MATE, bit_set, bit_unset
from runon.operators import coverage, records
from runon.operators.counting import FIRSTSTRAND
from runon.plans.counts import Normalisation
from runon.plans.study import Study
from runon.sources.alignments import mapped_records, parse_alignments, write_sorted_alignments
from runon.sources.sinks import write_bedgraph

RECORD_COLUMNS = ["sample", "qname", "flag", "chrom", "start", "end", "strand"]


def exclude_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped records that share no base with a blacklisted region."""
    study = Study(spark, data_dir)
    mapped = mapped_records(study.alignments).select(*RECORD_COLUMNS)
    return coverage.exclude_overlapping(mapped, study.blacklist).select(*RECORD_COLUMNS)


def raw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth runs per sample of all mapped records, strands pooled, nothing masked."""
    mapped = mapped_records(Study(spark, data_dir).alignments)
    return coverage.depth_runs(mapped.select("sample", "chrom", "start", "end"))


def coverage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth runs per sample after removing records in blacklisted regions."""
    study = Study(spark, data_dir)
    mapped = mapped_records(study.alignments).select("sample", "chrom", "start", "end")
    return coverage.depth_runs(coverage.exclude_overlapping(mapped, study.blacklist))


def five_prime_tracks(spark: SparkSession, data_dir: str, flag: int = FIRST_MATE) -> DataFrame:
    """Depth of 5' ends per sample, blacklist removed.

    Records need all bits of ``flag``: first mates by default, which leaves single-end samples
    without a track; 0 takes every record.
    """
    study = Study(spark, data_dir)
    mapped = mapped_records(study.alignments).filter(bit_set("flag", flag))
    kept = coverage.exclude_overlapping(mapped.select("sample", "chrom", "start", "end", "strand"), study.blacklist)
    return coverage.depth_runs(coverage.five_prime_marks(kept))


def strand_runs(study: Study) -> DataFrame:
    """Depth of 5' ends per sample and transcript strand, blacklist removed, as runs of equal depth.

    Single-end reads and first mates count, so samples of both kinds have tracks. The strand is the
    transcript's by the study's library type.
    """
    records = mapped_records(study.alignments).filter(bit_unset("flag", SECOND_MATE)).select("sample", "chrom", "start", "end", "strand")
    marks = coverage.five_prime_marks(coverage.exclude_overlapping(records, study.blacklist))
    if study.library_type == FIRSTSTRAND:
        marks = marks.withColumn("strand", F.translate("strand", "+-", "-+"))
    return coverage.depth_runs(marks, by=("sample", "strand"))


def strand_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-on signal per sample and transcript strand: depth of 5' ends, and depth over the sample's factor.

    ``signal`` is null where the sample has no factor.
    """
    study = Study(spark, data_dir, share_counts=("deserts", "long_gene_ends"))
    factors = Normalisation.of_study(study).model_factors().select("sample", "size_factor")
    runs = strand_runs(study).join(F.broadcast(factors), "sample", "left")
    signal = F.col("depth") / F.col("size_factor")
    return runs.select("sample", "strand", "chrom", "start", "end", "depth", signal.alias("signal"))


def write_tracks(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write bedGraph folders: coverage and 5' tracks per sample, and signal tracks per sample and strand."""
    write_bedgraph(coverage_tracks(spark, data_dir), f"{out_dir}/coverage")
    write_bedgraph(five_prime_tracks(spark, data_dir), f"{out_dir}/five_prime")
    scaled = strand_tracks(spark, data_dir).where("signal IS NOT NULL")
    write_bedgraph(scaled, f"{out_dir}/strands", by=("sample", "strand"), value="signal")


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample mapping report."""
    return records.alignment_summary(Study(spark, data_dir).alignments)


def unmapped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with both mates unmapped, one row per mate."""
    return records.unmapped_pairs(Study(spark, data_dir).alignments)


def approx_fragment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fragment-length percentiles of paired samples."""
    return records.fragment_quantiles(Study(spark, data_dir).alignments)


def store_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record typed as a 0-based interval with strand, mate, primary flag and NH."""
    return parse_alignments(Study(spark, data_dir).alignments)


def write_alignments(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store typed alignments so that one region can be read alone (see ``read_region``)."""
    write_sorted_alignments(store_alignments(spark, data_dir), out_dir)
