"""Counting, selection and normalisation jobs over a study folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.operators import counting, intervals, normalise, regions, selection
from runon.operators.counting import FIRSTSTRAND
from runon.plans.study import Study
from runon.sources.alignments import mapped_records

COUNT_COLUMNS = ["chrom", "start", "end", "gene_id", "transcript_id", "strand", "sample", "count"]


def promoter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opposite-strand records per promoter window and sample, zeros included."""
    return Study(spark, data_dir).count("promoters", FIRSTSTRAND).select(*COUNT_COLUMNS)


def body_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opposite-strand records per gene body and sample, zeros included."""
    return Study(spark, data_dir).count("bodies", FIRSTSTRAND).select(*COUNT_COLUMNS)


def long_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opposite-strand records per long-gene end and sample, zeros included."""
    return Study(spark, data_dir).count("long_gene_ends", FIRSTSTRAND).select(
        "chrom", "start", "end", "gene_id", "strand", "sample", "count"
    )


def desert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on either strand per gene desert and sample, zeros included."""
    return Study(spark, data_dir).count("deserts").select("chrom", "start", "end", "sample", "count")


def infer_strandedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gene-overlapping primary reads on the gene's strand and opposite, per sample."""
    return Study(spark, data_dir).strandedness


def count_region_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four region sets counted in one pass, strand rule from the first sample's library type."""
    return Study(spark, data_dir).count_all()


def overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (mapped record, gene) pair sharing a base, strands ignored."""
    study = Study(spark, data_dir)
    records = mapped_records(study.alignments).select(
        "sample",
        "qname",
        "flag",
        "chrom",
        F.col("start").alias("read_start"),
        F.col("end").alias("read_end"),
        F.col("strand").alias("read_strand"),
    )
    genes = study.genes.select(
        "chrom",
        "gene_id",
        F.col("start").alias("gene_start"),
        F.col("end").alias("gene_end"),
        F.col("strand").alias("gene_strand"),
    )
    pairs = intervals.overlap_join(records, genes, ("read_start", "read_end"), ("gene_start", "gene_end"))
    return pairs.select(
        "sample", "qname", "flag", "chrom", "read_start", "read_end", "read_strand",
        "gene_id", "gene_start", "gene_end", "gene_strand",
    )


def aggregate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pol III gene and transposon counts summed by family name."""
    study = Study(spark, data_dir)
    ann = study.annotation
    is_pol3 = (F.col("feature") == "transcript") & ann["attributes"].rlike(r'transcript_type "?polIII"?\s*;')
    regions_df = ann.filter(is_pol3 | (F.col("source") == "te_track")).select(
        F.col("seqname").alias("chrom"),
        (F.col("start") - 1).alias("start"),
        F.col("end").alias("end"),
        "strand",
        counting.family_name(F.col("attributes")).alias("family"),
    )
    counted = counting.count_overlaps(regions_df, study.counted, study.samples, FIRSTSTRAND)
    return counting.aggregate_families(counted)


# ---- transcript selection -------------------------------------------------


class Selection:
    """The transcript-selection chain of one study, built once per job."""

    def __init__(self, study: Study, distance: int = 1000, mode: str = "isolated"):
        self.study = study
        self.promoter_counts = study.count("promoters")
        self.body_counts = study.count("bodies")
        self.rpm = selection.rpm(self.promoter_counts)
        self.active = selection.active_promoters(self.rpm)
        self.top = selection.top_transcript(self.active)
        self.selected = selection.select_bodies(self.body_counts, self.top)
        self.unselected = selection.unselected_genes(study.genes, self.selected)
        self.kept = selection.neighbour_filter(self.selected, self.unselected, study.chrom_sizes, distance, mode)

    def filtered_counts(self) -> DataFrame:
        """Raw body counts of the kept transcripts, transcript id dropped."""
        kept_ids = self.kept.select("transcript_id").distinct()
        return self.body_counts.join(kept_ids, "transcript_id", "left_semi").select(
            "chrom", "start", "end", "gene_id", "strand", "sample", "count"
        )

    def funnel(self) -> DataFrame:
        return selection.selection_funnel(self.active, self.study.promoters, self.selected, self.study.bodies, self.kept)


def promoter_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per million per promoter row and sample, scaled by the sample's promoter total."""
    return selection.rpm(Study(spark, data_dir).count("promoters", FIRSTSTRAND))


def active_promoters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoter rows with mean RPM over samples strictly above 1."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).active


def top_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active, most downstream transcript of each gene."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).top


def select_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body counts of each gene's chosen transcript."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).selected.select(*COUNT_COLUMNS)


def unselected_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes without a selected body."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).unselected


def neighbour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected bodies whose transcript lies over 1 kb from the nearest unselected gene."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).kept


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the RPM, best-transcript and distance steps."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).funnel()


def filter_gene_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw body counts of one isolated, most active transcript per gene."""
    return Selection(Study(spark, data_dir, share_counts=("promoters", "bodies"))).filtered_counts()


def pausing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of reads at the promoter over that in the gene body, per active, isolated gene and sample.

    The promoter is the window around the start of the transcript whose body was chosen. The
    index is null without reads in the body.
    """
    study = Study(spark, data_dir, share_counts=("promoters", "bodies"))
    bodies = Selection(study).kept.select("chrom", "start", "end", "gene_id", "transcript_id", "strand")
    body = F.struct(F.col("start").alias("body_start"), F.col("end").alias("body_end")).alias("body")
    transcripts = regions.restore_transcripts(bodies.select("*", body), study.chrom_sizes)
    window = regions.promoters(transcripts, study.chrom_sizes, keep=("body",))
    both = bodies.select("*", body, F.lit(False).alias("promoter")).unionByName(window.withColumn("promoter", F.lit(True)))
    counted = counting.count_overlaps(both, study.counted, study.samples, study.library_type)
    at_promoter = F.col("promoter")
    length = F.max(F.when(at_promoter, F.col("end") - F.col("start")))
    per_gene = counted.groupBy("chrom", "body", "gene_id", "transcript_id", "strand", "sample").agg(
        F.sum(F.when(at_promoter, F.col("count")).otherwise(0)).alias("promoter_count"),
        F.sum(F.when(~at_promoter, F.col("count")).otherwise(0)).alias("body_count"),
        length.alias("length"),
    )
    start, end = F.col("body.body_start"), F.col("body.body_end")
    index = F.try_divide(F.col("promoter_count") / F.col("length"), F.col("body_count") / (end - start))
    return per_gene.select(
        "chrom", start.alias("start"), end.alias("end"), "gene_id", "transcript_id", "strand", "sample",
        "promoter_count", "body_count", index.alias("pausing_index"),
    )


# ---- normalisation ----------------------------------------------------------


class Normalisation:
    """Background cutoffs, expressed long-gene ends and size factors from counts of deserts and long-gene ends.

    ``samples`` is an array column of the sample names.
    """

    def __init__(self, deserts: DataFrame, long_ends: DataFrame, samples: Column, rule: str = "all", exclude: tuple[str, ...] = ()):
        if exclude:
            keep = ~F.col("sample").isin(*exclude)
            deserts, long_ends = deserts.filter(keep), long_ends.filter(keep)
            samples = F.filter(samples, lambda s: ~s.isin(*exclude))
        self.cutoffs = normalise.background_cutoff(deserts, samples)
        self.expressed = normalise.expressed_long_genes(long_ends, self.cutoffs, rule)
        self.size_factors = normalise.size_factors(long_ends, self.expressed, samples)

    @classmethod
    def of_study(cls, study: Study, rule: str = "all", exclude: tuple[str, ...] = ()) -> Normalisation:
        return cls(study.count("deserts"), study.count("long_gene_ends"), study.samples, rule, exclude)

    def model_factors(self) -> DataFrame:
        """``(sample, size_factor, basis)`` as the tests use them; samples without a positive factor are left out."""
        factors = self.size_factors.where("model_factor > 0")
        return factors.select("sample", F.col("model_factor").alias("size_factor"), "basis")


def background_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten times the mean per-base desert density, per sample."""
    return Normalisation.of_study(Study(spark, data_dir, share_counts=("deserts", "long_gene_ends"))).cutoffs


def expressed_long_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-gene ends denser than the background cutoff in every sample."""
    return Normalisation.of_study(Study(spark, data_dir, share_counts=("deserts", "long_gene_ends"))).expressed


def size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample totals over expressed long-gene ends divided by their mean, and the factors that the tests use."""
    return Normalisation.of_study(Study(spark, data_dir, share_counts=("deserts", "long_gene_ends"))).size_factors


def normalize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered body counts divided by size factors, with each gene's mean and variance."""
    study = Study(spark, data_dir, share_counts=True)
    counts = Selection(study).filtered_counts()
    return normalise.normalize_counts(counts, Normalisation.of_study(study).size_factors)


def exclude_samples(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ()) -> DataFrame:
    """Desert, long-gene-end and filtered body counts without the named samples."""
    study = Study(spark, data_dir, share_counts=True)
    counts = study.shared_counts.filter(F.col("region_set").isin("deserts", "long_gene_ends")).select("region_set", *COUNT_COLUMNS)
    bodies = Selection(study).filtered_counts().select(
        F.lit("filtered_bodies").alias("region_set"),
        "chrom", "start", "end", "gene_id",
        F.lit(None).cast("string").alias("transcript_id"),
        "strand", "sample", "count",
    )
    out = counts.unionByName(bodies)
    if names:
        out = out.filter(~F.col("sample").isin(*names))
    return out


def wide_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoter counts with one row per region and the counts of all samples in byte order."""
    from runon.sources.sinks import wide_counts

    counts = Study(spark, data_dir).count("promoters", FIRSTSTRAND)
    keys = ["chrom", "start", "end", "gene_id", "strand", "transcript_id"]
    return wide_counts(counts, keys, None)
