"""Region jobs: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.operators import intervals, regions
from runon.plans.study import Study
from runon.session import stored
from runon.sources.annotation import parse_annotation


def gene_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes as 0-based BED6, patch contigs (names starting with H) dropped."""
    return Study(spark, data_dir).genes


def transcript_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts with gene and transcript ids on every contig."""
    return Study(spark, data_dir).transcripts


def promoter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """501-base windows around each transcript start, clamped to the contig."""
    return Study(spark, data_dir).promoters


def gene_body_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies of transcripts of at least 5 kb: 2.5 kb cut after the start, 500 b before the end."""
    return Study(spark, data_dir).bodies


def long_gene_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far ends of long genes beyond the reach of 10 minutes of treatment."""
    return Study(spark, data_dir).long_gene_ends


def density_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows near the start of each gene longer than 2.5 kb."""
    return regions.density_windows(Study(spark, data_dir).genes)


def gene_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged background regions beside genes whose nearest other gene is over 1 Mb away."""
    return Study(spark, data_dir).deserts


def sort_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes in natural chromosome order, then start, end and gene id, with a 1-based rank."""
    genes = Study(spark, data_dir).genes.select("chrom", "start", "end", "gene_id", "strand")
    return intervals.sort_intervals(genes, natural=True, tie_break=("gene_id", "strand"))


def slop_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene bodies widened back to full transcripts (2.5 kb upstream, 500 b downstream), clamped."""
    study = Study(spark, data_dir)
    return regions.restore_transcripts(study.bodies, study.chrom_sizes)


def merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist regions merged where they overlap or touch."""
    return Study(spark, data_dir).merged_blacklist()


def closest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest other gene of every gene, distance signed by the gene's strand, ties kept."""
    genes = Study(spark, data_dir).genes.select("chrom", "start", "end", "gene_id", "strand")
    found = intervals.closest(genes, genes)
    return found.select(
        "chrom",
        "start",
        "end",
        "gene_id",
        "strand",
        F.col("other_name").alias("other_gene_id"),
        "other_start",
        "other_end",
        "distance",
    )


def load_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed annotation rows with 0-based starts and an attribute map."""
    return parse_annotation(Study(spark, data_dir).annotation)


def build_region_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five region sets of the workflow, tagged by ``region_set``."""
    study = Study(spark, data_dir)
    genes = study.genes.select(
        F.lit("genes").alias("region_set"),
        "chrom",
        "start",
        "end",
        "gene_id",
        F.lit(None).cast("string").alias("transcript_id"),
        "strand",
    )
    return genes.unionByName(study.region_set_union())


def write_region_sets(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each region set as a headerless BED file in natural chromosome order.

    Deserts have three columns, genes and long-gene ends six with the gene as name; promoters and
    bodies have the transcript as a seventh.
    """
    from runon.sources.sinks import write_bed

    sets = stored(build_region_sets(spark, data_dir), "region-sets").withColumn("score", F.lit(None).cast("string"))
    place, gene = ["chrom", "start", "end"], ["gene_id", "score", "strand"]
    columns = {"deserts": place, "genes": place + gene, "long_gene_ends": place + gene}
    for name in ("genes", "long_gene_ends", "deserts", "promoters", "bodies"):
        part = sets.filter(F.col("region_set") == name).select(columns.get(name, [*place, *gene, "transcript_id"]))
        write_bed(part, f"{out_dir}/{name}.bed")
