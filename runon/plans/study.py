"""A study's tables and the region and count sets derived from them.

:class:`Study` wires sources to operators once, so every job reuses the same
definitions (and Spark reuses identical sub-plans within one job).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runon.operators import counting, regions
from runon.operators.intervals import merge_intervals
from runon.sources.tables import read_table

REGION_SETS = ("long_gene_ends", "deserts", "promoters", "bodies")


class Study:
    """Lazily built DataFrames of one study stored as Parquet tables in ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, treatment_min: float = 10, share_counts: bool | tuple[str, ...] = False
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.treatment_min = treatment_min
        # Jobs that need several region sets count them all in one pass over
        # the alignments and keep that table (see ``shared_counts``).
        self.share_counts = share_counts

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # ---- region sets -------------------------------------------------
    @cached_property
    def annotation(self) -> DataFrame:
        return self.table("annotation")

    @cached_property
    def chrom_sizes(self) -> DataFrame:
        return self.table("chrom_sizes").select("chrom", "size")

    @cached_property
    def genes(self) -> DataFrame:
        return regions.gene_regions(self.annotation)

    @cached_property
    def transcripts(self) -> DataFrame:
        return regions.transcript_regions(self.annotation)

    @cached_property
    def promoters(self) -> DataFrame:
        return regions.promoters(self.transcripts, self.chrom_sizes)

    @cached_property
    def bodies(self) -> DataFrame:
        return regions.gene_bodies(self.transcripts)

    @cached_property
    def long_gene_ends(self) -> DataFrame:
        return regions.long_gene_ends(self.genes, self.treatment_min)

    @cached_property
    def deserts(self) -> DataFrame:
        return regions.gene_deserts(self.genes)

    @cached_property
    def blacklist(self) -> DataFrame:
        return self.table("blacklist").select("chrom", "start", "end")

    def merged_blacklist(self) -> DataFrame:
        return merge_intervals(self.blacklist)

    # ---- alignments and counts ---------------------------------------
    @cached_property
    def alignments(self) -> DataFrame:
        return self.table("alignments")

    @cached_property
    def samples(self):
        """Array column (scalar subquery) of every sample in the alignments, byte order."""
        return counting.sample_list(self.alignments)

    @cached_property
    def counted(self) -> DataFrame:
        return counting.counted_records(self.alignments)

    @cached_property
    def strandedness(self) -> DataFrame:
        return counting.infer_strandedness(self.alignments, self.genes)

    @cached_property
    def library_type(self) -> str:
        """Library type of the first sample in byte order: the strand rule of the whole analysis.

        Only that sample's records are read: its name comes to the driver as
        one literal, so the filter reaches the Parquet scan.
        """
        first = self.alignments.agg(F.min("sample")).first()[0]
        if first is None:
            return counting.UNSTRANDED
        mine = self.alignments.filter(F.col("sample") == F.lit(first))
        row = counting.infer_strandedness(mine, self.genes).select("library_type").first()
        return row[0] if row is not None else counting.UNSTRANDED

    @cached_property
    def shared_counts(self) -> DataFrame:
        """All four region sets counted once by the study's strand rule, kept for reuse.

        The table has one row per region row and sample; it is checkpointed
        to the shared folder when one is configured, else cached.
        """
        from runon.operators.model import materialize

        sets = REGION_SETS if self.share_counts is True else tuple(self.share_counts)
        union = self.region_set_union(sets)
        counted = counting.count_overlaps(union, self.counted, self.samples, self.library_type)
        return materialize(counted)

    def count(self, region_set: str, library_type: str | None = None) -> DataFrame:
        """Counts of one region set per region row and sample, zeros included.

        Without ``library_type`` the strand rule is the one inferred from the data.
        """
        shared = REGION_SETS if self.share_counts is True else tuple(self.share_counts or ())
        if region_set in shared and library_type is None:
            part = self.shared_counts.filter(F.col("region_set") == region_set).drop("region_set")
            if region_set == "long_gene_ends":
                return part.drop("transcript_id")
            if region_set == "deserts":
                return part.select("chrom", "start", "end", "sample", "count")
            return part
        if region_set == "deserts":
            return counting.count_overlaps(self.deserts, self.counted, self.samples, stranded=False)
        source = {
            "long_gene_ends": self.long_gene_ends,
            "promoters": self.promoters,
            "bodies": self.bodies,
        }[region_set]
        return counting.count_overlaps(source, self.counted, self.samples, library_type or self.library_type)

    def region_set_union(self, sets: tuple[str, ...] = REGION_SETS) -> DataFrame:
        """The counted region sets in one table tagged by ``region_set``."""
        parts = [
            self.long_gene_ends.select(
                F.lit("long_gene_ends").alias("region_set"),
                "chrom", "start", "end", "gene_id",
                F.lit(None).cast("string").alias("transcript_id"),
                "strand",
            ),
            self.deserts.select(
                F.lit("deserts").alias("region_set"),
                "chrom", "start", "end",
                F.lit(None).cast("string").alias("gene_id"),
                F.lit(None).cast("string").alias("transcript_id"),
                F.lit(None).cast("string").alias("strand"),
            ),
            self.promoters.select(F.lit("promoters").alias("region_set"), "chrom", "start", "end", "gene_id", "transcript_id", "strand"),
            self.bodies.select(F.lit("bodies").alias("region_set"), "chrom", "start", "end", "gene_id", "transcript_id", "strand"),
        ]
        parts = [p for p, name in zip(parts, REGION_SETS) if name in sets]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def count_all(self, library_type: str | None = None) -> DataFrame:
        """All four region sets counted in a single pass over the alignments."""
        lt = library_type or self.library_type
        return counting.count_overlaps(self.region_set_union(), self.counted, self.samples, lt).select(
            "region_set", "chrom", "start", "end", "gene_id", "transcript_id", "strand", "sample", "count"
        )
