"""Differential-transcription jobs: design, model fitting, testing and reports.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runon.operators import model, normalise, samples
from runon.plans.counts import Normalisation, Selection
from runon.plans.study import Study

CASE = "Dex_TNF_10min"
CONTROL = "Dex_noTNF_10min"
RESULT_COLUMNS = ["gene_id", "base_mean", "log2_fold_change", "lfc_se", "stat", "pvalue", "padj", "dispersion"]


def derive_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and batch of every sample, read from its name."""
    return samples.derive_design(Study(spark, data_dir).alignments)


class Analysis:
    """Counts to test results, for one case-control contrast or for several of one fit.

    Counts, design and normalisation come from the study unless given. Samples without a
    positive factor have no reads to scale by and take no part.
    """

    def __init__(
        self,
        study: Study | None = None,
        case: str = CASE,
        control: str = CONTROL,
        counts: DataFrame | None = None,
        design: DataFrame | None = None,
        batch: bool = False,
        exclude: tuple[str, ...] = (),
        norm: Normalisation | None = None,
    ):
        self.case = case
        self.control = control
        self.batch = batch
        self.norm = norm or Normalisation.of_study(study, exclude=exclude)
        self.factors = model.materialize(self.norm.model_factors())
        if counts is None:
            counts = Selection(study).filtered_counts()
        if design is None:
            design = samples.derive_design(study.alignments)
        scaled = F.broadcast(self.factors.select("sample"))  # excluded samples have no factor either
        self.counts = counts.join(scaled, "sample", "left_semi")
        self.design = design.join(scaled, "sample", "left_semi")

    def model_table(self, strict_factors: bool = False) -> DataFrame:
        """The per-gene model table; ``strict_factors`` uses the size factors as defined
        (null when no long-gene end is expressed) instead of the fitting fallback."""
        factors = self.norm.size_factors.select("sample", "size_factor") if strict_factors else self.factors
        return model.model_table(self.counts, factors, self.design, self.control, self.batch)

    def dispersions(self):
        if not hasattr(self, "_disp"):
            self._disp = model.estimate_dispersions(self.model_table())
        return self._disp

    def tested(self) -> DataFrame:
        disp, _ = self.dispersions()
        return model.wald_test(disp, f"condition_{self.case}")

    def results(self) -> DataFrame:
        if not hasattr(self, "_results"):
            adjusted, self.filter_info = model.adjust_pvalues(self.tested())
            self._results = model.materialize(adjusted.select(*RESULT_COLUMNS))
        return self._results

    def conditions(self) -> list[str]:
        return sorted(r[0] for r in self.design.select("condition").distinct().collect())

    def compared(self, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        """Results of every ``(case, control)`` pair of conditions, all tested from one fit.

        ``padj`` is adjusted within each pair.
        """
        absent = {c for pair in pairs for c in pair} - set(self.conditions())
        if absent:
            raise ValueError(f"no sample has the condition {', '.join(sorted(absent))}")
        weights = [{f"condition_{case}": 1.0, f"condition_{control}": -1.0} for case, control in pairs]
        tested = model.wald_tests(self.dispersions()[0], weights)  # the reference level has no coefficient
        results = []
        for k, (case, control) in enumerate(pairs):
            adjusted, _ = model.adjust_pvalues(tested.where(F.col("contrast") == k))
            named = F.lit(case).alias("case_condition"), F.lit(control).alias("control_condition")
            results.append(adjusted.select(*named, *RESULT_COLUMNS))
        return model.materialize(reduce(DataFrame.union, results))

    def stabilised(self) -> DataFrame:
        """Variance-stabilised normalised counts under an intercept-only trend (blind to the design)."""
        blind_design = self.design.withColumn("condition", F.lit("all"))
        blind = model.model_table(self.counts, self.factors, blind_design, "all")
        disp, info = model.estimate_dispersions(blind)
        normalized = normalise.normalize_counts(self.counts, self.factors).fillna(0.0, ["normalized"])
        return model.vst(normalized, info["a0"], info["a1"]).select("gene_id", "sample", "count", "normalized", "vst")

    def pca(self) -> DataFrame:
        labels = self.design.select("sample", "condition", "batch")
        return model.sample_pca(self.stabilised(), labels)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene count vectors with sample order, size factors and the ~condition design."""
    return Analysis(Study(spark, data_dir, share_counts=True)).model_table(strict_factors=True).select(
        "gene_id", "samples", "counts", "size_factors", "conditions", "design"
    )


def estimate_dispersions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene-wise, trend and shrunken negative-binomial dispersions per gene."""
    disp, info = Analysis(Study(spark, data_dir, share_counts=True)).dispersions()
    return disp.select(
        "gene_id", "base_mean", "base_var", "disp_gene", "disp_trend", "disp_map", "dispersion", "disp_outlier",
        F.lit(info["trend"]).alias("trend_type"), F.lit(info["prior_var"]).alias("prior_var"),
    )


def wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene NB fit and Wald test of Dex_TNF_10min over Dex_noTNF_10min."""
    return Analysis(Study(spark, data_dir, share_counts=True)).tested().select(
        "gene_id", "base_mean", "dispersion", "log2_fold_change", "lfc_se", "stat", F.col("pvalue_raw").alias("pvalue")
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald p-values with genes of extreme Cook's distance nulled (conditions with 3+ replicates)."""
    return Analysis(Study(spark, data_dir, share_counts=True)).tested().select(
        "gene_id", "max_cooks", "cooks_outlier", F.col("pvalue_raw").alias("pvalue_before"), "pvalue"
    )


def adjust_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values after independent filtering at alpha 0.05."""
    return Analysis(Study(spark, data_dir, share_counts=True)).results().select("gene_id", "base_mean", "pvalue", "padj")


def differential_transcription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full test of filtered gene bodies, normalised by long-gene-end size factors."""
    return Analysis(Study(spark, data_dir, share_counts=True)).results()


def vst_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-stabilised counts per gene and sample."""
    return Analysis(Study(spark, data_dir, share_counts=True)).stabilised()


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of samples over the 500 most variable stabilised genes."""
    return Analysis(Study(spark, data_dir, share_counts=True)).pca()


def ma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """MA-plot table of the test results."""
    return model.ma_table(Analysis(Study(spark, data_dir, share_counts=True)).results())


def regulation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant up- and down-regulated genes and their ratio."""
    return model.regulation_summary(Analysis(Study(spark, data_dir, share_counts=True)).results())


def batch_design_test(spark: SparkSession, data_dir: str, batches: DataFrame | None = None) -> DataFrame:
    """The test under ~batch + condition.

    ``batches`` names each sample's batch: ``(sample, batch)``. By default it is the study in
    which the sample was sequenced: that of the first run-table line with the accession at the
    start of the sample's name. Samples without a batch share one. A design whose batches and
    conditions cannot be told apart is an error.
    """
    study = Study(spark, data_dir, share_counts=True)
    design = samples.derive_design(study.alignments).drop("batch")
    if batches is None:
        first = F.row_number().over(Window.partitionBy("sample_accession").orderBy("row_order"))
        runs = study.table("run_table").withColumn("line", first).where("line = 1").select("sample_accession", F.col("study").alias("batch"))
        batches = design.select("sample", F.substring_index("sample", "_", 1).alias("sample_accession")).join(runs, "sample_accession")
    design = design.join(batches.select("sample", "batch").dropDuplicates(["sample"]), "sample", "left").fillna("none", ["batch"])
    return Analysis(study, design=design, batch=True).results()


def family_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of Pol III gene and transposon families, counts summed by family before fitting."""
    from runon.plans.counts import aggregate_families

    study = Study(spark, data_dir)
    fam = aggregate_families(spark, data_dir).select(F.col("family").alias("gene_id"), "sample", "count")
    return Analysis(study, counts=fam).results()


def counts_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study report in one table: per-gene results with MA columns, plus the contrast summary and PCA.

    Rows are tagged by ``part``: 'gene' rows carry results and MA columns,
    one 'summary' row carries the regulation counts, 'pca' rows carry sample
    coordinates.
    """
    analysis = Analysis(Study(spark, data_dir, share_counts=True))
    res = analysis.results()
    ma = model.ma_table(res).select("gene_id", "x", "y", "color", "shape")
    genes = res.join(ma, "gene_id").select(
        F.lit("gene").alias("part"),
        F.col("gene_id").alias("id"),
        "base_mean", "log2_fold_change", "lfc_se", "stat", "pvalue", "padj", "x", "y", "color", "shape",
    )
    summary = model.regulation_summary(res).select(
        F.lit("summary").alias("part"),
        F.lit(f"{analysis.case}_vs_{analysis.control}").alias("id"),
        F.col("n_tested").cast("double").alias("base_mean"),
        F.col("n_up").cast("double").alias("log2_fold_change"),
        F.col("n_down").cast("double").alias("lfc_se"),
        F.col("ratio").alias("stat"),
    )
    pca = analysis.pca().select(
        F.lit("pca").alias("part"),
        F.col("sample").alias("id"),
        F.col("pc1").alias("x"),
        F.col("pc2").alias("y"),
        F.col("condition").alias("color"),
    )
    return genes.unionByName(summary, allowMissingColumns=True).unionByName(pca, allowMissingColumns=True)
