"""Per-gene negative-binomial testing on counts with planted effects built here."""

import math

import numpy as np
import pytest

from runon.functions.special import f_quantile, lgamma, trigamma
from runon.operators import model


def _counts(spark, genes=300, reps=3, seed=3):
    """Made-up negative-binomial counts: 30 genes planted up, 20 down, the rest unchanged."""
    rng = np.random.default_rng(seed)
    samples = [f"S{i}_ctrl_{r}" for i, r in enumerate(range(reps))] + [f"S{i + reps}_case_{r}" for i, r in enumerate(range(reps))]
    factors = {s: f for s, f in zip(samples, rng.uniform(0.6, 1.6, len(samples)))}
    rows, truth = [], {}
    for g in range(genes):
        mean = float(rng.uniform(20, 400))
        lfc = 2.0 if g < 30 else (-2.0 if g < 50 else 0.0)
        truth[f"G{g:04d}"] = lfc
        alpha = 0.05
        for s in samples:
            mu = mean * factors[s] * (2**lfc if "case" in s else 1.0)
            lam = rng.gamma(1 / alpha, mu * alpha)
            rows.append((f"G{g:04d}", s, int(rng.poisson(lam))))
    counts = spark.createDataFrame(rows, "gene_id string, sample string, count long")
    fac = spark.createDataFrame([(s, float(f)) for s, f in factors.items()], "sample string, size_factor double")
    design = spark.createDataFrame(
        [(s, "case" if "case" in s else "ctrl", None) for s in samples], "sample string, condition string, batch string"
    )
    return counts, fac, design, truth


def test_planted_effects_are_recovered(spark):
    counts, fac, design, truth = _counts(spark)
    table = model.model_table(counts, fac, design, control="ctrl")
    disp, info = model.estimate_dispersions(table)
    assert info["trend"] == "parametric" and info["a0"] > 0
    tested = model.wald_test(disp, "condition_case")
    res, _ = model.adjust_pvalues(tested)
    got = {r["gene_id"]: r for r in res.collect()}
    up = [g for g, v in truth.items() if v > 0]
    down = [g for g, v in truth.items() if v < 0]
    null = [g for g, v in truth.items() if v == 0]
    assert sum(got[g]["padj"] is not None and got[g]["padj"] < 0.05 and got[g]["log2_fold_change"] > 1 for g in up) >= 27
    assert sum(got[g]["padj"] is not None and got[g]["padj"] < 0.05 and got[g]["log2_fold_change"] < -1 for g in down) >= 18
    false_hits = sum(got[g]["padj"] is not None and got[g]["padj"] < 0.05 for g in null)
    assert false_hits <= 0.05 * len(null) + 3
    # Median estimated LFC of up genes near the planted 2.
    assert abs(np.median([got[g]["log2_fold_change"] for g in up]) - 2.0) < 0.3


def test_bh_matches_direct_formula(spark):
    rows = [(f"G{i}", 100.0 + i, float(p)) for i, p in enumerate(np.random.default_rng(1).uniform(0, 1, 200) ** 3)]
    df = spark.createDataFrame(rows, "gene_id string, base_mean double, pvalue double")
    out, _ = model.adjust_pvalues(df, independent_filter=False)
    got = {r["gene_id"]: r["padj"] for r in out.collect()}
    ps = sorted((p, g) for g, _, p in rows)
    n = len(ps)
    expect, running = {}, 1.0
    for i in range(n - 1, -1, -1):
        running = min(running, n * ps[i][0] / (i + 1))
        expect[ps[i][1]] = min(1.0, running)
    assert all(abs(got[g] - expect[g]) < 1e-12 for g in expect)


def test_special_functions():
    xs = np.array([0.2, 0.5, 1.0, 3.5, 12.0, 250.0])
    assert np.allclose(lgamma(xs), [math.lgamma(x) for x in xs], atol=1e-12)
    # Known values: trigamma(1/2) = pi^2/2, trigamma(1) = pi^2/6, trigamma(2) = pi^2/6 - 1.
    assert np.allclose(trigamma(np.array([0.5, 1.0, 2.0])), [math.pi**2 / 2, math.pi**2 / 6, math.pi**2 / 6 - 1], atol=1e-9)
    assert abs(f_quantile(0.99, 3, 3) - 29.4567) < 1e-3


def test_outlier_loses_its_p_value_and_clean_genes_keep_theirs(spark):
    counts, fac, design, _ = _counts(spark, genes=120, reps=4)
    first = counts.agg({"sample": "min"}).first()[0]
    # One made-up count far from its replicates.
    planted = counts.selectExpr("gene_id", "sample", f"if(gene_id = 'G0100' and sample = '{first}', 100000L, count) AS count")
    disp, _ = model.estimate_dispersions(model.model_table(planted, fac, design, control="ctrl"))
    got = {r["gene_id"]: r for r in model.wald_test(disp, "condition_case").collect()}
    assert got["G0100"]["cooks_outlier"] and got["G0100"]["pvalue"] is None
    assert sum(r["pvalue"] is not None for r in got.values()) >= 117


def test_no_gene_is_filtered_without_gain(spark):
    rows = [(f"G{i}", 10.0 + i, 0.5) for i in range(40)]
    out, _ = model.adjust_pvalues(spark.createDataFrame(rows, "gene_id string, base_mean double, pvalue double"))
    assert out.where("padj IS NULL").count() == 0


@pytest.mark.parametrize("dof", [1, 2, 3])
def test_prior_width_with_few_spare_samples(dof):
    r = np.random.default_rng(dof)
    for width in (0.5, 2.0, 4.0):
        logs = r.normal(0, width**0.5, 40_000) + np.log(r.chisquare(dof, 40_000) / dof)
        counted, _ = np.histogram(logs - np.median(logs), bins=np.arange(-10, 10.1, model.RESIDUAL_BIN))
        assert abs(model.prior_variance(counted.astype(float), dof) - width) < 0.15 * width + 0.05


def test_curved_trend_is_followed(spark):
    r = np.random.default_rng(2)
    means = np.exp(r.uniform(1, 9, 3000))
    true = np.exp(-3 + 0.3 * (np.log(means) - 5) ** 2)  # dispersion that falls and rises again, as no parametric trend does
    rows = [(float(m), float(d)) for m, d in zip(means, true * np.exp(r.normal(0, 0.3, 3000)))]
    genes = spark.createDataFrame(rows, "base_mean double, disp_gene double")
    trend = model.trend_at(genes.base_mean, *model.fit_local_trend(genes))
    found = np.array([x[0] for x in genes.select(trend).collect()])
    inner = (means > np.exp(1.5)) & (means < np.exp(8.5))
    assert np.abs(np.log(found / true))[inner].mean() < 0.35 < np.abs(np.log(true.mean() / true))[inner].mean()


def test_local_line_is_exact_on_lines():
    x = np.array([0.0, 1, 2, 4, 8, 9])
    assert np.allclose(model.local_line(x, 3 * x - 1, np.ones(6), np.array([-1.0, 3, 9]), 0.7), [-4, 8, 26])


def test_effects_of_batches_that_are_conditions_cannot_be_told(spark):
    rows = [("a", "x", "1"), ("b", "x", "1"), ("c", "y", "2"), ("d", "y", "2")]
    with pytest.raises(ValueError, match="apart"):
        model.design_rows(spark.createDataFrame(rows, "sample string, condition string, batch string"), "x", batch=True)
    assert model.design_rows(spark.createDataFrame([*rows, ("e", "y", "1")], "sample string, condition string, batch string"), "x", True).count() == 5


def test_ma_table_and_summary(spark):
    rows = [("a", 100.0, 7.0, 0.01), ("b", 0.0, -7.0, None), ("c", 10.0, 6.0, 0.05), ("d", 1.0, -1.0, 0.04), ("e", 1.0, None, None)]
    results = spark.createDataFrame(rows, "gene_id string, base_mean double, log2_fold_change double, padj double")
    ma = {r.gene_id: (r.x, r.y, r.color, r["shape"]) for r in model.ma_table(results).collect()}
    assert ma == {
        "a": (2.0, 6.0, "red", 24), "b": (None, -6.0, "grey", 25), "c": (1.0, 6.0, "grey", 21), "d": (0.0, -1.0, "red", 21), "e": (0.0, None, "grey", 21),
    }
    assert tuple(model.regulation_summary(results).first()) == (3, 1, 1, 1.0)
    assert tuple(model.regulation_summary(results.where("gene_id = 'c'")).first()) == (1, 0, 0, None)


def test_components_separate_conditions(spark):
    # Made-up stabilised counts: two groups of samples differ in every gene.
    values = [(f"g{g}", s, 5.0 + g % 7 + (g % 3 + 1) * (s in "ab") + 0.01 * (s in "ac")) for g in range(40) for s in "abcd"]
    labels = spark.createDataFrame([(s, "x" if s in "ab" else "y") for s in "abcd"], "sample string, condition string")
    got = {r["sample"]: r for r in model.sample_pca(spark.createDataFrame(values, "gene_id string, sample string, vst double"), labels).collect()}
    assert got["a"].pc1 * got["b"].pc1 > 0 > got["a"].pc1 * got["c"].pc1 and got["a"].pc1_share > 0.99


def test_stabilised_counts_follow_the_formula(spark):
    got = model.vst(spark.createDataFrame([(0.0,), (100.0,)], "normalized double"), 0.1, 2.0).collect()
    want = [math.log2((3 + 0.2 * q + 2 * math.sqrt(0.1 * q * (3 + 0.1 * q))) / 0.4) for q in (0, 100)]
    assert [r.vst for r in got] == pytest.approx(want)
