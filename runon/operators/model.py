"""Negative-binomial models of gene-body counts, fitted per gene in parallel.

The model table holds one row per gene with its count vector and the shared
design. Gene-wise work (dispersion likelihoods, IRLS, Wald statistics, Cook's
distances) runs in Arrow batches of genes with vectorised NumPy; the steps
that pool genes (the mean-dispersion trend, the prior width, independent
filtering, Benjamini-Hochberg) are Spark aggregations and windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runon.functions.special import f_quantile, lgamma, normal_two_sided_p, trigamma

MIN_DISP = 1e-8
RIDGE = 1e-6
# Width of the bins in which genes are summed for a local trend (log mean), and counted by log residual.
TREND_BIN, RESIDUAL_BIN = 0.25, 0.5


# ---- the model table ---------------------------------------------------------


def design_rows(design: DataFrame, control: str, batch: bool = False) -> DataFrame:
    """Per sample the design row: intercept, [batch indicators,] condition indicators.

    Levels other than the reference (``control`` for condition, the first
    batch in byte order for batch) get one indicator column each, in byte
    order. ``design`` has ``sample, condition[, batch]``. Only the distinct
    factor levels (a handful of names) reach the driver. A design whose effects
    no number of genes could tell apart is an error.
    """
    cond_levels = sorted(r[0] for r in design.select("condition").distinct().collect() if r[0] is not None)
    if control not in cond_levels:
        raise ValueError(f"control level {control!r} not among conditions {cond_levels}")
    cond_levels = [c for c in cond_levels if c != control]
    batch_levels = []
    if batch:
        batch_levels = sorted(r[0] for r in design.select("batch").distinct().collect() if r[0] is not None)[1:]
    seen = design.select("condition", "batch").distinct().collect() if batch else []
    rows = [[1, *(r["batch"] == b for b in batch_levels), *(r["condition"] == c for c in cond_levels)] for r in seen]
    if rows and np.linalg.matrix_rank(np.array(rows, dtype=float)) < len(rows[0]):
        raise ValueError("the samples cannot tell the effects of conditions and batches apart")
    cols = [F.lit(1)]
    cols += [F.when(F.col("batch") == b, 1).otherwise(0) for b in batch_levels]
    cols += [F.when(F.col("condition") == c, 1).otherwise(0) for c in cond_levels]
    names = ["intercept"] + [f"batch_{b}" for b in batch_levels] + [f"condition_{c}" for c in cond_levels]
    return design.select(
        "sample", "condition", F.array(*cols).alias("x"), F.array(*[F.lit(n) for n in names]).alias("coef_names")
    )


def model_table(counts: DataFrame, factors: DataFrame, design: DataFrame, control: str, batch: bool = False) -> DataFrame:
    """One row per gene: counts, size factors, conditions and design rows in sample byte order.

    ``counts``: ``gene_id, sample, count`` (every sample present for every
    gene); ``factors``: ``sample, size_factor``; ``design``: ``sample,
    condition[, batch]``. The per-gene grouping holds one value per sample.
    """
    per_sample = design_rows(design, control, batch).join(factors.select("sample", "size_factor"), "sample", "left")
    joined = counts.select("gene_id", "sample", "count").join(per_sample, "sample", "left")
    grouped = joined.groupBy("gene_id").agg(
        F.array_sort(
            F.collect_list(F.struct("sample", "count", "size_factor", "condition", "x"))
        ).alias("_s"),
        F.first("coef_names").alias("coef_names"),
    )
    return grouped.select(
        "gene_id",
        F.transform("_s", lambda s: s["sample"]).alias("samples"),
        F.transform("_s", lambda s: s["count"].cast("long")).alias("counts"),
        F.transform("_s", lambda s: s["size_factor"].cast("double")).alias("size_factors"),
        F.transform("_s", lambda s: s["condition"]).alias("conditions"),
        F.transform("_s", lambda s: s["x"]).alias("design"),
        "coef_names",
    )


# ---- NumPy kernels (one batch of genes) -------------------------------------


def _stack(pdf: pd.DataFrame):
    y = np.vstack(pdf["counts"].map(lambda v: np.asarray(v, dtype=float)).to_list())
    sf = np.asarray(pdf["size_factors"].iloc[0], dtype=float)
    x = np.asarray(np.vstack(pdf["design"].iloc[0]), dtype=float)
    return y, sf, x


def fit_glm(y, sf, x, alpha, iters: int = 100, tol: float = 1e-8):
    """IRLS for log-link NB GLMs of many genes at once; returns beta, mu, weights, X'WX."""
    g, m = y.shape
    p = x.shape[1]
    z0 = np.log((y + 0.1) / sf)
    beta = z0 @ np.linalg.pinv(x).T
    ridge = RIDGE * np.eye(p)
    a = alpha[:, None]
    for _ in range(iters):
        eta = beta @ x.T
        mu = np.maximum(sf * np.exp(eta), 1e-10)
        w = mu / (1.0 + a * mu)
        z = eta + (y - mu) / mu
        xtwx = np.einsum("gm,mp,mq->gpq", w, x, x) + ridge
        xtwz = np.einsum("gm,mp,gm->gp", w, x, z)
        new = np.linalg.solve(xtwx, xtwz[..., None])[..., 0]
        new = np.clip(new, -30, 30)
        done = np.max(np.abs(new - beta)) < tol
        beta = new
        if done:
            break
    eta = beta @ x.T
    mu = np.maximum(sf * np.exp(eta), 1e-10)
    w = mu / (1.0 + a * mu)
    xtwx = np.einsum("gm,mp,mq->gpq", w, x, x) + ridge
    return beta, mu, w, xtwx


def _cr_loglik(y, mu, x, log_alpha):
    """Cox-Reid adjusted NB log-likelihood; log_alpha has shape (g, k) for k trial values."""
    alpha = np.exp(log_alpha)[:, :, None]  # g, k, 1
    yy = y[:, None, :]
    mm = mu[:, None, :]
    r = 1.0 / alpha
    ll = (
        lgamma(yy + r)
        - lgamma(r)
        - r * np.log1p(alpha * mm)
        + yy * (np.log(alpha * mm) - np.log1p(alpha * mm))
    ).sum(axis=2)
    w = mm / (1.0 + alpha * mm)  # g, k, m
    xtwx = np.einsum("gkm,mp,mq->gkpq", w, x, x)
    sign, logdet = np.linalg.slogdet(xtwx)
    return ll - 0.5 * logdet


def _maximise(objective, lo: float, hi: float, g: int, points: int = 60, rounds: int = 3):
    """Maximise a vectorised objective of log alpha per gene: coarse grid, then zoom in."""
    grid = np.tile(np.linspace(lo, hi, points), (g, 1))
    best = None
    for _ in range(rounds):
        vals = objective(grid)
        vals = np.where(np.isfinite(vals), vals, -np.inf)
        idx = np.argmax(vals, axis=1)
        best = grid[np.arange(g), idx]
        step = grid[:, 1] - grid[:, 0]
        grid = best[:, None] + np.linspace(-1, 1, points)[None, :] * step[:, None]
        grid = np.clip(grid, lo, hi)
    return best


def moments_dispersion(y, sf):
    norm = y / sf
    mean = norm.mean(axis=1)
    var = norm.var(axis=1, ddof=1) if y.shape[1] > 1 else np.zeros(len(y))
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (var - mean * (1.0 / sf).mean()) / mean**2
    return np.nan_to_num(a, nan=MIN_DISP), mean, var


def gene_wise_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Gene-wise dispersion maximising the Cox-Reid adjusted likelihood."""
    y, sf, x = _stack(pdf)
    m, p = x.shape
    base_mean = (y / sf).mean(axis=1)
    base_var = (y / sf).var(axis=1, ddof=1) if m > 1 else np.full(len(y), np.nan)
    out = np.full(len(y), np.nan)
    fit = base_mean > 0
    if fit.any():
        yf = y[fit]
        a0, _, _ = moments_dispersion(yf, sf)
        a0 = np.clip(a0, MIN_DISP, max(10.0, m))
        _, mu, _, _ = fit_glm(yf, sf, x, a0)
        lo, hi = math.log(MIN_DISP), math.log(max(10.0, float(m)))
        best = _maximise(lambda la: _cr_loglik(yf, mu, x, la), lo, hi, len(yf))
        out[fit] = np.exp(best)
    return pd.DataFrame(
        {
            "gene_id": pdf["gene_id"].to_numpy(),
            "base_mean": base_mean,
            "base_var": base_var,
            "disp_gene": out,
        }
    )


def map_batch(pdf: pd.DataFrame, prior_var: float, log_sd: float) -> pd.DataFrame:
    """Posterior-mode dispersion under a log-normal prior centred on the trend."""
    y, sf, x = _stack(pdf)
    m, p = x.shape
    trend = pdf["disp_trend"].to_numpy(dtype=float)
    gene = pdf["disp_gene"].to_numpy(dtype=float)
    final = np.full(len(y), np.nan)
    mapped = np.full(len(y), np.nan)
    outlier = np.zeros(len(y), dtype=bool)
    fit = np.isfinite(gene) & np.isfinite(trend)
    if fit.any():
        yf, tf, gf = y[fit], trend[fit], gene[fit]
        _, mu, _, _ = fit_glm(yf, sf, x, np.clip(gf, MIN_DISP, None))
        lo, hi = math.log(MIN_DISP), math.log(max(10.0, float(m)))
        lt = np.log(tf)[:, None]
        best = _maximise(lambda la: _cr_loglik(yf, mu, x, la) - (la - lt) ** 2 / (2 * prior_var), lo, hi, len(yf))
        a_map = np.exp(best)
        is_out = np.log(gf) > np.log(tf) + 2 * log_sd
        mapped[fit] = a_map
        final[fit] = np.where(is_out, gf, a_map)
        outlier[fit] = is_out
    return pd.DataFrame(
        {"gene_id": pdf["gene_id"].to_numpy(), "disp_map": mapped, "dispersion": final, "disp_outlier": outlier}
    )


def _trimmed_mean(values: np.ndarray, share: float) -> np.ndarray:
    """Row means without the ``share`` smallest and largest values."""
    cut = int(values.shape[1] * share)
    return np.sort(values, axis=1)[:, cut : values.shape[1] - cut].mean(axis=1)


def trimmed_dispersion(normalised: np.ndarray, conditions: np.ndarray, least: float = 0.04) -> np.ndarray:
    """Moment dispersion per gene from trimmed variances within conditions.

    The variance is the largest over conditions with three or more samples; the
    factors undo what trimming takes from the variance of normal data.
    """
    variance = np.zeros(len(normalised))
    for condition in np.unique(conditions):
        own = normalised[:, conditions == condition]
        n = own.shape[1]
        if n >= 3:
            share, factor = (1 / 3, 2.04) if n == 3 else (1 / 4, 1.86) if n < 24 else (1 / 8, 1.51)
            squares = (own - _trimmed_mean(own, share)[:, None]) ** 2
            variance = np.maximum(variance, factor * _trimmed_mean(squares, share))
    mean = normalised.mean(axis=1)
    return np.maximum((variance - mean) / np.maximum(mean, 1e-12) ** 2, least)


def wald_batch(pdf: pd.DataFrame, contrasts: np.ndarray, min_replicates: int, cooks_cutoff: float) -> pd.DataFrame:
    """NB GLM fit at the final dispersion, Wald tests of its contrasts, Cook's distances.

    Each row of ``contrasts`` weighs the coefficients. All are tested from one fit, through
    the covariance of its coefficients; a gene has one row per contrast, numbered by ``contrast``.
    """
    y, sf, x = _stack(pdf)
    m, p = x.shape
    alpha = pdf["dispersion"].to_numpy(dtype=float)
    n = len(y)
    lfc = np.full((n, len(contrasts)), np.nan)
    se = np.full((n, len(contrasts)), np.nan)
    max_cooks = np.full(n, np.nan)
    fit = np.isfinite(alpha) & (y.sum(axis=1) > 0)
    if fit.any():
        yf = y[fit]
        beta, mu, w, xtwx = fit_glm(yf, sf, x, alpha[fit])
        cov = np.linalg.inv(xtwx)
        lfc[fit] = beta @ contrasts.T / math.log(2)
        se[fit] = np.sqrt(np.maximum(np.einsum("kp,gpq,kq->gk", contrasts, cov, contrasts), 0)) / math.log(2)
        # Cook's distance with a dispersion that an outlier cannot inflate.
        robust = trimmed_dispersion(yf / sf, np.asarray(pdf["conditions"].iloc[0]))
        h = np.einsum("gm,mp,gpq,mq->gm", w, x, cov, x)
        pearson2 = (yf - mu) ** 2 / (mu + robust[:, None] * mu**2)
        cooks = pearson2 / p * h / np.maximum((1 - h) ** 2, 1e-12)
        conds = np.asarray(pdf["conditions"].iloc[0])
        _, inverse, counts = np.unique(conds, return_inverse=True, return_counts=True)
        eligible = counts[inverse] >= min_replicates
        if eligible.any():
            max_cooks[fit] = np.max(np.where(eligible[None, :], cooks, -np.inf), axis=1)
            max_cooks[fit] = np.where(np.isfinite(max_cooks[fit]), max_cooks[fit], np.nan)
    stat = lfc / se
    pvalue = normal_two_sided_p(stat)
    cooks_outlier = np.nan_to_num(max_cooks, nan=-np.inf) > cooks_cutoff
    k = len(contrasts)
    return pd.DataFrame(
        {
            "gene_id": np.repeat(pdf["gene_id"].to_numpy(), k),
            "contrast": np.tile(np.arange(k, dtype=np.int32), n),
            "log2_fold_change": lfc.ravel(),
            "lfc_se": se.ravel(),
            "stat": stat.ravel(),
            "pvalue_raw": pvalue.ravel(),
            "max_cooks": np.repeat(max_cooks, k),
            "cooks_outlier": np.repeat(cooks_outlier, k),
        }
    )


# ---- Spark orchestration -----------------------------------------------------


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteratively reused table.

    With ``spark.checkpoint.dir`` set (a shared folder on a cluster) the table
    is checkpointed there and survives lost executors; otherwise it is
    cached, because the iterative fits read it many times.
    """
    from runon.session import checkpoint_dir

    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached


GENE_WISE_SCHEMA = T.StructType(
    [
        T.StructField("gene_id", T.StringType()),
        T.StructField("base_mean", T.DoubleType()),
        T.StructField("base_var", T.DoubleType()),
        T.StructField("disp_gene", T.DoubleType()),
    ]
)


def _batches(fn, **kw):
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            if len(pdf):
                yield fn(pdf, **kw) if kw else fn(pdf)

    return run


def fit_trend(gene_wise: DataFrame, max_iter: int = 30) -> tuple[float, float, str]:
    """Gamma-family fit ``disp ~ a0 + a1 / base_mean`` (identity link) by iterated weighted sums.

    Each iteration is one Spark aggregation of five sums over the genes
    whose ratio to the current trend lies in ``(1e-4, 15)``, followed by a
    2 x 2 solve. Returns ``(a0, a1, 'parametric')`` or, when the fit fails
    (a non-positive coefficient), the mean gene-wise dispersion, 0 and ``'local'``:
    the trend is then a local regression.
    """
    usable = gene_wise.filter((F.col("disp_gene") > 100 * MIN_DISP) & (F.col("base_mean") > 0)).select(
        (1.0 / F.col("base_mean")).alias("x"), F.col("disp_gene").alias("y")
    )
    a0, a1 = 0.1, 1.0
    ok = True
    for _ in range(max_iter):
        fitted = F.lit(a0) + F.lit(a1) * F.col("x")
        ratio = F.col("y") / fitted
        good = (ratio > 1e-4) & (ratio < 15)
        w = F.when(good, 1.0 / (fitted * fitted))
        s = usable.agg(
            F.sum(w).alias("sw"),
            F.sum(w * F.col("x")).alias("swx"),
            F.sum(w * F.col("x") * F.col("x")).alias("swxx"),
            F.sum(w * F.col("y")).alias("swy"),
            F.sum(w * F.col("x") * F.col("y")).alias("swxy"),
        ).first()
        if s is None or s["sw"] is None:
            ok = False
            break
        det = s["sw"] * s["swxx"] - s["swx"] ** 2
        if not det or not math.isfinite(det):
            ok = False
            break
        n0 = (s["swy"] * s["swxx"] - s["swx"] * s["swxy"]) / det
        n1 = (s["sw"] * s["swxy"] - s["swx"] * s["swy"]) / det
        if n0 <= 0 or n1 <= 0:
            ok = False
            break
        change = math.log(n0 / a0) ** 2 + math.log(n1 / a1) ** 2
        a0, a1 = n0, n1
        if change < 1e-8:
            break
    if ok:
        return a0, a1, "parametric"
    mean = gene_wise.filter(F.col("disp_gene") > 100 * MIN_DISP).agg(F.avg("disp_gene")).first()[0]
    return float(mean or 0.1), 0.0, "local"


def local_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray, at: np.ndarray, span: float) -> np.ndarray:
    """Local linear regression: at each point a line through the nearest share ``span`` of the data.

    Near points count more, by the cube of one minus the cubed distance.
    """
    out = np.empty(len(at))
    reach = np.sort(np.abs(x[:, None] - at), axis=0)[min(len(x), max(3, math.ceil(span * len(x)))) - 1]
    for k, (centre, far) in enumerate(zip(at, reach)):
        near = weight * np.clip(1 - (np.abs(x - centre) / max(far * (1 + 1e-9), 1e-12)) ** 3, 0, 1) ** 3
        total, d = near.sum(), x - centre
        mean_d, mean_y = near @ d / total, near @ y / total
        spread = near @ (d - mean_d) ** 2
        slope = near @ ((d - mean_d) * (y - mean_y)) / spread if spread > 1e-12 * total else 0.0
        out[k] = mean_y - slope * mean_d
    return out


def fit_local_trend(gene_wise: DataFrame) -> tuple[list[float], list[float]]:
    """A smooth trend of log dispersion over log mean: its knots, evenly spaced, and its values there.

    The genes are summed in bins of a quarter of a log unit, so that the curve is drawn
    through some dozens of points whatever the number of genes.
    """
    usable = gene_wise.filter((F.col("disp_gene") > 100 * MIN_DISP) & (F.col("base_mean") > 0))
    x, y = F.log("base_mean"), F.log("disp_gene")
    bins = usable.groupBy(F.floor(x / TREND_BIN).alias("bin")).agg(F.count("*"), F.avg(x), F.avg(y)).collect()
    if not bins:
        return [0.0], [math.log(0.1)]
    number, n, mean_x, mean_y = np.array(sorted(map(tuple, bins)), dtype=float).T
    knots = np.arange(number[0], number[-1] + 2) * TREND_BIN
    return knots.tolist(), local_line(mean_x, mean_y, n, knots, 0.7).tolist()


def trend_at(base_mean: Column, knots: list[float], values: list[float]) -> Column:
    """Dispersion of a local trend at a mean, interpolated between knots and level beyond them."""
    at = F.greatest(F.lit(0.0), F.least(F.lit(len(knots) - 1.0), (F.log(base_mean) - knots[0]) / TREND_BIN))
    table = F.array(*map(F.lit, [*values, values[-1]]))
    k = F.floor(at).cast("int")
    low, high = F.get(table, k), F.get(table, k + 1)
    return F.exp(low + (high - low) * (at - k))


def prior_variance(residuals: np.ndarray, dof: int) -> float:
    """Variance of the true log dispersions around the trend, from a histogram of the estimated ones.

    ``residuals`` counts genes by log residual, less its median, in bins of RESIDUAL_BIN from
    -10 to 10. With few spare samples an estimate's own error is far from normal: it is distributed
    as the logarithm of a chi-square over its degrees of freedom. For each width of the prior
    the two are convolved, and the width under which the histogram is likeliest is taken.
    """
    step = 0.05
    z = np.arange(-20, 20 + step / 2, step)
    error = np.exp(dof / 2 * (math.log(dof / 2) + z) - dof / 2 * np.exp(z) - math.lgamma(dof / 2))
    edges = np.arange(-10, 10 + RESIDUAL_BIN / 2, RESIDUAL_BIN)
    best, found = -math.inf, 0.25
    for variance in np.linspace(0, 8, 161):
        prior = np.exp(-(z**2) / (2 * variance)) if variance > step**2 else (np.abs(z) < step / 2).astype(float)
        density = np.convolve(error, prior, "same")
        share = np.cumsum(density) / density.sum()
        middle = np.interp(0.5, share, z)
        chance = np.diff(np.interp(edges + middle, z, share))
        likelihood = residuals @ np.log(np.maximum(chance, 1e-12))
        if likelihood > best:
            best, found = likelihood, float(variance)
    return max(found, 0.25)


def estimate_dispersions(model: DataFrame) -> tuple[DataFrame, dict]:
    """Gene-wise, trend and shrunken (MAP) dispersions of every gene of the model table.

    Returns the per-gene table and the fitted constants (trend coefficients,
    prior variance), which later steps and reports use.
    """
    gene_wise = materialize(
        model.mapInPandas(_batches(gene_wise_batch), GENE_WISE_SCHEMA).join(model, "gene_id")
    )
    a0, a1, trend_type = fit_trend(gene_wise)
    trend = F.lit(a0) + F.lit(a1) / F.col("base_mean")
    if trend_type == "local":
        trend = trend_at(F.col("base_mean"), *fit_local_trend(gene_wise))
    with_trend = gene_wise.withColumn("disp_trend", F.when(F.col("base_mean") > 0, trend))
    resid = F.log(F.col("disp_gene")) - F.log(F.col("disp_trend"))
    scored = with_trend.filter(F.col("disp_gene") >= 100 * MIN_DISP).select(resid.alias("r"))
    med = scored.agg(F.median("r")).first()[0]
    mad = scored.agg(F.median(F.abs(F.col("r") - F.lit(med or 0.0)))).first()[0] if med is not None else None
    var_log = (1.4826 * mad) ** 2 if mad is not None else 1.0
    m = model.select(F.size("samples")).first()[0]
    p = model.select(F.size("coef_names")).first()[0]
    dof = m - p
    if 0 < dof <= 3 and med is not None:
        place = F.floor((F.col("r") - F.lit(med) + 10) / RESIDUAL_BIN).cast("int")
        counted = dict(scored.groupBy(place).count().collect())  # at most one row a bin within reach
        prior_var = prior_variance(np.array([counted.get(k, 0) for k in range(round(20 / RESIDUAL_BIN))], dtype=float), dof)
    else:
        prior_var = max(var_log - float(trigamma(dof / 2.0)), 0.25) if dof > 0 else 0.25
    log_sd = math.sqrt(var_log)
    schema = T.StructType(
        [
            T.StructField("gene_id", T.StringType()),
            T.StructField("disp_map", T.DoubleType()),
            T.StructField("dispersion", T.DoubleType()),
            T.StructField("disp_outlier", T.BooleanType()),
        ]
    )
    mapped = with_trend.mapInPandas(_batches(map_batch, prior_var=prior_var, log_sd=log_sd), schema)
    out = materialize(with_trend.join(mapped, "gene_id"))
    info = {"a0": a0, "a1": a1, "trend": trend_type, "prior_var": prior_var, "log_disp_sd": log_sd, "samples": m, "coefficients": p}
    return out, info


def wald_test(dispersions: DataFrame, coef_name: str, min_replicates: int = 3, cooks_quantile: float = 0.99) -> DataFrame:
    """Per-gene NB fit at the final dispersion and Wald test of one design coefficient (see ``wald_tests``)."""
    names = list(dispersions.select("coef_names").first()[0])
    if coef_name not in names:
        raise ValueError(f"coefficient {coef_name!r} not in design {names}")
    return wald_tests(dispersions, [{coef_name: 1.0}], min_replicates, cooks_quantile).drop("contrast")


def wald_tests(
    dispersions: DataFrame, contrasts: list[dict[str, float]], min_replicates: int = 3, cooks_quantile: float = 0.99
) -> DataFrame:
    """Wald tests of several contrasts from one fit per gene; ``contrast`` is the place in the list.

    A contrast weighs coefficients by name. ``pvalue`` is nulled for genes whose
    largest Cook's distance (over samples of conditions with at least
    ``min_replicates`` replicates) exceeds the ``cooks_quantile`` of F(p, m - p).
    """
    first = dispersions.select("coef_names", F.size("samples").alias("m")).first()
    names = list(first["coef_names"])
    m, p = first["m"], len(names)
    if m <= p:
        raise ValueError("the design needs more samples than coefficients")
    weights = np.array([[c.get(name, 0.0) for name in names] for c in contrasts])
    schema = (
        "gene_id string, contrast int, log2_fold_change double, lfc_se double, stat double, "
        "pvalue_raw double, max_cooks double, cooks_outlier boolean"
    )
    cutoff = f_quantile(cooks_quantile, p, m - p)
    tested = dispersions.mapInPandas(
        _batches(wald_batch, contrasts=weights, min_replicates=min_replicates, cooks_cutoff=cutoff), schema
    )
    out = dispersions.select("gene_id", "base_mean", "dispersion").join(tested, "gene_id")
    return materialize(out.withColumn("pvalue", F.when(~F.col("cooks_outlier"), F.col("pvalue_raw"))))


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def adjust_pvalues(results: DataFrame, alpha: float = 0.05, n_thresholds: int = 50, independent_filter: bool = True) -> tuple[DataFrame, dict]:
    """Benjamini-Hochberg adjusted p-values after filtering low-mean genes.

    Candidate thresholds are quantiles of ``base_mean`` from the share of
    zero means to 0.95. For each, rejections at ``alpha`` are counted with a
    per-threshold window over p-values; the lowest threshold whose count is
    within one residual RMS of the smoothed peak is used (the first when no
    threshold rejects more than ten). Filtered genes get a null ``padj``.
    """
    res = results.withColumn("pvalue", _nan_to_null("pvalue"))
    tested = res.filter(F.col("pvalue").isNotNull())
    chosen_cut = None
    info: dict = {"threshold": None, "theta": None}
    if independent_filter:
        zero_share = res.agg(F.avg(F.when(F.col("base_mean") == 0, 1.0).otherwise(0.0))).first()[0] or 0.0
        hi = 0.95
        thetas = [zero_share + (hi - zero_share) * i / (n_thresholds - 1) for i in range(n_thresholds)] if zero_share < hi else [zero_share]
        cuts = res.agg(F.percentile("base_mean", F.lit(thetas)).alias("q")).first()["q"]
        # Each gene joins the thresholds it passes: at most n_thresholds copies.
        cut_arr = F.array(*[F.lit(float(c)) for c in cuts])
        per = tested.withColumn(
            "k", F.explode(F.filter(F.sequence(F.lit(0), F.lit(len(cuts) - 1)), lambda k: cut_arr[k] <= F.col("base_mean")))
        )
        per = _bh(per, ["k"])
        found = dict(per.groupBy("k").agg(F.count_if(F.col("padj") < alpha).alias("r")).collect())
        rej = [{"k": i, "theta": float(t), "cut": float(c), "rejections": int(found.get(i, 0))} for i, (t, c) in enumerate(zip(thetas, cuts))]
        counts = np.array([r["rejections"] for r in rej], dtype=float)
        idx = 0
        if counts.size and counts.max() > 10:
            smooth = local_line(np.array(thetas), counts, np.ones(len(counts)), np.array(thetas), 0.2)
            rms = math.sqrt(float(np.mean((counts - smooth) ** 2)))
            idx = int(np.argmax(counts > smooth.max() - rms))
        chosen_cut = rej[idx]["cut"] if rej else None
        info = {"threshold": chosen_cut, "theta": rej[idx]["theta"] if rej else None}
    passing = tested if chosen_cut is None else tested.filter(F.col("base_mean") >= F.lit(chosen_cut))
    adjusted = _bh(passing.withColumn("k", F.lit(0)), ["k"]).select("gene_id", "padj")
    return res.join(adjusted, "gene_id", "left"), info


def _bh(df: DataFrame, group: list[str]) -> DataFrame:
    """Benjamini-Hochberg within each group: ``min(1, min over j >= i of n p_(j) / j)``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*group))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("pvalue", "gene_id"))
    scaled = df.withColumn("_n", n).withColumn("_i", rank).withColumn("_s", F.col("_n") * F.col("pvalue") / F.col("_i"))
    back = Window.partitionBy(*group).orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return scaled.withColumn("padj", F.least(F.lit(1.0), F.min("_s").over(back))).drop("_n", "_i", "_s")


def vst(normalized: DataFrame, a0: float, a1: float) -> DataFrame:
    """Variance-stabilised values of normalised counts under the trend ``a0 + a1 / mean``."""
    q = F.col("normalized")
    inner = F.lit(1.0 + a1) + 2 * F.lit(a0) * q + 2 * F.sqrt(F.lit(a0) * q * (F.lit(1.0 + a1) + F.lit(a0) * q))
    return normalized.withColumn("vst", F.log2(inner / (4 * F.lit(a0))))


def ma_table(results: DataFrame, cutoff: float = 6.0, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """MA-plot rows: log10 mean, clamped LFC, colour by significance, shape by clamping.

    ``by`` names further columns of the results to keep, such as the compared conditions.
    """
    lfc = F.col("log2_fold_change")
    return results.select(
        *by,
        "gene_id",
        "base_mean",
        "log2_fold_change",
        "padj",
        F.when(F.col("base_mean") > 0, F.log10("base_mean")).alias("x"),
        F.when(lfc.isNotNull(), F.greatest(F.lit(-cutoff), F.least(F.lit(cutoff), lfc))).alias("y"),
        F.when(F.col("padj") < alpha, F.lit("red")).otherwise(F.lit("grey")).alias("color"),
        F.when(lfc > cutoff, F.lit(24)).when(lfc < -cutoff, F.lit(25)).otherwise(F.lit(21)).cast("int").alias("shape"),
    )


def regulation_summary(results: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Significant genes up and down, and their ratio; one row, or one for each value of the columns ``by``."""
    sig = F.col("padj").isNotNull() & (F.col("padj") < alpha)
    agg = results.groupBy(*by).agg(
        F.count_if(F.col("padj").isNotNull()).alias("n_tested"),
        F.count_if(sig & (F.col("log2_fold_change") > 0)).alias("n_up"),
        F.count_if(sig & (F.col("log2_fold_change") < 0)).alias("n_down"),
    )
    return agg.withColumn("ratio", F.try_divide(F.col("n_up").cast("double"), F.col("n_down")))


def sample_pca(stabilised: DataFrame, labels: DataFrame, ntop: int = 500) -> DataFrame:
    """First two principal components of samples over the ``ntop`` most variable genes.

    ``stabilised``: ``gene_id, sample, vst``. Values are centred per gene
    (not scaled); samples become vectors of the top genes and Spark ML's PCA
    computes the components from a distributed covariance.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    variances = stabilised.groupBy("gene_id").agg(F.var_samp("vst").alias("_v"), F.avg("vst").alias("_mu"))
    top = variances.orderBy(F.col("_v").desc(), "gene_id").limit(ntop)
    centred = stabilised.join(F.broadcast(top), "gene_id").select(
        "sample", "gene_id", (F.col("vst") - F.col("_mu")).alias("c")
    )
    vectors = centred.groupBy("sample").agg(F.array_sort(F.collect_list(F.struct("gene_id", "c"))).alias("_g"))
    vectors = vectors.select("sample", array_to_vector(F.transform("_g", lambda g: g["c"])).alias("features"))
    model = PCA(k=2, inputCol="features", outputCol="pcs").fit(vectors)
    share = [float(v) for v in model.explainedVariance.toArray()]
    scores = model.transform(vectors).select("sample", F.col("pcs"))
    from pyspark.ml.functions import vector_to_array

    scores = scores.select("sample", vector_to_array("pcs").alias("_pc"))
    out = scores.select(
        "sample",
        F.col("_pc")[0].alias("pc1"),
        F.col("_pc")[1].alias("pc2"),
        F.lit(share[0]).alias("pc1_share"),
        F.lit(share[1] if len(share) > 1 else 0.0).alias("pc2_share"),
    )
    return out.join(labels, "sample", "left")
