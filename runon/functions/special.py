"""Vectorised special functions for the per-gene count models (NumPy only).

They run inside Arrow-batched tasks, one batch of genes at a time.
"""

from __future__ import annotations

import math

import numpy as np

# Lanczos approximation (g = 7, n = 9), the widely published coefficient set.
_LANCZOS_G = 7.0
_LANCZOS = np.array(
    [
        0.99999999999980993,
        676.5203681218851,
        -1259.1392167224028,
        771.32342877765313,
        -176.61502916214059,
        12.507343278686905,
        -0.13857109526572012,
        9.9843695780195716e-6,
        1.5056327351493116e-7,
    ]
)


def lgamma(x):
    """log Gamma(x) for x > 0, elementwise."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    # Reflection for small arguments keeps the series accurate.
    z = np.where(small, 1.0 - x, x) - 1.0
    a = np.full_like(z, _LANCZOS[0])
    for i in range(1, 9):
        a = a + _LANCZOS[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(a)
    with np.errstate(divide="ignore", invalid="ignore"):
        refl = math.log(math.pi) - np.log(np.abs(np.sin(math.pi * x))) - big
    return np.where(small, refl, big)


def digamma(x):
    """psi(x) for x > 0 by upward recurrence and the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        low = x < 6
        acc = acc - np.where(low, 1.0 / x, 0.0)
        x = np.where(low, x + 1, x)
    inv = 1.0 / x
    inv2 = inv * inv
    series = np.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return acc + series


def trigamma(x):
    """psi'(x) for x > 0 by upward recurrence and the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        low = x < 6
        acc = acc + np.where(low, 1.0 / (x * x), 0.0)
        x = np.where(low, x + 1, x)
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv + inv2 / 2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    return acc + series


_erfc = np.vectorize(math.erfc, otypes=[float])


def normal_two_sided_p(z):
    """Two-sided normal p-value ``erfc(|z| / sqrt(2))``; NaN stays NaN."""
    z = np.asarray(z, dtype=float)
    out = np.full_like(z, np.nan)
    ok = np.isfinite(z)
    if ok.any():
        out[ok] = _erfc(np.abs(z[ok]) / math.sqrt(2.0))
    return out


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-14:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_cdf(x: float, d1: float, d2: float) -> float:
    if x <= 0:
        return 0.0
    return betainc(d1 / 2, d2 / 2, d1 * x / (d1 * x + d2))


def f_quantile(q: float, d1: float, d2: float) -> float:
    """Quantile of the F(d1, d2) distribution by bisection on its CDF."""
    lo, hi = 0.0, 1.0
    while f_cdf(hi, d1, d2) < q:
        hi *= 2
        if hi > 1e12:
            return math.inf
    for _ in range(200):
        mid = (lo + hi) / 2
        if f_cdf(mid, d1, d2) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
