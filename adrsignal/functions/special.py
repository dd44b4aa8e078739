"""Vectorised special functions for the statistics that Spark lacks.

Spark has no log-gamma, digamma, error function or gamma distribution, and
SciPy is not assumed.  These NumPy versions run inside Arrow batches of
pandas UDFs, on executors, one batch of rows at a time.
"""

from __future__ import annotations

import math

import numpy as np

# Lanczos approximation, g = 7, nine coefficients (Numerical Recipes / Godfrey).
_LANCZOS_G = 7.0
_LANCZOS_COEF = np.array([
    0.99999999999980993, 676.5203681218851, -1259.1392167224028,
    771.32342877765313, -176.61502916214059, 12.507343278686905,
    -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
])
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(x) -> np.ndarray:
    """log Gamma(x) for x > 0, relative error near 1e-15."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, x + 1.0, x) - 1.0
    acc = np.full_like(z, _LANCZOS_COEF[0])
    for i in range(1, len(_LANCZOS_COEF)):
        acc = acc + _LANCZOS_COEF[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    out = _HALF_LOG_2PI + (z + 0.5) * np.log(t) - t + np.log(acc)
    return np.where(small, out - np.log(np.where(small, x, 1.0)), out)


def digamma(x) -> np.ndarray:
    """psi(x) for x > 0: upward recurrence to x >= 10, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(10):
        low = x < 10.0
        acc = acc - np.where(low, 1.0 / np.where(low, x, 1.0), 0.0)
        x = np.where(low, x + 1.0, x)
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (
        1.0 / 240 - inv2 * (1.0 / 132)))))
    return acc + np.log(x) - 0.5 * inv - series


# From this shape on, the expansion around the normal distribution is exact to about 1e-9.
LARGE_SHAPE = 1e4


def _large_gamma_cdf(s, z) -> np.ndarray:
    """P(s, z) for large s by the first term of Temme's uniform expansion."""
    mu = z / s - 1.0
    eta = np.sign(mu) * np.sqrt(2.0 * np.maximum(mu - np.log1p(mu), 0.0))
    near = np.abs(eta) < 1e-3
    safe = np.where(near, 1.0, eta)
    first = np.where(near, -1.0 / 3.0 + eta / 12.0, 1.0 / np.where(near, 1.0, mu) - 1.0 / safe)
    return 0.5 * erfc(-eta * np.sqrt(s / 2.0)) - np.exp(-0.5 * s * eta * eta) / np.sqrt(2.0 * np.pi * s) * first


def gamma_cdf(x, shape, rate, max_iter: int = 5000, tol: float = 1e-15) -> np.ndarray:
    """Regularised lower incomplete gamma P(shape, rate * x), vectorised.

    Series expansion below ``shape + 1``, Lentz continued fraction above, and
    the expansion around the normal distribution for large shapes.
    """
    s = np.asarray(shape, dtype=float)
    z = np.asarray(x, dtype=float) * np.asarray(rate, dtype=float)
    s, z = np.broadcast_arrays(s, z)
    out = np.zeros(s.shape)
    pos = z > 0
    if not pos.any():
        return out
    log_front = np.where(pos, s * np.log(np.where(pos, z, 1.0)) - z - lgamma(s), -np.inf)
    large = pos & (s >= LARGE_SHAPE)
    if large.any():
        out[large] = _large_gamma_cdf(s[large], z[large])
    use_series = pos & ~large & (z < s + 1.0)
    use_cf = pos & ~large & ~use_series
    if use_series.any():
        ss, zz = s[use_series], z[use_series]
        term = 1.0 / ss
        total = term.copy()
        ap = ss.copy()
        active = np.ones(ss.shape, dtype=bool)
        for _ in range(max_iter):
            ap = ap + 1.0
            term = np.where(active, term * zz / ap, term)
            total = np.where(active, total + term, total)
            active = active & (np.abs(term) > np.abs(total) * tol)
            if not active.any():
                break
        else:
            raise ArithmeticError("the series of the gamma distribution did not converge")
        out[use_series] = np.exp(log_front[use_series] + np.log(total))
    if use_cf.any():
        ss, zz = s[use_cf], z[use_cf]
        tiny = 1e-300
        b = zz + 1.0 - ss
        c = np.full(ss.shape, 1.0 / tiny)
        d = 1.0 / b
        h = d.copy()
        active = np.ones(ss.shape, dtype=bool)
        for i in range(1, max_iter):
            an = -i * (i - ss)
            b = b + 2.0
            d_new = an * d + b
            d_new = np.where(np.abs(d_new) < tiny, tiny, d_new)
            c_new = b + an / c
            c_new = np.where(np.abs(c_new) < tiny, tiny, c_new)
            d_new = 1.0 / d_new
            delta = d_new * c_new
            d = np.where(active, d_new, d)
            c = np.where(active, c_new, c)
            h = np.where(active, h * delta, h)
            active = active & (np.abs(delta - 1.0) > tol)
            if not active.any():
                break
        else:
            raise ArithmeticError("the continued fraction of the gamma distribution did not converge")
        out[use_cf] = 1.0 - np.exp(log_front[use_cf] + np.log(h))
    return np.clip(out, 0.0, 1.0)


def erfc(x) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    return np.array([math.erfc(v) if not np.isnan(v) else np.nan for v in x.ravel()]
                    ).reshape(x.shape)


def negbin_logpmf(a, size, rate, exposure) -> np.ndarray:
    """log of the pmf of a Poisson count whose rate per exposure is gamma(size, rate)."""
    a, exposure = np.asarray(a, dtype=float), np.asarray(exposure, dtype=float)
    share = np.log(np.where(a > 0, exposure, 1.0)) - np.log(np.where(a > 0, rate + exposure, 1.0))
    return (lgamma(a + size) - lgamma(size) - lgamma(a + 1.0)
            - size * np.log1p(exposure / rate) + a * share)


def fisher_exact_two_sided(a: int, b: int, c: int, d: int, rel_tol: float = 1e-7) -> float:
    """Two-sided Fisher exact p: total probability of tables no likelier than observed.

    Margins fixed: row1 = a+b, col1 = a+c, n = a+b+c+d; x = a is
    hypergeometric.  Log probabilities are built by the ratio recurrence
    over a window of +-50 standard deviations around the mode (terms
    beyond it are below 1e-500 relative and cannot change a double).
    """
    a, b, c, d = int(a), int(b), int(c), int(d)
    if min(a, b, c, d) < 0:
        return float("nan")
    row1, col1 = a + b, a + c
    n = a + b + c + d
    lo, hi = max(0, col1 - (n - row1)), min(row1, col1)
    if hi <= lo:
        return 1.0

    def logp(x: int) -> float:
        return (math.lgamma(row1 + 1) - math.lgamma(x + 1) - math.lgamma(row1 - x + 1)
                + math.lgamma(n - row1 + 1) - math.lgamma(col1 - x + 1)
                - math.lgamma(n - row1 - col1 + x + 1)
                - math.lgamma(n + 1) + math.lgamma(col1 + 1) + math.lgamma(n - col1 + 1))

    mode = int((row1 + 1) * (col1 + 1) // (n + 2))
    mode = min(max(mode, lo), hi)
    var = row1 * col1 * (n - row1) * (n - col1) / (float(n) * n * max(n - 1, 1))
    width = int(50.0 * math.sqrt(var)) + 50
    w_lo, w_hi = max(lo, mode - width), min(hi, mode + width)
    xs = np.arange(w_lo, w_hi, dtype=float)
    # log pmf(x + 1) - log pmf(x)
    ratios = (np.log(row1 - xs) + np.log(col1 - xs)
              - np.log(xs + 1.0) - np.log(n - row1 - col1 + xs + 1.0))
    logs = np.empty(w_hi - w_lo + 1)
    logs[0] = logp(w_lo)
    logs[1:] = logs[0] + np.cumsum(ratios)
    if w_lo <= a <= w_hi:
        lobs = logs[a - w_lo]
    else:
        lobs = logp(a)
    keep = logs <= lobs + math.log1p(rel_tol)
    top = logs.max()
    total = float(np.exp(logs[keep] - top).sum()) * math.exp(top)
    return min(1.0, total)
