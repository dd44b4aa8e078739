"""Closed-form disproportionality measures on two-by-two cells, as columns.

Cells: ``a`` drug with event, ``b`` drug without it, ``c`` event without
the drug, ``d`` neither; ``n = a + b + c + d``.  Everything is computed in
doubles inside the JVM (whole-stage code generation, no Python).  A measure
that is undefined for a row (a zero cell in a ratio, a zero margin) is
null, never an error or an infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Z95 = 1.96

# Information-component priors: gamma_11, alpha1, beta1, alpha, beta.
IC_PRIORS = (0.5, 0.5, 0.5, 2.0, 2.0)


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ror(a="a", b="b", c="c", d="d", z: float = Z95) -> dict[str, Column]:
    """Reporting odds ratio ad/(bc) with its log-normal interval."""
    a, b, c, d = map(_d, (a, b, c, d))
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    est = F.try_divide(a * d, b * c)
    se = F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d)
    return {
        "ror": F.when(ok, est),
        "ci_low_ror": F.when(ok, est * F.exp(-z * se)),
        "ci_high_ror": F.when(ok, est * F.exp(z * se)),
    }


def prr(a="a", b="b", c="c", d="d", z: float = Z95) -> dict[str, Column]:
    """Proportional reporting ratio [a/(a+b)]/[c/(c+d)] with its interval."""
    a, b, c, d = map(_d, (a, b, c, d))
    ok = (a > 0) & (c > 0) & ((a + b) > 0) & ((c + d) > 0)
    est = F.try_divide(a / (a + b), c / (c + d))
    se = F.sqrt(F.lit(1.0) / a - F.lit(1.0) / (a + b) + F.lit(1.0) / c - F.lit(1.0) / (c + d))
    return {
        "prr": F.when(ok, est),
        "se_prr": F.when(ok, se),
        "ci_lower_prr": F.when(ok, est * F.exp(-z * se)),
        "ci_upper_prr": F.when(ok, est * F.exp(z * se)),
    }


def haldane_cells(a="a", b="b", c="c", d="d", correction: float = 0.5):
    """Cells with ``correction`` added to each, so zero cells still score."""
    return tuple(_d(x) + F.lit(correction) for x in (a, b, c, d))


def information_component(a="a", b="b", c="c", d="d",
                          priors=IC_PRIORS) -> dict[str, Column]:
    """Bayesian information component, its lower bound and its variance."""
    g, a1, b1, al, be = (F.lit(float(x)) for x in priors)
    a, b, c, d = map(_d, (a, b, c, d))
    n = a + b + c + d
    r = a + b + a1
    cc = a + c + b1
    gam = g * (n + al) * (n + be) / (r * cc)
    ln2 = math.log(2.0)
    ic = F.log2((a + g) * (n + al) * (n + be) / ((n + gam) * r * cc))

    def v(x, t):
        return (t - x) / (x * (F.lit(1.0) + t))

    var = (v(a + g, n + gam) + v(r, n + al) + v(cc, n + be)) / F.lit(ln2 * ln2)
    return {"ic": ic, "ic_025": ic - F.lit(2.0) * F.sqrt(var), "ic_var": var}


def chi_squared_statistic(a="a", b="b", c="c", d="d") -> Column:
    """Pearson chi-squared with Yates' continuity correction; null on a zero margin."""
    a, b, c, d = map(_d, (a, b, c, d))
    n = a + b + c + d
    den = (a + b) * (c + d) * (a + c) * (b + d)
    dev = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / F.lit(2.0))
    return F.when(den > 0, n * dev * dev / den)


def expected_count(a="a", b="b", c="c", d="d") -> Column:
    """Expected exposed count (a+b)(a+c)/n; a negative cell fails the job."""
    a, b, c, d = map(_d, (a, b, c, d))
    n = a + b + c + d
    bad = (a < 0) | (b < 0) | (c < 0) | (d < 0)
    return F.when(bad, F.raise_error(F.lit("negative cell in contingency table"))
                  ).otherwise(F.try_divide((a + b) * (a + c), n)).cast("double")
