"""Arrow-batched pandas UDFs for the statistics with no JVM form.

Each UDF works on whole Arrow batches; repeated cells inside a batch are
computed once.  Nothing here collects data to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from adrsignal.functions import shrinkage
from adrsignal.functions.special import erfc, fisher_exact_two_sided


@pandas_udf(T.DoubleType())
def _fisher_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    cells = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    valid = cells.notna().all(axis=1)
    out = pd.Series(np.nan, index=cells.index)
    if valid.any():
        uniq = cells[valid].astype("int64").drop_duplicates()
        p = {tuple(r): fisher_exact_two_sided(*r) for r in uniq.itertuples(index=False)}
        out[valid] = [p[tuple(r)] for r in cells[valid].astype("int64").itertuples(index=False)]
    return out


def fisher_exact(a="a", b="b", c="c", d="d") -> Column:
    """Two-sided Fisher exact p-value of each row's two-by-two table."""
    return _fisher_udf(*(F.col(x).cast("long") if isinstance(x, str) else x.cast("long")
                         for x in (a, b, c, d)))


@pandas_udf(T.DoubleType())
def _erfc_sqrt_half_udf(x: pd.Series) -> pd.Series:
    vals = x.to_numpy(dtype=float, na_value=np.nan)
    out = erfc(np.sqrt(np.clip(vals, 0.0, None) / 2.0))
    out[np.isnan(vals)] = np.nan
    return pd.Series(out)


def chi_squared_p(statistic) -> Column:
    """Upper tail of chi-squared with one degree of freedom: erfc(sqrt(x/2))."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    return _erfc_sqrt_half_udf(s)


def ebgm_columns(theta, a="a", e="e") -> Column:
    """Struct (q, ebgm) under the prior ``theta``."""
    theta = tuple(float(t) for t in theta)

    @pandas_udf(T.StructType([T.StructField("q", T.DoubleType()), T.StructField("ebgm", T.DoubleType())]))
    def _ebgm(av: pd.Series, ev: pd.Series) -> pd.DataFrame:
        q, g = shrinkage.ebgm(theta, av.to_numpy(dtype=float), ev.to_numpy(dtype=float))
        return pd.DataFrame({"q": q, "ebgm": g})

    return _ebgm(F.col(a) if isinstance(a, str) else a, F.col(e) if isinstance(e, str) else e)


def ebgm_interval_columns(theta, alpha: float = 0.05, a="a", e="e") -> Column:
    """Struct (ci_low, ci_high): posterior quantiles at alpha/2 and 1-alpha/2."""
    theta = tuple(float(t) for t in theta)
    lo_p, hi_p = alpha / 2.0, 1.0 - alpha / 2.0

    @pandas_udf(T.StructType([T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType())]))
    def _interval(av: pd.Series, ev: pd.Series) -> pd.DataFrame:
        an = av.to_numpy(dtype=float)
        en = ev.to_numpy(dtype=float)
        q = shrinkage.posterior_weight(theta, an, en)
        return pd.DataFrame({
            "ci_low": shrinkage.posterior_quantile(theta, an, en, q, lo_p),
            "ci_high": shrinkage.posterior_quantile(theta, an, en, q, hi_p),
        })

    return _interval(F.col(a) if isinstance(a, str) else a, F.col(e) if isinstance(e, str) else e)
