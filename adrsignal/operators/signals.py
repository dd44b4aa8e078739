"""Scoring of contingency tables: every measure, computed on the row it belongs to.

Closed-form measures stay in the JVM.  Fisher's test and the shrinker's
posterior run as Arrow-batched pandas UDFs.  The prior fit works on the
table of distinct ``(a, e)`` pairs with their multiplicities.  The terms of
one drug are bounded by the term dictionary.  The pairs of all drugs are not,
so one aggregation squashes them first: pairs of about equal observed and
expected count become one weighted point.  Either way the driver fits a
bounded table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.functions import measures, shrinkage
from adrsignal.functions.stat_udfs import (chi_squared_p, ebgm_columns,
                                           ebgm_interval_columns, fisher_exact)

log = logging.getLogger(__name__)

EXACT_COUNTS = 64
BINS_PER_DOUBLING = 128


def with_ror(df: DataFrame, prefix_cells=("a", "b", "c", "d")) -> DataFrame:
    return df.withColumns(measures.ror(*prefix_cells))


def with_prr(df: DataFrame, cells=("a", "b", "c", "d")) -> DataFrame:
    return df.withColumns(measures.prr(*cells))


def with_haldane(df: DataFrame, correction: float = 0.5) -> DataFrame:
    cells = measures.haldane_cells(correction=correction)
    cols = {}
    cols.update(measures.ror(*cells))
    cols.update(measures.prr(*cells))
    return df.withColumns(cols)


def with_ic(df: DataFrame) -> DataFrame:
    return df.withColumns(measures.information_component())


def with_expected(df: DataFrame) -> DataFrame:
    return df.withColumn("e", measures.expected_count())


def with_fisher(df: DataFrame) -> DataFrame:
    return df.withColumn("p_val_fisher", fisher_exact())


def with_chi_squared(df: DataFrame) -> DataFrame:
    return (df.withColumn("chi2", measures.chi_squared_statistic())
            .withColumn("p_chi2", chi_squared_p("chi2")))


def bh_adjust(df: DataFrame, p: str = "p_val_fisher", keys=(), order: str = "pt",
              out: str = "p_adj_bh") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each group of ``keys``.

    The family is the group's rows with non-null p (m of them) ranked
    ascending; q_i = min(1, min over j >= i of m p_j / j).  The running
    minimum is a window from the largest rank down.  Each group is one
    drug's terms, so a window partition is bounded by the term vocabulary.
    """
    part = Window.partitionBy(*keys)
    ranked = (df.withColumn("_j", F.row_number().over(part.orderBy(F.asc_nulls_last(p), order)))
              .withColumn("_m", F.count(p).over(part)))
    # Rows without p rank last, and the running minimum skips their nulls.
    running = part.orderBy(F.desc("_j")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.min(F.col("_m") * F.col(p) / F.col("_j")).over(running)
    return (ranked.withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), least)))
            .drop("_j", "_m"))


def with_ebgm(df: DataFrame, theta, alpha: float | None = 0.05) -> DataFrame:
    """Adds e, q, ebgm and (unless ``alpha`` is None) ci_low, ci_high."""
    if "e" not in df.columns:
        df = with_expected(df)
    df = df.withColumn("_eb", ebgm_columns(theta)).withColumns(
        {"q": F.col("_eb.q"), "ebgm": F.col("_eb.ebgm")}).drop("_eb")
    if alpha is not None:
        df = df.withColumn("_ci", ebgm_interval_columns(theta, alpha)).withColumns(
            {"ci_low": F.col("_ci.ci_low"), "ci_high": F.col("_ci.ci_high")}).drop("_ci")
    return df


def score(df: DataFrame, theta=shrinkage.DEFAULT_THETA, keys=(), order: str = "pt",
          alpha: float = 0.05) -> DataFrame:
    """Every measure on each row of a contingency table, scored in place."""
    out = with_ic(with_prr(with_ror(df)))
    out = with_fisher(out)
    out = bh_adjust(out, keys=keys, order=order)
    return with_ebgm(out, theta, alpha)


# --- prior fit --------------------------------------------------------------

def _weighted_pairs(cells: DataFrame) -> DataFrame:
    df = cells
    if "e" not in df.columns:
        df = with_expected(df)
    return df.groupBy(F.col("a").cast("double").alias("a"), F.col("e")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def squashed_pairs(cells: DataFrame) -> DataFrame:
    """(a, e, w): pairs in bins of observed and expected count, each at its means.

    Observed counts up to EXACT_COUNTS stay apart; above, and for expected
    counts, a bin spans 1 / BINS_PER_DOUBLING of a doubling.  So the number of
    points is bounded however many pairs go in, and the likelihood changes
    only by the square of a bin's width.
    """
    df = cells if "e" in cells.columns else with_expected(cells)
    a, octaves = F.col("a").cast("double"), lambda x: F.floor(BINS_PER_DOUBLING * F.log2(x))
    a_bin = F.when(a <= EXACT_COUNTS, a.cast("long")).otherwise(EXACT_COUNTS + octaves(a))
    return (df.groupBy(a_bin.alias("a_bin"), octaves(F.col("e")).alias("e_bin"))
            .agg(F.avg(a).alias("a"), F.avg("e").alias("e"), F.count(F.lit(1)).cast("double").alias("w"))
            .select("a", "e", "w"))


def fit_prior(cells: DataFrame, theta0=shrinkage.DEFAULT_THETA, min_count: int = 0,
              all_drugs: bool = False):
    """Maximum-likelihood prior for the rows' (a, e); None when there are no rows.

    ``all_drugs`` tells that the rows are not those of a single drug, so that
    they are squashed before they are fitted.  Returns (theta, nll, n_terms).
    """
    points = (squashed_pairs(cells) if all_drugs else _weighted_pairs(cells)).toPandas()
    if points.empty:
        return None
    a, e, w = (points[name].to_numpy() for name in ("a", "e", "w"))

    def evaluate(thetas):
        return [shrinkage.neg_log_likelihood(t, a, e, w, min_count) for t in thetas]
    theta, nll, iters = shrinkage.fit_prior(evaluate, theta0)
    log.info("fitted prior %s nll=%s after %d iterations", theta, nll, iters)
    return theta, nll, int(w.sum())


def rank_by(df: DataFrame, measure: str = "ror", order: str = "pt", keys=(),
            ascending: bool = False, out: str = "rank") -> DataFrame:
    """Rank rows by a measure (nulls last, ties by ``order``) within ``keys``."""
    m = F.col(measure)
    first = m.asc_nulls_last() if ascending else m.desc_nulls_last()
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(out, F.row_number().over(part.orderBy(first, F.asc(order))).cast("int"))
