"""Reactions reported more often with two drugs together than either drug explains."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrsignal.operators.clean import REPORT_KEY
from adrsignal.session import staged

# Stands for any drug or any term in the counts; no known name is empty.
ANY = ""


def combination_counts(reports: DataFrame) -> DataFrame:
    """(drug_1, drug_2, pt, n): reports with both drugs and the term, for drug_1 < drug_2.

    ``reports`` has sorted arrays ``drugs`` and ``pts``.  ANY in a column
    leaves that condition out, so one aggregation with partial sums also gives
    the reports of single drugs, of terms and of all.  A report's combinations
    are streamed, never gathered.
    """
    any_of = F.array(F.lit(ANY))
    rows = reports.select(F.concat(any_of, "drugs").alias("drugs"), F.concat(any_of, "pts").alias("pts"))
    rows = rows.select("drugs", "pts", F.posexplode("drugs").alias("i", "drug_1"))
    # ANY also pairs with itself; a drug only with those after it.
    later = F.slice("drugs", F.when(F.col("i") == 0, 1).otherwise(F.col("i") + 2), F.size("drugs"))
    rows = rows.select("drug_1", "pts", F.explode(later).alias("drug_2"))
    return (rows.select("drug_1", "drug_2", F.explode("pts").alias("pt"))
            .groupBy("drug_1", "drug_2", "pt").agg(F.count(F.lit(1)).alias("n")))


def _odds(cases: Column, reports: Column) -> Column:
    """Odds of the term among some reports: 0 without any, null if all have it."""
    return F.when(reports == 0, 0.0).when(cases < reports, cases / (reports - cases))


def interactions(latest: DataFrame, clean_reac: DataFrame, ingredients: DataFrame, min_n: int = 3) -> DataFrame:
    """Observed against expected reports of each drug pair and term with at least ``min_n`` reports.

    The expected count takes the odds ratios of both drugs alone to add up.
    Omega is the shrunk log ratio, omega_025 its lower bound.  Only current
    reports with a reaction term count.
    """
    sorted_set = lambda name, alias: F.array_sort(F.collect_set(name)).alias(alias)
    reports = (latest.select(*REPORT_KEY).join(clean_reac.groupBy(*REPORT_KEY).agg(sorted_set("pt", "pts")), REPORT_KEY)
               .join(ingredients.groupBy(*REPORT_KEY).agg(sorted_set("ingredient", "drugs")), REPORT_KEY, "left")
               .select("pts", F.coalesce("drugs", F.array().cast("array<string>")).alias("drugs")))
    # Counts below min_n belong to combinations that can't be reported.
    counts = staged(combination_counts(reports).where((F.col("n") >= min_n) | (F.col("drug_2") == ANY)), "combination-counts")
    one, two, pt = F.col("drug_1") != ANY, F.col("drug_2") != ANY, F.col("pt") != ANY
    total = counts.where(~two & ~pt).agg(F.sum("n")).first()[0] or 0
    singles = counts.where(~one & two)
    of_drug = singles.where(pt).select(F.col("drug_2").alias("drug"), "pt", F.col("n").alias("n_both")).join(
        singles.where(~pt).select(F.col("drug_2").alias("drug"), F.col("n").alias("n_drug")), "drug")
    side = lambda k: of_drug.select(F.col("drug").alias(f"drug_{k}"), "pt", F.col("n_both").alias(f"t{k}"), F.col("n_drug").alias(f"d{k}"))
    cells = (counts.where(one & pt)
             .join(counts.where(one & ~pt).select("drug_1", "drug_2", F.col("n").alias("n_pair")), ["drug_1", "drug_2"])
             .join(side(1), ["drug_1", "pt"]).join(side(2), ["drug_2", "pt"])
             .join(counts.where(~two & pt).select("pt", F.col("n").alias("t")), "pt"))
    n, n_pair, t1, t2, d1, d2, t = (F.col(name) for name in ("n", "n_pair", "t1", "t2", "d1", "d2", "t"))
    cells = cells.withColumns({"o00": _odds(t - t1 - t2 + n, F.lit(total) - d1 - d2 + n_pair),
                               "o10": _odds(t1 - n, d1 - n_pair), "o01": _odds(t2 - n, d2 - n_pair)})
    o00, o10, o01 = F.col("o00"), F.col("o10"), F.col("o01")
    odds = F.greatest(o00, o10) + F.greatest(o00, o01) - o00
    certain = o00.isNull() | o10.isNull() | o01.isNull()
    expected = F.when(certain, n_pair.cast("double")).otherwise(n_pair * (1 - 1 / (odds + 1)))
    omega = F.log2((n + 0.5) / (F.col("expected") + 0.5))
    return (cells.withColumn("expected", expected).withColumn("omega", omega)
            .select("drug_1", "drug_2", "pt", "n", "n_pair", "expected", "omega",
                    (F.col("omega") - 1.96 / (math.log(2) * F.sqrt("n"))).alias("omega_025")))
