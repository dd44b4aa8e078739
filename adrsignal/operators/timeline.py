"""Two-by-two tables of a drug as they stood at the end of each quarter.

Each quarter sees only the rows that had arrived by then.  Rows are not
repeated for every quarter that knows them: they carry the span of quarters
``since`` (included) to ``until`` (excluded) in which they count, and reports
are counted as running totals of the spans that begin and end.  Quarters are
numbered from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.functions.dates import age_to_years
from adrsignal.operators import clean, cohort

DRUG_KEY = [*cohort.REPORT_KEY, "drug_seq"]


def in_force(rows: DataFrame, key: str, order: list, end: int) -> DataFrame:
    """Rows with the span in which they come first of their ``key``, by ``order``, among those known."""
    better = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("until", F.coalesce(F.min("since").over(better), F.lit(end)))
            .where(F.col("since") < F.col("until")))


def joined_while_known(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of spans, cut to the quarters in which both rows count."""
    right = right.withColumnsRenamed({"since": "_since", "until": "_until"})
    return (left.join(right, on)
            .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
            .where(F.col("since") < F.col("until")).drop("_since", "_until"))


def totals(spans: DataFrame, keys: list[str], end: int) -> DataFrame:
    """(keys, at, exposed, others): spans of arm 1 and of arm 0 in each quarter ``at``."""
    step = lambda column, n: F.struct(F.col(column).alias("at"), F.lit(n).alias("n"))
    change = lambda arm: F.sum(F.when(F.col("arm") == arm, F.col("n")).otherwise(0))
    changes = (spans.select(*keys, "arm", F.inline(F.array(step("since", 1), step("until", -1))))
               .where(F.col("at") < end)
               .groupBy(*keys, "at").agg(change(1).alias("exposed"), change(0).alias("others")))
    # At most one row per key and quarter.
    by_time = Window.partitionBy(*keys).orderBy("at")
    running = changes.select(
        *keys, "at", F.sum("exposed").over(by_time).alias("exposed"),
        F.sum("others").over(by_time).alias("others"), F.lead("at", 1, end).over(by_time).alias("next"))
    return running.select(*keys, F.explode(F.sequence("at", F.col("next") - 1)).alias("at"),
                          "exposed", "others")


def quarters_of_reports(rows: DataFrame, quarters) -> DataFrame:
    """(primaryid, quarters): all quarters of a report's few rows."""
    return rows.groupBy("primaryid").agg(
        F.array_distinct(F.flatten(F.collect_list(quarters))).alias("quarters"))


def spans_of(reports: DataFrame, arm: int) -> DataFrame:
    """(primaryid, arm, since, until) of each unbroken run of a report's quarters."""
    edges = lambda step: F.array_sort(F.filter(
        "quarters", lambda q: ~F.array_contains(F.col("quarters"), q + step)))
    return (reports.select("primaryid", edges(-1).alias("since"), edges(1).alias("until"))
            .select("primaryid", F.lit(arm).alias("arm"), F.inline(F.arrays_zip("since", "until")))
            .withColumn("until", F.col("until") + 1))


def cells_by_quarter(demo: DataFrame, drug: DataFrame, reac: DataFrame, indi: DataFrame,
                     quarters: list[str], name: str, min_age: float = 0, max_age: float = 100,
                     top_n: int = 10) -> DataFrame:
    """Cells (quarter, pt, a, b, c, d) of the drug ``name`` for each of the sorted ``quarters``.

    A quarter's cohort, top indications and comparator follow the same rules
    as those of a whole store that ends with this quarter.
    """
    end = len(quarters)
    calendar = F.array(*map(F.lit, quarters)).cast("array<string>")

    def known(rows: DataFrame) -> DataFrame:
        since = F.size(F.filter(calendar, lambda q: q < F.col("quarter")))
        return rows.withColumn("since", since).where(F.col("since") < end)

    def once(rows: DataFrame, keys: list[str]) -> DataFrame:
        return known(rows).groupBy(*keys).agg(F.min("since").alias("since")).withColumn("until", F.lit(end))

    drugs = in_force(known(clean.named_drug_rows(drug)), "primaryid", clean.drug_order(), end)
    cases = in_force(known(demo), "caseid", clean.version_order(), end).withColumn(
        "age_years", age_to_years("age", "age_cod"))
    cases = cohort.filter_age(cases, min_age, max_age).select(*cohort.REPORT_KEY, "since", "until")
    exposed = joined_while_known(cohort.filter_drug(drugs, name).select(*DRUG_KEY, "since", "until"),
                                 cases, cohort.REPORT_KEY)

    reasons = once(clean.clean_indi(indi).where(F.col("indi_pt").isNotNull()), [*DRUG_KEY, "indi_pt"])
    counts = totals(joined_while_known(exposed, reasons, DRUG_KEY).withColumn("arm", F.lit(1)),
                    ["indi_pt"], end).where(F.col("exposed") > 0)
    best_first = Window.partitionBy("at").orderBy(F.desc("exposed"), F.asc("indi_pt"))
    top = (counts.withColumn("rank", F.row_number().over(best_first))
           .where((F.col("rank") <= top_n) & (F.col("indi_pt") != cohort.UNKNOWN_INDICATION))
           .groupBy("indi_pt").agg(F.collect_list("at").alias("top_in")))

    # ``top`` has at most top_n rows per quarter.
    treated = joined_while_known(drugs.select(*DRUG_KEY, "since", "until"),
                                 reasons.join(F.broadcast(top), "indi_pt"), DRUG_KEY)
    treated = quarters_of_reports(treated, F.filter(
        "top_in", lambda q: (q >= F.col("since")) & (q < F.col("until"))))
    exposed = quarters_of_reports(exposed, F.sequence("since", F.col("until") - 1))
    own = F.coalesce("own", F.array().cast("array<int>"))
    comparator = (treated.join(exposed.withColumnRenamed("quarters", "own"), "primaryid", "left")
                  .withColumn("quarters", F.array_except("quarters", own)))

    arms = spans_of(exposed, 1).unionByName(spans_of(comparator, 0))
    events = once(clean.clean_reac(reac), ["primaryid", "pt"])
    sizes = totals(arms, [], end).withColumnsRenamed({"exposed": "n1", "others": "n0"})
    return (totals(joined_while_known(arms, events, ["primaryid"]), ["pt"], end)
            .join(F.broadcast(sizes), "at")  # one row per quarter
            .where(F.col("exposed") > 0)
            .select(F.element_at(calendar, F.col("at") + 1).alias("quarter"), "pt",
                    F.col("exposed").alias("a"), (F.col("n1") - F.col("exposed")).alias("b"),
                    F.col("others").alias("c"), (F.col("n0") - F.col("others")).alias("d")))
