"""Two-by-two tables per reaction term (or organ class), for any grouping keys.

The exposed and comparator arms are tables of ``(keys..., primaryid)``.
Counting stacks both arms, joins them once to the report's terms and
aggregates by ``(keys..., term)`` with partial aggregation before the
shuffle, so a term reported in a third of all reports costs one
pre-aggregated row per map task.  Margins come from a second small
aggregate joined back on the keys (an equi-join; keys always exist).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_arms(exposed: DataFrame, comparator: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., primaryid, arm)``: arm 1 exposed, 0 comparator, one row per report."""
    e = exposed.select(*keys, "primaryid").distinct().withColumn("arm", F.lit(1))
    c = comparator.select(*keys, "primaryid").distinct().withColumn("arm", F.lit(0))
    return e.unionByName(c)


def arm_sizes(arms: DataFrame, keys: list[str]) -> DataFrame:
    return arms.groupBy(*keys).agg(
        F.count_if(F.col("arm") == 1).alias("n1"),
        F.count_if(F.col("arm") == 0).alias("n0"))


def event_counts(arms: DataFrame, events: DataFrame, keys: list[str],
                 term: str = "pt", count: str = "reports") -> DataFrame:
    """Per (keys, arm, term): distinct reports with the term (``count="rows"``: rows)."""
    ev = events.select("primaryid", term)
    if count == "reports":
        ev = ev.distinct()
    elif count != "rows":
        raise ValueError("count must be 'reports' or 'rows'")
    return (arms.join(ev, "primaryid")
            .groupBy(*keys, "arm", term).agg(F.count(F.lit(1)).alias("reports")))


def contingency(exposed: DataFrame, comparator: DataFrame, events: DataFrame,
                keys: list[str], term: str = "pt", count: str = "reports",
                zero_cells: str = "drop") -> DataFrame:
    """Cells a, b, c, d per (keys..., term) for terms seen in the exposed arm.

    a = exposed reports with the term, b = exposed reports - a,
    c = comparator reports with it, d = comparator reports - c.  Terms
    with c = 0 are dropped unless ``zero_cells="keep"``.
    """
    arms = stack_arms(exposed, comparator, keys)
    ev = events.select("primaryid", term)
    if count == "reports":
        ev = ev.distinct()
    elif count != "rows":
        raise ValueError("count must be 'reports' or 'rows'")
    cells = (arms.join(ev, "primaryid")
             .groupBy(*keys, term)
             .agg(F.count_if(F.col("arm") == 1).alias("a"),
                  F.count_if(F.col("arm") == 0).alias("c"))
             .where(F.col("a") > 0))
    out = (cells.join(arm_sizes(arms, keys), keys, "inner")
           .select(*keys, term, "a", (F.col("n1") - F.col("a")).alias("b"),
                   "c", (F.col("n0") - F.col("c")).alias("d")))
    if zero_cells == "drop":
        out = out.where(F.col("c") > 0)
    elif zero_cells != "keep":
        raise ValueError("zero_cells must be 'drop' or 'keep'")
    return out


def sum_cells(cells: DataFrame, mapping: DataFrame, keys: list[str], term: str = "pt",
              group: str = "soc_name") -> DataFrame:
    """Organ-class cells as sums of term cells (a report counts once per term)."""
    return (cells.join(mapping, term, "inner")
            .groupBy(*keys, group)
            .agg(*[F.sum(c).alias(c) for c in ("a", "b", "c", "d")]))
