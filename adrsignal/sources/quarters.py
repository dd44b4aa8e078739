"""Quarter ranges (continuous across years) and per-quarter coverage audits."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUARTER = re.compile(r"^(\d{4})Q([1-4])$")


def quarter_index(q: str) -> int:
    m = _QUARTER.match(q)
    if not m:
        raise ValueError(f"not a quarter (YYYYQn): {q!r}")
    return int(m.group(1)) * 4 + int(m.group(2)) - 1


def quarter_name(i: int) -> str:
    return f"{i // 4}Q{i % 4 + 1}"


def quarter_range(first: str, last: str) -> list[str]:
    """Inclusive, continuous range: 2024Q3 to 2025Q1 is three quarters."""
    lo, hi = quarter_index(first), quarter_index(last)
    if hi < lo:
        raise ValueError(f"{first} is after {last}")
    return [quarter_name(i) for i in range(lo, hi + 1)]


def resolve_quarters(first: str | None = None, last: str | None = None,
                     quarters=None) -> list[str] | None:
    """An explicit list, a range, or None for every quarter."""
    if quarters is not None:
        for q in quarters:
            quarter_index(q)
        return list(quarters)
    if first is None and last is None:
        return None
    return quarter_range(first, last)


def scan_quarter_range(df: DataFrame, first: str | None = None, last: str | None = None,
                       quarters=None) -> DataFrame:
    """Rows of the requested quarters (a partition filter on stored tables)."""
    wanted = resolve_quarters(first, last, quarters)
    return df if wanted is None else df.where(F.col("quarter").isin(*wanted))


def requested_grid(spark: SparkSession, first: str, last: str, names) -> DataFrame:
    """One row per (requested quarter, name), generated by Spark."""
    lo, hi = quarter_index(first), quarter_index(last)
    names = list(names)
    k = len(names)
    idx = spark.range(0, (hi - lo + 1) * k)
    q = F.floor(F.col("id") / k) + F.lit(lo)
    name_arr = F.array(*[F.lit(n) for n in names])
    return idx.select(
        F.concat((F.floor(q / 4)).cast("string"), F.lit("Q"), (q % 4 + 1).cast("string"))
        .alias("quarter"),
        F.element_at(name_arr, (F.col("id") % k + 1).cast("int")).alias("table_name"))


def quarter_coverage(spark: SparkSession, tables: dict[str, DataFrame], first: str,
                     last: str) -> DataFrame:
    """Rows per requested quarter and table (zero when none) and whether present."""
    wanted = quarter_range(first, last)
    counts = None
    for name, df in tables.items():
        c = (df.where(F.col("quarter").isin(*wanted)).groupBy("quarter")
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    grid = requested_grid(spark, first, last, tables.keys())
    return (grid.join(counts, ["quarter", "table_name"], "left")
            .select("quarter", "table_name",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .withColumn("present", F.col("rows") > 0))
