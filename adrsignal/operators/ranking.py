"""Ranks and adjusted p-values over all rows of a table, however many there are.

A window without keys sorts a table in one task.  Here rows are dealt to
ranges of their order instead, each range is ranked by itself, and a summary of
one row per range carries counts and minima from range to range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.session import staged

RANGE = "key_range"


def _ranked(df: DataFrame, order: list[Column], out: str, ranges: int | None) -> DataFrame:
    """Rows with their range and their 1-based place in the order, which must tell all rows apart."""
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # Written, since range bounds may fall elsewhere when a lost part is computed anew.
    dealt = staged(dealt.withColumn(RANGE, F.spark_partition_id()), "ranges")
    sizes = sorted(dealt.groupBy(RANGE).count().collect())
    before = _per_range(df, "before long", sizes, [0, *accumulate(n for _, n in sizes)])
    place = F.row_number().over(Window.partitionBy(RANGE).orderBy(*order))
    return dealt.join(before, RANGE).withColumn(out, F.col("before") + place).drop("before")


def _per_range(df: DataFrame, column: str, rows, values) -> DataFrame:
    """A value for each range: as many rows as the shuffle has partitions."""
    return F.broadcast(df.sparkSession.createDataFrame([(row[0], value) for row, value in zip(rows, values)], f"{RANGE} int, {column}"))


def rank_rows(df: DataFrame, order: list[Column], out: str = "rank", ranges: int | None = None) -> DataFrame:
    """Add each row's place in the order of the whole table.  Equal rows get neighbouring places."""
    return _ranked(df, order, out, ranges).drop(RANGE)


def bh_adjust_rows(df: DataFrame, p: str, ties: list[str], out: str = "p_adj_bh", ranges: int | None = None) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values with all rows as one family; null where p is null.

    With m values, the j-th smallest gets the least of 1 and m p_i / i over all
    i from j on.  ``ties`` names columns that tell rows of equal p apart, so that
    a value which many rows share still spreads over ranges.
    """
    ranked = _ranked(df, [F.asc_nulls_last(p), *map(F.col, ties)], "place", ranges)
    ratio = F.col(p) / F.col("place")
    ranges_of = sorted(ranked.groupBy(RANGE).agg(F.min(ratio), F.count(p)).collect())
    family = sum(n for *_, n in ranges_of)
    lows = [low if low is not None else float("inf") for _, low, _ in ranges_of]
    later = [*accumulate(reversed(lows), min, initial=float("inf"))][-2::-1]
    onward = Window.partitionBy(RANGE).orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.least(F.min(ratio).over(onward), F.col("later")) * family
    return (ranked.join(_per_range(df, "later double", ranges_of, later), RANGE)
            .withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), least))).drop(RANGE, "place", "later"))
