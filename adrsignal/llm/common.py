"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space; words are the longest runs of other characters.
SEPARATOR = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows per Arrow batch for operators that hand whole texts to Python.
TEXTS_PER_BATCH = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, read through Spark so that any file system works."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def small_text_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds at once when texts are long.

    The session keeps the setting, because the plan reads it only when it runs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Words of a text as an array; none for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def chunks_by_size(items: Iterator, weight, most: int) -> Iterator[list]:
    """Lists of neighbouring items whose weights add up to about ``most``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += weight(item)
        if total >= most:
            yield group
            group, total = [], 0
    if group:
        yield group
