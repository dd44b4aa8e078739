"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line counts the distinct sites that have the line.
Sketches merge while rows are shuffled, so a line of a third of all documents
still sends one small sketch per task.  Only lines whose estimate lies near
the threshold are counted exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrsignal.llm.common import WORD
from adrsignal.session import staged

LEAST_SITES = 3
# Lines without two letters or digits side by side, such as a bracket, are never boilerplate.
CONTENT = r"[\p{L}\p{N}]{2}"
# 2^8 registers: a standard error of 6.5 %; estimates within four of them are checked.
SKETCH_BITS = 8
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)

KEY = ["line_hash", "line_hash_2"]


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, place, line_hash, line_hash_2) of every line with content; equal lines have equal hashes."""
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(CONTENT)).select(
        "doc_id", "site", "place", F.xxhash64("line").alias(KEY[0]), F.xxhash64(F.lit(1), "line").alias(KEY[1]))


def sites_of_boilerplate(docs: DataFrame, share: float) -> int:
    """The number of distinct sites from which a line counts as boilerplate: a share of all, but at least 3."""
    found = docs.agg(F.countDistinct(F.coalesce("source", F.lit("")))).first()[0]
    return max(LEAST_SITES, ceil(share * found))


def shared_lines(lines: DataFrame, sites: int) -> DataFrame:
    """Hashes of the lines found on at least ``sites`` distinct sites, with the first document that has each."""
    spread = lines.groupBy(*KEY).agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
                                     F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    spread = staged(spread.where(F.col("n") >= sites).select(*KEY, "first_doc", F.hll_sketch_estimate("sketch").alias("estimate"))
                    .where(F.col("estimate") >= sites * (1 - MARGIN)), "line-spread")
    near = F.col("estimate") <= sites * (1 + MARGIN)
    exact = (lines.join(spread.where(near).select(*KEY), KEY, "left_semi").groupBy(*KEY)
             .agg(F.countDistinct("site").alias("sites"), F.min("doc_id").alias("first_doc")).where(F.col("sites") >= sites))
    return spread.where(~near).select(*KEY, "first_doc").union(exact.select(*KEY, "first_doc"))


def without_places(text: Column, places: Column) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")


def cut_lines(docs: DataFrame, share: float) -> DataFrame:
    """The documents without boilerplate lines, with ``_places`` (those of the lines cut) and ``_emptied``."""
    lines = document_lines(docs)
    shared = staged(shared_lines(lines, sites_of_boilerplate(docs, share)), "shared-lines")
    removed = (lines.join(shared, KEY).where("doc_id != first_doc").groupBy("doc_id")
               .agg(F.collect_set("place").alias("_places")))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(without_places(F.col("text"), F.col("_places")))
    cleaned = docs.join(removed, "doc_id", "left").withColumn("text", text)
    return cleaned.withColumn("_emptied", F.col("_places").isNotNull() & ~F.col("text").rlike(WORD))


def remove_shared_lines(docs: DataFrame, share: float = 0.5) -> DataFrame:
    """The documents without boilerplate lines, and two more columns: ``n_removed`` and ``emptied``.

    A line on at least ``share`` of all distinct sites, and on three at least,
    stays only in the document with the smallest doc_id that has it, so no text
    is lost altogether.  ``emptied`` marks documents that had words and lost
    all of them.  Lines without content stay, null texts stay null, and
    documents without a source count as one site.  Columns already named like
    the two new ones are replaced.
    """
    added = {"n_removed": F.coalesce(F.size("_places"), F.lit(0)), "emptied": F.col("_emptied")}
    return cut_lines(docs, share).select(*(name for name in docs.columns if name not in added),
                                         *(value.alias(name) for name, value in added.items()))


def clean_lines(docs: DataFrame, share: float = 0.5) -> DataFrame:
    """The documents without boilerplate lines; those with nothing else go.  A stored ``n_chars`` follows the text."""
    cleaned = cut_lines(docs, share).where("not _emptied").select(docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
