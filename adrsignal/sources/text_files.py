"""Readers of '$'-separated ISO-8859-1 text files as they are delivered.

Large files are read in splits by many tasks.  Rows stay without line
numbers; only the first line of each file is looked up, for its field names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.sources import extracts

# Fields by position (from 0) in the headerless files of a term-dictionary release.
RELEASE_FIELDS = {
    "llt": {"llt_code": 0, "llt_name": 1, "pt_code": 2, "llt_currency": 10},
    "soc": {"soc_code": 0, "soc_name": 1, "soc_abbrev": 2},
    "mdhier": {"pt_code": 0, "hlt_code": 1, "hlgt_code": 2, "soc_code": 3, "pt_name": 4,
               "hlt_name": 5, "hlgt_name": 6, "soc_name": 7, "soc_abbrev": 8,
               "primary_soc_fg": 11},
}
RELEASE_COLUMNS = ["llt_code", "llt_name", "pt_code", "llt_currency", "hlt_code", "hlgt_code",
                   "soc_code", "pt_name", "hlt_name", "hlgt_name", "soc_name", "soc_abbrev",
                   "primary_soc_fg"]


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, text, place) of every line below ``folder``; places rise within a file."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no text files in {folder}")
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace(text, r"\r$", "").alias("text"),
        F.struct(F.col("_metadata.file_block_start").alias("split"),
                 F.monotonically_increasing_id().alias("row")).alias("place"))


def scan_quarter(spark: SparkSession, root: str, quarter: str) -> DataFrame:
    """Typed rows of all report files in ``<root>/<quarter>``, of all seven kinds.

    Each file's fields are bound by its own header.  ``table_name`` tells the
    kind; columns that a file lacks are null.  Lines that do not fit their
    header are left out.  A quarter without files is an error.
    """
    lines = text_lines(spark, os.path.join(root, quarter)).withColumn("quarter", F.lit(quarter))
    kind = F.upper(F.substring("file_name", 1, 4))
    lines = lines.where(kind.isin(*extracts.KINDS, *extracts.DETAIL_KINDS))
    first = (lines.where("place.split = 0").groupBy("quarter", "file_name")
             .agg(F.min_by("text", "place").alias("text")))
    # A header names its ids instead of giving them, so it is never a good line itself.
    classified = extracts.classify(lines, extracts.file_headers(first), strict=True)
    return extracts.typed_fields(classified.where("good"), extracts.QUARTER_COLUMNS, "quarter", F.lower(kind).alias("table_name"))


def scan_release(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a term-dictionary release: lowest-level terms, organ classes and paths.

    All values stay text as written; empty and missing fields are null.
    Lowest-level terms without code, name or preferred term are left out.
    """
    lines = text_lines(spark, folder).where(F.col("text") != "").select(
        F.lower(F.regexp_replace("file_name", r"\.[^.]*$", "")).alias("table_name"),
        F.split("text", r"\$", -1).alias("fields"))

    def value(column: str):
        at = [F.when(F.col("table_name") == name, F.get("fields", F.lit(places[column])))
              for name, places in RELEASE_FIELDS.items() if column in places]
        return F.nullif(F.coalesce(*at), F.lit("")).alias(column)

    rows = (lines.where(F.col("table_name").isin(*RELEASE_FIELDS))
            .select("table_name", *[value(c) for c in RELEASE_COLUMNS]))
    whole = F.col("llt_code").isNotNull() & F.col("llt_name").isNotNull() & F.col("pt_code").isNotNull()
    return rows.where((F.col("table_name") != "llt") | whole)
