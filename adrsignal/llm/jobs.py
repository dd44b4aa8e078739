"""Jobs that apply the corpus operators to the tables stored in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.llm import bpe, divergence, line_dedup, mixing, near_dedup, quality_model, quality_rules, topk_search, warc
from adrsignal.llm.common import table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list each one's record as the merged archive index has it."""
    index = warc.archive_index(spark, table(spark, tables_dir, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured", "archive", "offset", "length", "key_range", "place")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of both results per document."""
    vocabulary = bpe.read_vocabulary(spark, tokenizer or tokenizer_path())
    return bpe.round_trip_digests(table(spark, tables_dir, "documents"), vocabulary)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return line_dedup.remove_shared_lines(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of a third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector."""
    return topk_search.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their hosts taken into account."""
    return quality_rules.verdicts(table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mixed_sizes(table(spark, tables_dir, "documents"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))
