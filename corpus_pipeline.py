"""From raw documents to token ids: the steps of a training corpus in order.

Each stage reads what the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrsignal.llm import bpe, line_dedup, mixing, near_dedup, quality_rules
from adrsignal.llm.common import table
from adrsignal.llm.jobs import tokenizer_path
from adrsignal.session import staged


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from hosts that mostly fail them."""
    return quality_rules.keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites share; documents with nothing else go."""
    return line_dedup.clean_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids and their number."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary(spark, tokenizer_path()))
    return encoded.withColumn("n_tokens", bpe.n_tokens(encoded["token_ids"]))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
