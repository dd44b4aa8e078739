"""Drug-name resolution jobs: distinct names, candidates, best matches, the name map."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.operators import clean, cohort, names
from adrsignal.plans.study import DEFAULT_DRUG
from adrsignal.session import scratch_path, work_dir
from adrsignal.sources.sinks import write_csv
from adrsignal.tables import load_tables


def distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.distinct_names(load_tables(spark, tables_dir).drug)


def name_candidates(spark: SparkSession, tables_dir: str, k: int = names.TOP_K) -> DataFrame:
    t = load_tables(spark, tables_dir)
    queries = names.query_names(names.distinct_names(t.drug))
    return names.name_candidates(queries, t.vocabulary, k)


def name_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = name_candidates(spark, tables_dir)
    return cands.select("query_name", "candidate_name", "ratio").dropDuplicates(
        ["query_name", "candidate_name"])


def best_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.best_name_match(name_candidates(spark, tables_dir))


def _mapping(spark, tables_dir, vocabulary=None) -> DataFrame:
    """The name map of the store's raw names, kept in the session's work folder.

    Names resolved by an earlier job against the same vocabulary are not
    resolved again; only new names are.
    """
    t = load_tables(spark, tables_dir)
    vocab = t.vocabulary if vocabulary is None else vocabulary
    return names.stored_name_map(t.drug, vocab, os.path.join(work_dir(spark), "name_maps"))


def name_mapping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The drug-name map, one row per raw name; written with a header and read back."""
    out_dir = out_dir or scratch_path(spark, "name_mapping")
    mapping = _mapping(spark, tables_dir)
    path = os.path.join(out_dir, "map")
    mapping.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    write_csv(stored, os.path.join(out_dir, "map_csv"))
    return stored


def map_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return names.map_drug_names(clean.clean_drug(t.drug), _mapping(spark, tables_dir)).select(
        "primaryid", "drugname", "best_match_name", "rxnorm_name")


def resolved_drug_search(spark: SparkSession, tables_dir: str,
                         drug: str = DEFAULT_DRUG) -> DataFrame:
    """Reports that name the drug as written, as ingredient or under a resolved name."""
    rows = clean.clean_drug(load_tables(spark, tables_dir).drug.withColumn("raw_name", F.col("drugname")),
                            extra=["raw_name"])
    resolved = _mapping(spark, tables_dir).select(
        F.col("drugname").alias("raw_name"), "best_match_name", "rxnorm_name")
    columns = ["drugname", "prod_ai", "best_match_name", "rxnorm_name"]
    return (rows.join(resolved, "raw_name", "left").where(cohort.drug_match(drug, columns))
            .select("primaryid", "caseid", "drug_seq", *columns))


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.mapping_coverage(_mapping(spark, tables_dir))


def most_complete_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a retried lookup into the map, keeping the most complete row per name.

    The retry resolves the names again against the live standard entries
    only (RXNORM, unsuppressed), which fills the standard name of names
    whose first candidates held none.
    """
    t = load_tables(spark, tables_dir)
    first = _mapping(spark, tables_dir)
    live = t.vocabulary.where((F.col("source") == "RXNORM") & (F.col("suppress") == "N"))
    retry = _mapping(spark, tables_dir, vocabulary=live)
    return names.most_complete([first, retry])


# --- DuckDB statement of what the name listing returns ----------------------

DISTINCT_NAMES_SQL = ("SELECT drugname, count(*) AS rows FROM ae_drug WHERE drugname IS NOT NULL "
                      "GROUP BY drugname")
