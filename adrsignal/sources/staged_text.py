"""Report tables and count tables that users keep as comma-separated text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.operators.clean import REPORT_KEY
from adrsignal.sources.sinks import read_csv
from adrsignal.tables import exists

# Columns that the signal jobs read; those not named here with a type are text.
COLUMNS = {
    "demo": ["primaryid", "caseid", "quarter", "age", "age_cod", "sex", "wt", "fda_dt", "event_dt", "occr_country"],
    "drug": ["primaryid", "caseid", "quarter", "drug_seq", "role_cod", "drugname", "prod_ai", "dechal", "rechal"],
    "reac": ["primaryid", "caseid", "quarter", "pt"],
    "indi": ["primaryid", "caseid", "quarter", "indi_drug_seq", "indi_pt"],
}
TYPES = {"primaryid": "bigint", "caseid": "bigint", "wt": "double", "drug_seq": "int", "indi_drug_seq": "int"}
OPTIONAL = ("indi",)


def scan_text_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The report tables in ``<folder>/<name>.csv``, with columns found by their header.

    Further columns are ignored and absent ones are null, but a table without
    report ids is an error, as is a missing file unless it is optional.
    """
    tables = {}
    for name, columns in COLUMNS.items():
        path = os.path.join(folder, f"{name}.csv")
        if not exists(spark, path):
            if name in OPTIONAL:
                continue
            raise FileNotFoundError(f"there is no {name}.csv in {folder}")
        rows = read_csv(spark, path)
        absent = [key for key in REPORT_KEY if key not in rows.columns]
        if absent:
            raise ValueError(f"{name}.csv has no column {' or '.join(absent)}")
        tables[name] = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(TYPES.get(c, "string")).alias(c) for c in columns])
    return tables


def scan_counts(spark: SparkSession, path: str) -> DataFrame:
    """Two-by-two counts (pt, a, b, c, d) from text files; a negative count ends the job with an error."""
    wrong = F.raise_error(F.lit("negative cell in contingency table")).cast("bigint")
    cell = lambda name: F.when(F.col(name).cast("bigint") < 0, wrong).otherwise(F.col(name).cast("bigint")).alias(name)
    return read_csv(spark, path).select("pt", *map(cell, "abcd"))
