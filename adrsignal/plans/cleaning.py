"""Cleaning jobs over a table store: each takes (spark, tables_dir, ...) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.plans import sql_fragments as _q
from adrsignal.functions.codes import outcome_label
from adrsignal.functions.dates import age_to_years as _age_to_years
from adrsignal.functions.dates import parse_date as _parse_date
from adrsignal.functions.text import normalize_text as _normalize
from adrsignal.functions.text import strip_dose_form as _strip
from adrsignal.operators import clean
from adrsignal.session import scratch_path
from adrsignal.tables import REPORT_TABLES, load_tables


def latest_case(spark: SparkSession, tables_dir: str, scope: str = "all") -> DataFrame:
    """Latest report version per case (greatest FDA date, then report id)."""
    t = load_tables(spark, tables_dir)
    cols = ["primaryid", "caseid", "caseversion", "fda_dt"]
    if scope == "quarter":
        cols.append("quarter")
    return clean.latest_case(t.demo, scope).select(*cols)


def clean_demo(spark: SparkSession, tables_dir: str, require_age: bool = True) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return clean.clean_demo(t.demo, require_age).drop("quarter")


def clean_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_drug(load_tables(spark, tables_dir).drug).drop("quarter")


def clean_reac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_reac(load_tables(spark, tables_dir).reac)


def clean_outc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_outc(load_tables(spark, tables_dir).outc).drop("quarter")


def clean_ther(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_ther(load_tables(spark, tables_dir).ther).drop("quarter")


def clean_indi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_indi(load_tables(spark, tables_dir).indi).drop("quarter")


def clean_rpsr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_rpsr(load_tables(spark, tables_dir).rpsr).drop("quarter")


def cleaned_bundle(spark: SparkSession, tables_dir: str, quarters=None) -> dict[str, DataFrame]:
    """The seven cleaned tables, each keeping its ``quarter`` column for storage."""
    t = load_tables(spark, tables_dir)
    out = {}
    for name in REPORT_TABLES:
        raw = t.table(name)
        if quarters is not None:
            raw = raw.where(F.col("quarter").isin(*quarters))
        out[name] = clean.CLEANERS[name](raw)
    return out


def write_bundle(bundle: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each cleaned table partitioned by quarter; returns the paths."""
    paths = {}
    for name, df in bundle.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").partitionBy("quarter").parquet(path)
        paths[name] = path
    return paths


def preprocess_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all seven report tables, write them, and report rows in and out per table."""
    out_dir = out_dir or scratch_path(spark, "clean")
    t = load_tables(spark, tables_dir)
    bundle = cleaned_bundle(spark, tables_dir)
    paths = write_bundle(bundle, out_dir)
    rows = []
    for name in REPORT_TABLES:
        rows_in = t.table(name).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("rows_in"))
        rows_out = spark.read.schema(bundle[name].schema).parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows_out")) \
            .withColumn("table_name", F.lit(name))
        rows.append(rows_in.join(rows_out, "table_name"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "rows_in", "rows_out")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw drug name and reaction term with its normalised form."""
    t = load_tables(spark, tables_dir)
    drugs = t.drug.select(F.lit("drug").alias("kind"), F.col("drugname").alias("raw"),
                          _normalize("drugname", "drug").alias("norm"))
    terms = t.reac.select(F.lit("term").alias("kind"), F.col("pt").alias("raw"),
                          _normalize("pt", "term").alias("norm"))
    return drugs.unionByName(terms)


def age_to_years(spark: SparkSession, tables_dir: str, decades: str = "multiply") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return t.demo.select("primaryid", "age", "age_cod",
                         _age_to_years("age", "age_cod", decades).alias("age_years"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw date value of demographics and therapy with its parsed date."""
    t = load_tables(spark, tables_dir)
    parts = []
    for df, col in ((t.demo, "fda_dt"), (t.demo, "event_dt"), (t.ther, "start_dt"),
                    (t.ther, "end_dt")):
        parts.append(df.select(F.lit(col).alias("source_column"), F.col(col).alias("raw"),
                               _parse_date(col).alias("parsed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strip_dose_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw drug name (and null) with its bare stripped name."""
    t = load_tables(spark, tables_dir)
    return t.drug.select("drugname").distinct().select(
        "drugname", _strip("drugname").alias("stripped"))


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return t.outc.select("primaryid", "outc_cod", outcome_label("outc_cod").alias("outc_label"))


def outcomes_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.outcomes_wide(load_tables(spark, tables_dir).outc)


def collect_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.collect_reactions(load_tables(spark, tables_dir).reac)


def collect_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.collect_outcomes(load_tables(spark, tables_dir).outc)


def collect_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.collect_sources(load_tables(spark, tables_dir).rpsr)


def collect_therapy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.collect_therapy(load_tables(spark, tables_dir).ther)


def concat_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return clean.concat_distinct({"pt": t.reac, "outc_cod": t.outc, "rpsr_cod": t.rpsr})


def case_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return clean.case_view(t.drug, t.demo, t.reac, t.outc, t.rpsr, t.ther)


# --- DuckDB statements of what the cleaning queries return -----------------

LATEST_CASE_SQL = f"WITH {_q.LATEST} SELECT primaryid, caseid, caseversion, fda_dt FROM latest"

CLEAN_DEMO_SQL = f"WITH {_q.CLEAN_DEMO} SELECT * FROM clean_demo"

CLEAN_DRUG_SQL = (f"WITH {_q.CLEAN_DRUG} SELECT primaryid, caseid, drug_seq, drugname, prod_ai, "
                  "dechal, rechal FROM clean_drug")

CLEAN_REAC_SQL = f"WITH {_q.CLEAN_REAC} SELECT * FROM clean_reac"

OUTCOME_LABEL_CASE = ("CASE c WHEN 'DE' THEN 'Death' WHEN 'LT' THEN 'Life-Threatening' "
                      "WHEN 'HO' THEN 'Hospitalization' WHEN 'DS' THEN 'Disability' "
                      "WHEN 'CA' THEN 'Congenital Anomaly' WHEN 'RI' THEN 'Required Intervention' "
                      "WHEN 'OT' THEN 'Other Serious' END")

CLEAN_OUTC_SQL = f"""
SELECT primaryid, caseid, codes AS outc_cod,
       list_transform(codes, lambda c: {OUTCOME_LABEL_CASE}) AS outc_label
FROM (SELECT primaryid, caseid, list_sort(list_distinct(list(outc_cod))) AS codes
      FROM ae_outc GROUP BY primaryid, caseid)"""

CLEAN_THER_SQL = ("SELECT primaryid, caseid, dsg_drug_seq AS drug_seq, start_dt, end_dt, dur, dur_cod "
                  "FROM ae_ther")

CLEAN_INDI_SQL = "SELECT primaryid, caseid, indi_drug_seq AS drug_seq, indi_pt FROM ae_indi"

CLEAN_RPSR_SQL = """
SELECT primaryid, caseid, rpsr_cod,
       CASE rpsr_cod WHEN 'CSM' THEN 'Consumer' WHEN 'HP' THEN 'Health Professional'
                     WHEN 'OT' THEN 'Other' END AS rpsr_label
FROM ae_rpsr"""

NORMALIZE_TEXT_SQL = (f"SELECT 'drug' AS kind, drugname AS raw, {_q.norm('drugname', 'drug')} AS norm "
                      f"FROM ae_drug UNION ALL SELECT 'term', pt, {_q.norm('pt')} FROM ae_reac")

AGE_TO_YEARS_SQL = f"SELECT primaryid, age, age_cod, {_q.age_years()} AS age_years FROM ae_demo"

PARSE_DATE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS source_column, {c} AS raw, {_q.parse_date(c)} AS parsed FROM {t}"
    for t, c in (("ae_demo", "fda_dt"), ("ae_demo", "event_dt"), ("ae_ther", "start_dt"),
                 ("ae_ther", "end_dt")))

LABEL_CODES_SQL = (f"SELECT primaryid, outc_cod, {OUTCOME_LABEL_CASE.replace('CASE c', 'CASE outc_cod')} "
                   "AS outc_label FROM ae_outc")

OUTCOMES_WIDE_SQL = "SELECT primaryid, caseid, " + ", ".join(
    f"codes[{i}] AS outc_cod{i}" for i in range(1, 8)) + """
FROM (SELECT primaryid, caseid, list_sort(list_distinct(list(outc_cod))) AS codes
      FROM ae_outc GROUP BY primaryid, caseid)"""

COLLECT_REACTIONS_SQL = (f"WITH {_q.CLEAN_REAC} SELECT primaryid, caseid, "
                         "list_sort(list_distinct(list(pt))) AS pt FROM clean_reac GROUP BY ALL")

COLLECT_OUTCOMES_SQL = ("SELECT primaryid, caseid, list_sort(list_distinct(list(outc_cod))) AS outc_cod "
                        "FROM ae_outc GROUP BY ALL")

COLLECT_SOURCES_SQL = ("SELECT primaryid, caseid, list_sort(list_distinct(list(rpsr_cod))) AS rpsr_cod "
                       "FROM ae_rpsr GROUP BY ALL")

CONCAT_DISTINCT_SQL = """
WITH k AS (SELECT primaryid, caseid FROM ae_reac UNION SELECT primaryid, caseid FROM ae_outc
           UNION SELECT primaryid, caseid FROM ae_rpsr),
r AS (SELECT primaryid, caseid, array_to_string(list_sort(list_distinct(list(pt))), '; ') AS v
      FROM ae_reac WHERE pt IS NOT NULL GROUP BY ALL),
o AS (SELECT primaryid, caseid, array_to_string(list_sort(list_distinct(list(outc_cod))), '; ') AS v
      FROM ae_outc WHERE outc_cod IS NOT NULL GROUP BY ALL),
s AS (SELECT primaryid, caseid, array_to_string(list_sort(list_distinct(list(rpsr_cod))), '; ') AS v
      FROM ae_rpsr WHERE rpsr_cod IS NOT NULL GROUP BY ALL)
SELECT k.primaryid, k.caseid, r.v AS pt, o.v AS outc_cod, s.v AS rpsr_cod
FROM k LEFT JOIN r USING (primaryid, caseid) LEFT JOIN o USING (primaryid, caseid)
LEFT JOIN s USING (primaryid, caseid)"""
