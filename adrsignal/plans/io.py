"""Ingestion, storage and hand-off jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.operators import clean
from adrsignal.plans import cleaning, signals
from adrsignal.plans.study import Study
from adrsignal.session import scratch_path, work_dir
from adrsignal.sources import extracts, quarters, store
from adrsignal.sources.current_cases import merge_versions
from adrsignal.sources.sinks import read_csv, write_csv
from adrsignal.tables import REPORT_TABLES, exists, load_tables

PARSED_DEMO_COLUMNS = ["quarter", "primaryid", "caseid", "caseversion", "age", "age_cod", "sex",
                       "wt", "fda_dt", "event_dt", "occr_country"]


def ingest_quarter_extracts(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "ingest")
    lines = load_tables(spark, tables_dir).extract_lines
    return extracts.ingest(lines, out_dir)


def ingest_all_kinds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the new outcome, therapy, indication and source lines as typed tables; return their rows."""
    lines = load_tables(spark, tables_dir).table("detail_lines")
    return extracts.ingest_details(lines, out_dir or scratch_path(spark, "ingest_details"))


def _parsed(spark, tables_dir, kind):
    lines = load_tables(spark, tables_dir).extract_lines
    return extracts.parse_kind(extracts.classified_lines(lines), kind)


def parse_demo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "DEMO")


def parse_drug_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "DRUG")


def parse_reac_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "REAC")


def current_cases(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current case versions after the newly arrived demographic lines were merged into the stored ones."""
    store_dir = store_dir or scratch_path(spark, "current_cases")
    if not exists(spark, store_dir):
        merge_versions(spark, store_dir, load_tables(spark, tables_dir).demo.select(*PARSED_DEMO_COLUMNS))
    return merge_versions(spark, store_dir, parse_demo_lines(spark, tables_dir).select(*PARSED_DEMO_COLUMNS)).select(*PARSED_DEMO_COLUMNS)


def quarter_coverage(spark: SparkSession, tables_dir: str, first: str = "2019Q1",
                     last: str = "2024Q4") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quarters.quarter_coverage(spark, {n: t.table(n) for n in REPORT_TABLES}, first, last)


def scan_quarter_range(spark: SparkSession, tables_dir: str, first: str | None = "2024Q1",
                       last: str | None = "2024Q4", quarter_list=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quarters.scan_quarter_range(t.demo, first, last, quarter_list)


def union_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return store.union_quarters([t.demo, parse_demo_lines(spark, tables_dir)],
                                PARSED_DEMO_COLUMNS)


def ingest_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       replace: bool = False) -> DataFrame:
    """Load the new quarters of the raw extract lines into a quarter-partitioned store.

    A new store is first filled with the given report tables.
    """
    store_dir = store_dir or scratch_path(spark, "store")
    t = load_tables(spark, tables_dir)
    store.initialise_store(spark, store_dir, {"demo": t.demo, "drug": t.drug, "reac": t.reac})
    return store.ingest_incremental(spark, store_dir, t.extract_lines, replace)


def materialize_clean(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      first: str | None = None, last: str | None = None) -> DataFrame:
    store_root = store_root or scratch_path(spark, "clean_store")
    wanted = quarters.resolve_quarters(first, last)
    bundle = cleaning.cleaned_bundle(spark, tables_dir, wanted)
    return store.materialize_clean(spark, bundle, store_root, wanted)


def load_clean(spark: SparkSession, tables_dir: str, store_root: str | None = None,
               first: str = "2024Q1", last: str = "2024Q4") -> DataFrame:
    """Case view of a quarter range from its stored clean tables, stored first if need be."""
    wanted = quarters.resolve_quarters(first, last)
    t = load_tables(spark, tables_dir)
    sources = {n: t.table(n).where(F.col("quarter").isin(*wanted)) for n in REPORT_TABLES}
    bundle = cleaning.cleaned_bundle(spark, tables_dir, wanted)
    root = store_root or os.path.join(work_dir(spark), "clean_bundles")
    return clean.case_view_of(store.stored_bundle(spark, root, wanted, sources, bundle))


def write_signal_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the case view and both signal tables as header-bearing text; count rows written.

    The three tables share one study, whose clean tables and cohorts are stored once.
    """
    out_dir = out_dir or scratch_path(spark, "handoff")
    t = load_tables(spark, tables_dir)
    s = Study(t)
    s.store("clean_drug", "clean_demo", "clean_reac", "cohort", "comparator", "frequent")
    tables = {
        "case_view": clean.case_view_of({"drug": s.clean_drug, "demo": s.clean_demo, "reac": s.clean_reac,
                                         "outc": clean.clean_outc(t.outc), "rpsr": t.rpsr, "ther": t.ther}),
        "pt_signal_report": signals.signal_report_of(s, t.hierarchy, os.path.join(out_dir, "_pt")),
        "soc_signal_report": signals.soc_report_of(s, t.hierarchy, os.path.join(out_dir, "_soc")),
    }
    out = None
    for name, df in tables.items():
        path = write_csv(df, os.path.join(out_dir, name))
        back = read_csv(spark, path)
        c = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def case_view_flat(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per reported drug with all raw fields of its report; also written as one text table per quarter."""
    t = load_tables(spark, tables_dir)
    path = out_dir or scratch_path(spark, "case_view_flat")
    flat = clean.flat_drug_rows(t.drug, t.demo, t.reac, t.outc, t.rpsr, t.ther)
    write_csv(flat, path, folders="quarter")
    return flat


# --- DuckDB statements of what the ingest and storage queries return --------

QUARTER_COVERAGE_SQL = """
WITH q AS (SELECT (y::VARCHAR || 'Q' || k::VARCHAR) AS quarter
           FROM range(2019, 2025) t(y), range(1, 5) s(k)),
n AS (SELECT * FROM (VALUES ('demo'), ('drug'), ('reac'), ('outc'), ('ther'), ('indi'), ('rpsr')) v(table_name)),
c AS (SELECT 'demo' AS table_name, quarter, count(*) AS rows FROM ae_demo GROUP BY ALL
      UNION ALL SELECT 'drug', quarter, count(*) FROM ae_drug GROUP BY ALL
      UNION ALL SELECT 'reac', quarter, count(*) FROM ae_reac GROUP BY ALL
      UNION ALL SELECT 'outc', quarter, count(*) FROM ae_outc GROUP BY ALL
      UNION ALL SELECT 'ther', quarter, count(*) FROM ae_ther GROUP BY ALL
      UNION ALL SELECT 'indi', quarter, count(*) FROM ae_indi GROUP BY ALL
      UNION ALL SELECT 'rpsr', quarter, count(*) FROM ae_rpsr GROUP BY ALL)
SELECT q.quarter, n.table_name, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) > 0 AS present
FROM q CROSS JOIN n LEFT JOIN c USING (quarter, table_name)"""

SCAN_QUARTER_RANGE_SQL = "SELECT * FROM ae_demo WHERE quarter BETWEEN '2024Q1' AND '2024Q4'"

DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, count(DISTINCT primaryid) AS reports, "
    f"count(*) - count(DISTINCT primaryid) AS extra, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ae_{n})) AS exact_repeats FROM ae_{n}"
    for n in ("demo", "drug", "reac", "outc", "ther", "indi", "rpsr"))

_JOINED = "CASE WHEN count({0}) > 0 THEN string_agg(DISTINCT {0}, '; ' ORDER BY {0}) END AS {0}"
_OF_REPORT = "quarter, primaryid, caseid"
CASE_VIEW_FLAT_SQL = f"""
WITH demo AS (SELECT DISTINCT * FROM ae_demo),
r AS (SELECT {_OF_REPORT}, {_JOINED.format("pt")} FROM ae_reac GROUP BY ALL),
o AS (SELECT {_OF_REPORT}, {_JOINED.format("outc_cod")} FROM ae_outc GROUP BY ALL),
s AS (SELECT {_OF_REPORT}, {_JOINED.format("rpsr_cod")} FROM ae_rpsr GROUP BY ALL),
t AS (SELECT {_OF_REPORT}, {", ".join(_JOINED.format(c) for c in ("start_dt", "end_dt", "dur", "dur_cod"))} FROM ae_ther GROUP BY ALL)
SELECT {_OF_REPORT}, drug_seq, role_cod, drugname, prod_ai, route, dechal, rechal, caseversion, age, age_cod, sex, wt, fda_dt,
       event_dt, occr_country, occp_cod, rept_cod, pt, outc_cod, rpsr_cod, start_dt, end_dt, dur, dur_cod
FROM ae_drug LEFT JOIN demo USING ({_OF_REPORT}) LEFT JOIN r USING ({_OF_REPORT}) LEFT JOIN o USING ({_OF_REPORT})
LEFT JOIN s USING ({_OF_REPORT}) LEFT JOIN t USING ({_OF_REPORT})"""
