"""Jobs about single cases: the cases behind signals, repeated cases and interacting drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.functions.text import is_known
from adrsignal.operators import clean, describe, duplicates, signals
from adrsignal.operators.interactions import interactions
from adrsignal.plans import sql_fragments as _q
from adrsignal.plans.study import DEFAULT_DRUG, Study
from adrsignal.session import staged
from adrsignal.tables import load_tables


def signal_case_series(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    """One line per signal of the drug and case behind it, with what a reviewer needs to judge the cause.

    A signal is a frequent term whose reporting odds ratio lies above 1 with
    its whole interval.  Only the cohort's own rows of each table are gathered.
    """
    s = Study(load_tables(spark, tables_dir), drug=drug)
    s.cohort = staged(s.cohort, "cohort")
    found = signals.with_ror(s.frequent).where(F.col("ci_low_ror") > 1).select("pt")
    key = clean.REPORT_KEY
    person = ["drug_seq", "age_years", "sex", "occr_country", "drugname"]
    reports = s.cohort.groupBy(*key, *person).agg(F.array_sort(F.collect_set("indi_pt")).alias("indications"))
    of_cohort = lambda df: df.join(s.reports, key, "left_semi")
    course = of_cohort(s.clean_drug).select(*key, "dechal", "rechal")
    onset = describe.onset_per_report(describe.onset_pairs(s.cohort, s.clean_ther)).select("primaryid", "onset_days")
    reactions = (s.clean_reac.join(s.reports.select("primaryid"), "primaryid", "left_semi")
                 .groupBy("primaryid").agg(F.array_sort(F.collect_set("pt")).alias("pts")))
    used = s.cohort.select(*key, F.col("drug_seq").alias("own_seq")).distinct()
    others = (clean.normalised_drug_rows(s.t.drug).join(used, key)
              .where(is_known("drugname") & ~F.col("drug_seq").eqNullSafe(F.col("own_seq")))
              .groupBy(*key).agg(F.array_sort(F.collect_set("drugname")).alias("other_drugs")))
    none = F.array().cast("array<string>")
    # One row per term of the dictionary at most.
    return (reports.join(reactions, "primaryid").withColumn("pt", F.explode("pts")).join(F.broadcast(found), "pt")
            .join(course, key, "left").join(onset, "primaryid", "left")
            .join(clean.collect_outcomes(of_cohort(s.t.outc)).withColumnRenamed("outc_cod", "outcomes"), key, "left")
            .join(others, key, "left")
            .select("pt", *key, "age_years", "sex", "occr_country", "drugname", "dechal", "rechal", "onset_days", "indications",
                    F.coalesce("outcomes", none).alias("outcomes"),
                    F.array_remove("pts", F.col("pt")).alias("other_reactions"),
                    F.coalesce("other_drugs", none).alias("other_drugs")))


def link_duplicate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each current case, the case to keep among those that report the same event, and how many they are."""
    t = load_tables(spark, tables_dir)
    return duplicates.link_duplicates(staged(clean.latest_case(t.demo), "latest-cases"), clean.clean_reac(t.reac), t.drug)


def interaction_signals(spark: SparkSession, tables_dir: str, min_n: int = 3) -> DataFrame:
    """Observed and expected reports of a term with two drugs together, for all pairs of ingredients."""
    t = load_tables(spark, tables_dir)
    return interactions(clean.latest_case(t.demo), clean.clean_reac(t.reac), duplicates.ingredients(t.drug), min_n)


# --- DuckDB statements of what the case queries return ----------------------

_LIST = "coalesce(list_sort(list(DISTINCT {0}) FILTER (WHERE {0} IS NOT NULL)), [])"
SIGNAL_CASE_SERIES_SQL = f"""{_q.cohort()}{_q.cells()},
found AS (SELECT pt FROM cells WHERE a >= 3 AND b > 0 AND d > 0
          AND ln(a::DOUBLE * d / (b::DOUBLE * c)) - 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d) > 0),
onset AS (
  SELECT c.primaryid, max(datediff('day', {_q.parse_date('t.start_dt')}, {_q.parse_date('c.event_dt')}))::INTEGER AS onset_days
  FROM cohort c JOIN ae_ther t ON t.primaryid = c.primaryid AND t.caseid = c.caseid AND t.dsg_drug_seq = c.drug_seq
  WHERE {_q.parse_date('c.event_dt')} >= {_q.parse_date('t.start_dt')} GROUP BY ALL),
others AS (SELECT primaryid, caseid, drug_seq, {_q.norm('drugname', 'drug')} AS name FROM ae_drug)
SELECT f.pt, e.primaryid, e.caseid, e.age_years, e.sex, d.occr_country, e.drugname, k.dechal, k.rechal, o.onset_days,
  (SELECT {_LIST.format('indi_pt')} FROM cohort c WHERE c.primaryid = e.primaryid) AS indications,
  (SELECT {_LIST.format('outc_cod')} FROM ae_outc c WHERE c.primaryid = e.primaryid AND c.caseid = e.caseid) AS outcomes,
  (SELECT {_LIST.format('c.pt')} FROM clean_reac c WHERE c.primaryid = e.primaryid AND c.pt <> f.pt) AS other_reactions,
  (SELECT {_LIST.format('name')} FROM others c WHERE c.primaryid = e.primaryid AND c.caseid = e.caseid
     AND c.drug_seq <> e.drug_seq AND name NOT IN ('', 'unknown')) AS other_drugs
FROM found f JOIN ev USING (pt) JOIN eligible e USING (primaryid) JOIN clean_demo d USING (primaryid, caseid)
JOIN clean_drug k USING (primaryid, caseid) LEFT JOIN onset o USING (primaryid)"""

_INGREDIENTS = f"""ingredients AS (
  SELECT DISTINCT primaryid, caseid, {_q.norm('prod_ai', 'drug')} AS ai FROM ae_drug
  WHERE {_q.norm('prod_ai', 'drug')} NOT IN ('', 'unknown'))"""

LINK_DUPLICATE_CASES_SQL = f"""
WITH RECURSIVE {_q.LATEST}, {_q.CLEAN_REAC}, {_INGREDIENTS},
keyed AS (
  SELECT DISTINCT caseid, {_q.parse_date('event_dt')} AS event, sex, occr_country, floor({_q.age_years()}) AS years, pt, ai
  FROM latest JOIN clean_reac USING (primaryid, caseid) JOIN ingredients USING (primaryid, caseid)),
links AS MATERIALIZED (
  SELECT DISTINCT x.caseid AS a, y.caseid AS b FROM keyed x JOIN keyed y USING (event, sex, occr_country, years, pt, ai)
  WHERE x.caseid <> y.caseid),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT caseid, primaryid, least(caseid, min(b)) AS kept_caseid, greatest(count(b), 1) AS group_size
FROM latest LEFT JOIN reached ON a = caseid GROUP BY caseid, primaryid"""

_SHARE = "coalesce({0} / nullif({1}, 0), 0)"
INTERACTION_SIGNALS_SQL = f"""
WITH {_q.LATEST}, {_q.CLEAN_REAC}, {_INGREDIENTS},
events AS (SELECT DISTINCT primaryid, pt FROM clean_reac JOIN latest USING (primaryid, caseid)),
used AS (SELECT DISTINCT primaryid, ai FROM ingredients JOIN latest USING (primaryid, caseid) WHERE primaryid IN (SELECT primaryid FROM events)),
total AS (SELECT count(DISTINCT primaryid) AS r FROM events), of_term AS (SELECT pt, count(*) AS t FROM events GROUP BY ALL),
of_drug AS (SELECT ai, count(*) AS d FROM used GROUP BY ALL),
both_of AS (SELECT ai, pt, count(*) AS dt FROM used JOIN events USING (primaryid) GROUP BY ALL),
pairs AS (SELECT primaryid, x.ai AS drug_1, y.ai AS drug_2 FROM used x JOIN used y USING (primaryid) WHERE x.ai < y.ai),
of_pair AS (SELECT drug_1, drug_2, count(*) AS n_pair FROM pairs GROUP BY ALL),
cells AS (SELECT drug_1, drug_2, pt, count(*) AS n FROM pairs JOIN events USING (primaryid) GROUP BY ALL HAVING count(*) >= 3),
shares AS (
  SELECT c.*, n_pair, {_SHARE.format('(t - x.dt - y.dt + n)', '(r - dx.d - dy.d + n_pair)')} AS f00,
         {_SHARE.format('(x.dt - n)', '(dx.d - n_pair)')} AS f10, {_SHARE.format('(y.dt - n)', '(dy.d - n_pair)')} AS f01
  FROM cells c JOIN of_pair USING (drug_1, drug_2) JOIN of_term USING (pt) CROSS JOIN total
  JOIN both_of x ON x.ai = drug_1 AND x.pt = c.pt JOIN both_of y ON y.ai = drug_2 AND y.pt = c.pt
  JOIN of_drug dx ON dx.ai = drug_1 JOIN of_drug dy ON dy.ai = drug_2),
odds AS (SELECT *, f00 / nullif(1 - f00, 0) AS o00, f10 / nullif(1 - f10, 0) AS o10, f01 / nullif(1 - f01, 0) AS o01 FROM shares),
expecting AS (
  SELECT *, CASE WHEN 1 IN (f00, f10, f01) THEN n_pair ELSE n_pair * (1 - 1 / (greatest(o00, o10) + greatest(o00, o01) - o00 + 1)) END AS expected
  FROM odds)
SELECT drug_1, drug_2, pt, n, n_pair, expected, log2((n + 0.5) / (expected + 0.5)) AS omega,
       log2((n + 0.5) / (expected + 0.5)) - 1.96 / (ln(2) * sqrt(n)) AS omega_025 FROM expecting"""
