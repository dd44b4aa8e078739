"""Descriptive jobs over cleaned cases and drug cohorts, and time to onset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.plans import sql_fragments as _q
from adrsignal.functions.codes import outcome_label
from adrsignal.functions.dates import age_to_years, parse_date
from adrsignal.functions.text import normalize_text
from adrsignal.operators import clean, describe, terms
from adrsignal.plans.study import DEFAULT_DRUG, Study
from adrsignal.tables import load_tables


def describe_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age summary over current case versions (cases without an age counted as missing)."""
    t = load_tables(spark, tables_dir)
    latest = clean.latest_case(t.demo).withColumn("age_years",
                                                  age_to_years("age", "age_cod"))
    return describe.summary(latest, "age_years", missing=True)


def describe_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.share_by(clean.clean_demo(load_tables(spark, tables_dir).demo), "sex")


def top_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    demo = clean.clean_demo(load_tables(spark, tables_dir).demo)
    return describe.top_values(demo, "occr_country", k)


def describe_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    demo = clean.clean_demo(load_tables(spark, tables_dir).demo)
    return describe.summary(describe.reporting_delay(demo), "delay")


def describe_severity(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    """Distinct cohort reports per serious-outcome label; unknown codes dropped."""
    t = load_tables(spark, tables_dir)
    s = Study(t, drug=drug)
    outc = t.outc.select("primaryid", "caseid", outcome_label("outc_cod").alias("outc_label"))
    return (outc.join(s.reports, ["primaryid", "caseid"], "left_semi")
            .where(F.col("outc_label").isNotNull())
            .groupBy("outc_label").agg(F.count_distinct("primaryid").alias("reports")))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    demo = clean.clean_demo(load_tables(spark, tables_dir).demo)
    return describe.profile_columns(demo, ["primaryid", "caseid", "age_years", "wt"],
                                    ["sex", "fda_dt", "event_dt", "occr_country"])


def describe_cohort(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    """Age summary, sex split and reporting delay of a drug cohort, as one long table."""
    t = load_tables(spark, tables_dir)
    s = Study(t, drug=drug)
    cases = s.clean_demo.join(s.reports, ["primaryid", "caseid"], "left_semi")
    age = describe.summary(cases, "age_years", missing=True)
    delay = describe.summary(describe.reporting_delay(cases), "delay")
    measures = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]

    def long(df, section, names):
        stack = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                             F.col(m).cast("double").alias("value"))
                                    for m in names]))
        return df.select(stack.alias("s")).select(
            F.lit(section).alias("section"), F.lit(None).cast("string").alias("item"),
            "s.measure", "s.value")

    sex = describe.share_by(cases, "sex")
    sex_long = sex.select(F.lit("sex").alias("section"), F.col("sex").alias("item"),
                          F.explode(F.array(
                              F.struct(F.lit("rows").alias("measure"),
                                       F.col("rows").cast("double").alias("value")),
                              F.struct(F.lit("percent").alias("measure"),
                                       F.col("percent").alias("value")))).alias("s")) \
        .select("section", "item", "s.measure", "s.value")
    return (long(age, "age", measures + ["missing"]).unionByName(sex_long)
            .unionByName(long(delay, "delay", measures)))


def _onsets(spark, tables_dir, drug, per):
    t = load_tables(spark, tables_dir)
    s = Study(t, drug=drug)
    pairs = describe.onset_pairs(s.cohort, s.clean_ther)
    if per == "report":
        return describe.onset_per_report(pairs)
    if per != "row":
        raise ValueError("per must be 'row' or 'report'")
    return pairs.select("primaryid", "indi_pt", "start_dt", "onset_days")


def time_to_onset(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                  per: str = "row") -> DataFrame:
    return _onsets(spark, tables_dir, drug, per)


def onset_quantiles(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    summ = describe.summary(_onsets(spark, tables_dir, drug, "row"), "onset_days")
    return summ.select(F.col("count").alias("n"), F.col("p25").alias("q1"),
                       F.col("p50").alias("median"), F.col("p75").alias("q3"),
                       (F.col("p75") - F.col("p25")).alias("iqr"))


def onset_histogram(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                    include_zero: bool = True) -> DataFrame:
    bins = spark.createDataFrame([(n, lab) for n, lab, _, _ in describe.ONSET_BINS],
                                 "bin_no int, label string")
    return describe.onset_histogram(_onsets(spark, tables_dir, drug, "row"), bins, include_zero)


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths by ingredient, year, sex and organ class, and in total over any of them.

    A null stands for all values together, so missing values are called
    unknown.  Only the organ class can have several values per case; totals over
    classes are counted from one row per case, so no distinct count is needed.
    """
    t = load_tables(spark, tables_dir)
    filled = lambda column: F.coalesce(F.nullif(column, F.lit("")), F.lit("unknown"))
    died = t.outc.where(F.col("outc_cod") == "DE").select(*clean.REPORT_KEY).distinct().withColumn("died", F.lit(True))
    cases = (clean.latest_case(t.demo).select(*clean.REPORT_KEY, filled(F.year(parse_date("fda_dt")).cast("string")).alias("year"),
                                              filled(F.col("sex")).alias("sex"))
             .join(clean.clean_drug(t.drug).select(*clean.REPORT_KEY, filled(F.col("prod_ai")).alias("prod_ai")), clean.REPORT_KEY)
             .join(died, clean.REPORT_KEY, "left"))
    classes = terms.primary_paths(t.hierarchy).select(normalize_text("pt_name").alias("pt"), "soc_name").distinct()
    of_case = (clean.clean_reac(t.reac).select(*clean.REPORT_KEY, "pt").distinct().join(classes, "pt", "left")
               .select(*clean.REPORT_KEY, filled(F.col("soc_name")).alias("soc_name")).distinct())
    by_class = cases.join(of_case, clean.REPORT_KEY, "left").withColumn("soc_name", filled(F.col("soc_name")))
    by = ["prod_ai", "year", "sex"]
    sets = [[name for i, name in enumerate(by) if pick >> i & 1] + ["soc_name"] for pick in range(8)]
    counts = F.count(F.lit(1)).alias("cases"), F.count_if("died").alias("deaths")
    return (by_class.groupingSets(sets, *by, "soc_name").agg(*counts)
            .unionByName(cases.cube(*by).agg(*counts), allowMissingColumns=True)
            .select(*by, "soc_name", "cases", "deaths"))

# --- DuckDB statements of what the descriptive queries return --------------

DESCRIBE_AGE_SQL = f"""WITH {_q.LATEST}, x AS (SELECT {_q.age_years()} AS v FROM latest)
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS missing FROM x"""

DESCRIBE_SEX_SQL = f"""WITH {_q.CLEAN_DEMO}
SELECT sex, count(*) AS rows, round_even(100.0 * count(*) / (SELECT count(*) FROM clean_demo), 2)
  AS percent FROM clean_demo GROUP BY sex"""

TOP_COUNTRIES_SQL = f"""WITH {_q.CLEAN_DEMO},
g AS (SELECT occr_country, count(*) AS rows,
        round_even(100.0 * count(*) / (SELECT count(*) FROM clean_demo), 2) AS percent
      FROM clean_demo GROUP BY occr_country)
SELECT * FROM (SELECT *, (row_number() OVER (ORDER BY rows DESC, occr_country ASC NULLS LAST))::INTEGER
  AS rank FROM g) WHERE rank <= 10"""

DESCRIBE_DELAY_SQL = f"""WITH {_q.CLEAN_DEMO},
x AS (SELECT datediff('day', {_q.parse_date('event_dt')}, {_q.parse_date('fda_dt')})::DOUBLE AS v
      FROM clean_demo)
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max FROM x WHERE v IS NOT NULL"""

DESCRIBE_SEVERITY_SQL = f"""{_q.cohort()},
lab AS (SELECT o.primaryid, CASE o.outc_cod WHEN 'DE' THEN 'Death' WHEN 'LT' THEN 'Life-Threatening'
          WHEN 'HO' THEN 'Hospitalization' WHEN 'DS' THEN 'Disability'
          WHEN 'CA' THEN 'Congenital Anomaly' WHEN 'RI' THEN 'Required Intervention'
          WHEN 'OT' THEN 'Other Serious' END AS outc_label
        FROM ae_outc o JOIN reports r USING (primaryid, caseid))
SELECT outc_label, count(DISTINCT primaryid) AS reports FROM lab WHERE outc_label IS NOT NULL
GROUP BY outc_label"""

_ONSET = f"""{_q.cohort()},
onset AS (
  SELECT c.primaryid, c.indi_pt, t.start_dt,
         datediff('day', {_q.parse_date('t.start_dt')}, {_q.parse_date('c.event_dt')})::INTEGER AS onset_days
  FROM cohort c JOIN ae_ther t ON t.primaryid = c.primaryid AND t.caseid = c.caseid
    AND t.dsg_drug_seq = c.drug_seq
  WHERE {_q.parse_date('t.start_dt')} IS NOT NULL AND {_q.parse_date('c.event_dt')} IS NOT NULL
    AND {_q.parse_date('c.event_dt')} >= {_q.parse_date('t.start_dt')})"""

TIME_TO_ONSET_SQL = f"{_ONSET} SELECT * FROM onset"

ONSET_QUANTILES_SQL = f"""{_ONSET}
SELECT count(onset_days) AS n, quantile_cont(onset_days, 0.25) AS q1,
       quantile_cont(onset_days, 0.5) AS median, quantile_cont(onset_days, 0.75) AS q3,
       quantile_cont(onset_days, 0.75) - quantile_cont(onset_days, 0.25) AS iqr FROM onset"""

ONSET_HISTOGRAM_SQL = f"""{_ONSET},
bins AS (SELECT * FROM (VALUES (1, '0-30'), (2, '31-60'), (3, '61-90'), (4, '91-180'),
                               (5, '181-360'), (6, '>360')) AS t(bin_no, label)),
b AS (SELECT CASE WHEN onset_days BETWEEN 0 AND 30 THEN 1 WHEN onset_days BETWEEN 31 AND 60 THEN 2
                  WHEN onset_days BETWEEN 61 AND 90 THEN 3 WHEN onset_days BETWEEN 91 AND 180 THEN 4
                  WHEN onset_days BETWEEN 181 AND 360 THEN 5 WHEN onset_days > 360 THEN 6 END AS bin_no
      FROM onset),
c AS (SELECT bin_no, count(*) AS n FROM b WHERE bin_no IS NOT NULL GROUP BY bin_no),
t AS (SELECT sum(n) AS total FROM c)
SELECT bins.bin_no::INTEGER AS bin_no, label, coalesce(n, 0) AS count,
       CASE WHEN total > 0 THEN 100.0 * coalesce(n, 0) / total END AS percent
FROM bins LEFT JOIN c USING (bin_no), t"""

DASHBOARD_COUNTS_SQL = f"""
WITH {_q.LATEST}, {_q.CLEAN_DRUG}, {_q.CLEAN_REAC},
cases AS (
  SELECT caseid, l.primaryid, coalesce(nullif(d.prod_ai, ''), 'unknown') AS prod_ai, coalesce(nullif(l.sex, ''), 'unknown') AS sex,
         coalesce(year({_q.parse_date('l.fda_dt')})::VARCHAR, 'unknown') AS year,
         (l.primaryid, caseid) IN (SELECT (primaryid, caseid) FROM ae_outc WHERE outc_cod = 'DE') AS died
  FROM latest l JOIN clean_drug d USING (primaryid, caseid)),
classes AS (SELECT {_q.norm('pt_name')} AS pt, soc_name FROM meddra_hierarchy WHERE primary_soc_fg = 'Y'),
rows AS (SELECT c.*, coalesce(nullif(k.soc_name, ''), 'unknown') AS soc_name
         FROM cases c LEFT JOIN clean_reac r USING (primaryid, caseid) LEFT JOIN classes k USING (pt))
SELECT prod_ai, year, sex, soc_name, count(DISTINCT caseid) AS cases, count(DISTINCT caseid) FILTER (WHERE died) AS deaths
FROM rows GROUP BY CUBE (prod_ai, year, sex, soc_name)"""
