"""Exposed cohorts and comparator arms for a query drug.

Membership tests between arms are semi and anti joins on the report id;
report ids never travel through the driver.  The only broadcast is the
cohort's top indications, at most ``top_n`` rows by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.functions.text import normalize_terms

REPORT_KEY = ["primaryid", "caseid"]
UNKNOWN_INDICATION = "Product used for unknown indication"


def drug_match(drug: str, columns=("drugname", "prod_ai"), regex: bool = False) -> Column:
    """Predicate: any column contains ``drug`` (literal, case ignored) or matches it.

    Null fields never match.  ``regex=True`` treats ``drug`` as an
    unanchored case-insensitive pattern.
    """
    cond = None
    for c in columns:
        col = F.col(c)
        if regex:
            term = col.rlike("(?i)" + drug)
        else:
            term = F.lower(col).contains(drug.lower())
        term = F.coalesce(term, F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def filter_drug(clean_drug: DataFrame, drug: str, regex: bool = False) -> DataFrame:
    """Cleaned drug rows naming the query drug in name or active ingredient."""
    return clean_drug.where(drug_match(drug, regex=regex))


def filter_age(clean_demo: DataFrame, min_age: float = 0, max_age: float = 100) -> DataFrame:
    """Cases whose age in years lies within inclusive bounds; null never passes."""
    return clean_demo.where(F.col("age_years").between(float(min_age), float(max_age)))


def filter_terms_any(collected: DataFrame, terms) -> DataFrame:
    """Reports whose term list shares at least one of ``terms``; none given, none kept."""
    wanted = [t for t in (terms or []) if t is not None]
    if not wanted:
        return collected.where(F.lit(False))
    return collected.where(F.arrays_overlap("pt", normalize_terms(wanted)) == F.lit(True))


def filter_terms_all(collected: DataFrame, terms) -> DataFrame:
    """Reports whose term list holds every one of ``terms``; none given, all kept."""
    wanted = [t for t in (terms or []) if t is not None]
    if not wanted:
        return collected
    pt = F.coalesce(F.col("pt"), F.array().cast("array<string>"))
    return collected.where(F.size(F.array_except(normalize_terms(wanted), pt)) == 0)


def filter_by(clean_demo: DataFrame, clean_drug: DataFrame, clean_reac: DataFrame,
              drug: str | None = None, min_age: float | None = None,
              max_age: float | None = None, terms=None) -> DataFrame:
    """Cleaned cases that meet every condition given; one left out restricts nothing."""
    out = clean_demo
    if min_age is not None:
        out = out.where(F.col("age_years") >= float(min_age))
    if max_age is not None:
        out = out.where(F.col("age_years") <= float(max_age))
    if drug is not None:
        out = out.join(filter_drug(clean_drug, drug).select(*REPORT_KEY), REPORT_KEY, "left_semi")
    for term in terms or []:
        has_term = clean_reac.where(F.array_contains(normalize_terms([term]), F.col("pt")))
        out = out.join(has_term.select(*REPORT_KEY), REPORT_KEY, "left_semi")
    return out


def with_outcomes(reports: DataFrame, clean_outc: DataFrame) -> DataFrame:
    """Attach each report's outcome codes and labels; null where it has none."""
    return reports.join(clean_outc.select(*REPORT_KEY, "outc_cod", "outc_label"), REPORT_KEY, "left")


def eligible_reports(drug_rows: DataFrame, clean_demo: DataFrame,
                     min_age: float = 0, max_age: float = 100) -> DataFrame:
    """Drug rows of current case versions within the age bounds.

    The inner join on the report key removes superseded versions, since
    the cleaned demographics hold only the latest version of each case.
    """
    dem = filter_age(clean_demo, min_age, max_age).select(
        *REPORT_KEY, "age_years", "sex", "event_dt", "fda_dt", "occr_country")
    return drug_rows.join(dem, REPORT_KEY, "inner")


def drug_cohort(clean_drug: DataFrame, clean_demo: DataFrame, clean_indi: DataFrame,
                drug: str, min_age: float = 0, max_age: float = 100,
                regex: bool = False) -> DataFrame:
    """Exposed cohort: current, age-eligible reports naming the drug as primary suspect.

    One row per report and distinct indication (null when it has none).
    """
    reports = eligible_reports(filter_drug(clean_drug, drug, regex), clean_demo,
                               min_age, max_age)
    indi = clean_indi.select(*REPORT_KEY, "drug_seq", "indi_pt")
    return (reports.join(indi, REPORT_KEY + ["drug_seq"], "left")
            .select(*REPORT_KEY, "drug_seq", "drugname", "prod_ai", "age_years", "sex",
                    "event_dt", "fda_dt", "occr_country", "indi_pt")
            .dropDuplicates([*REPORT_KEY, "indi_pt"]))


def cohort_reports(cohort: DataFrame) -> DataFrame:
    """Distinct reports of a cohort."""
    return cohort.select(*REPORT_KEY).distinct()


def top_indications(cohort: DataFrame, top_n: int = 10,
                    placeholder: str | None = UNKNOWN_INDICATION) -> DataFrame:
    """Commonest non-null indications by rows; the placeholder is removed after the cut.

    Ties go to the indication text ascending.  Fewer than ``top_n`` rows
    remain when the placeholder was among them.
    """
    counts = (cohort.where(F.col("indi_pt").isNotNull())
              .groupBy("indi_pt").agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.desc("rows"), F.asc("indi_pt")).limit(int(top_n))
    # ``top`` holds at most top_n rows, so ranking them in one task is bounded.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("indi_pt"))))
    if placeholder is not None:
        ranked = ranked.where(F.col("indi_pt") != F.lit(placeholder))
    return ranked.select("indi_pt", "rows", F.col("rank").cast("int").alias("rank"))


def comparator_all(clean_drug: DataFrame, cohort: DataFrame, clean_demo: DataFrame | None = None,
                   base: str = "all", min_age: float = 0, max_age: float = 100) -> DataFrame:
    """Every cleaned primary-suspect drug report outside the exposed cohort.

    ``base="eligible"`` first applies the cohort's demographic join and age
    bounds, so both arms follow the same rules.
    """
    pool = clean_drug.select(*REPORT_KEY)
    if base == "eligible":
        pool = eligible_reports(pool.withColumn("drug_seq", F.lit(None)), clean_demo,
                                min_age, max_age).select(*REPORT_KEY)
    elif base != "all":
        raise ValueError("base must be 'all' or 'eligible'")
    return (pool.join(cohort.select("primaryid").distinct(), "primaryid", "left_anti")
            .select("primaryid").distinct())


def comparator_indication(clean_drug: DataFrame, clean_indi: DataFrame, top: DataFrame,
                          cohort: DataFrame) -> DataFrame:
    """Reports whose primary-suspect drug was given for one of the top indications.

    Minus the cohort's reports; no demographic join or age rule applies.
    """
    wanted = F.broadcast(top.select("indi_pt"))
    indi = (clean_indi.select(*REPORT_KEY, "drug_seq", "indi_pt")
            .join(wanted, "indi_pt", "left_semi"))
    return (clean_drug.select(*REPORT_KEY, "drug_seq")
            .join(indi, REPORT_KEY + ["drug_seq"], "left_semi")
            .join(cohort.select("primaryid").distinct(), "primaryid", "left_anti")
            .select("primaryid").distinct())


def cohort_events(clean_reac: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cleaned reaction rows of the cohort's reports; repeats within a report stay."""
    return (clean_reac.join(cohort.select("primaryid").distinct(), "primaryid", "left_semi")
            .select("primaryid", "caseid", "pt"))


def arms_by_drug(clean_drug: DataFrame, clean_demo: DataFrame, clean_indi: DataFrame, drugs,
                 min_age: float = 0, max_age: float = 100,
                 top_n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Exposed and indication-matched comparator reports (drug, primaryid) of several drugs.

    Each drug's arms are those of ``drug_cohort`` and ``comparator_indication``,
    with the drug as one more key, so any number of drugs needs one plan.
    """
    named = F.array_compact(F.array(*[F.when(drug_match(d), F.lit(d)) for d in drugs]))
    matched = clean_drug.select("*", F.explode(named).alias("drug"))
    indi = clean_indi.select(*REPORT_KEY, "drug_seq", "indi_pt")
    exposed = eligible_reports(matched, clean_demo, min_age, max_age).select(
        "drug", *REPORT_KEY, "drug_seq")
    counts = (exposed.join(indi, REPORT_KEY + ["drug_seq"])
              .where(F.col("indi_pt").isNotNull())
              .select("drug", *REPORT_KEY, "indi_pt").distinct()
              .groupBy("drug", "indi_pt").agg(F.count(F.lit(1)).alias("rows")))
    best_first = Window.partitionBy("drug").orderBy(F.desc("rows"), F.asc("indi_pt"))
    top = (counts.withColumn("rank", F.row_number().over(best_first))
           .where((F.col("rank") <= top_n) & (F.col("indi_pt") != UNKNOWN_INDICATION))
           .select("drug", "indi_pt"))
    exposed = exposed.select("drug", "primaryid").distinct()
    # ``top`` has at most top_n rows for each drug asked for.
    comparator = (clean_drug.select(*REPORT_KEY, "drug_seq")
                  .join(indi.join(F.broadcast(top), "indi_pt"), REPORT_KEY + ["drug_seq"])
                  .select("drug", "primaryid").distinct()
                  .join(exposed, ["drug", "primaryid"], "left_anti"))
    return exposed, comparator
