"""Cohort, contingency and signal jobs for a query drug.

Each job takes (spark, tables_dir, ...options) and returns a DataFrame.
Defaults: drug 'zorvelin', ages 0-100 inclusive, the indication-matched
comparator (reports given a drug for one of the cohort's ten commonest
indications), distinct-report counting, terms absent from the comparator
dropped, and at least three exposed reports per scored term.
"""

from __future__ import annotations

import logging
import os
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrsignal.plans import sql_fragments as _q
from adrsignal.functions import shrinkage
from adrsignal.functions.dates import age_to_years
from adrsignal.functions.text import is_known, normalize_terms, normalize_text
from adrsignal.operators import clean, cohort, contingency, ranking, signals, terms, timeline
from adrsignal.plans.study import DEFAULT_DRUG, Study
from adrsignal.session import scratch_path
from adrsignal.sources.sinks import write_csv
from adrsignal.sources.staged_text import scan_counts, scan_text_tables
from adrsignal.tables import ReportTables, load_tables

log = logging.getLogger(__name__)

SIGNAL_COLUMNS = ["pt", "a", "b", "c", "d", "ror", "ci_low_ror", "ci_high_ror", "prr",
                  "ci_lower_prr", "ci_upper_prr", "p_val_fisher", "p_adj_bh", "ic", "ic_025",
                  "ebgm", "ci_low", "ci_high"]
CELL_SCHEMA = "pt string, a bigint, b bigint, c bigint, d bigint"

# Reaction terms used when a term filter is run without a list.
DEFAULT_TERMS = ("Hepatic flarosis", "Acute prataopathy disorder")


def _study(spark, tables_dir, **kw) -> Study:
    return Study(load_tables(spark, tables_dir), **kw)


# --- filters and cohorts ----------------------------------------------------

def filter_drug(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                regex: bool = False) -> DataFrame:
    s = _study(spark, tables_dir)
    return cohort.filter_drug(s.clean_drug, drug, regex).select(
        "primaryid", "caseid", "drug_seq", "drugname", "prod_ai")


def filter_age(spark: SparkSession, tables_dir: str, min_age: float = 0,
               max_age: float = 100) -> DataFrame:
    s = _study(spark, tables_dir)
    return cohort.filter_age(s.clean_demo, min_age, max_age).select(
        "primaryid", "caseid", "age_years")


def filter_by(spark: SparkSession, tables_dir: str, drug: str | None = DEFAULT_DRUG,
              min_age: float | None = 18, max_age: float | None = 85,
              terms=DEFAULT_TERMS[:1]) -> DataFrame:
    """Current reports that meet every given condition: drug, age range, all terms."""
    s = _study(spark, tables_dir)
    return cohort.filter_by(s.clean_demo, s.clean_drug, s.clean_reac, drug=drug,
                            min_age=min_age, max_age=max_age, terms=terms).select(
        "primaryid", "caseid", "age_years", "sex")


def filter_top_indications(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                           top_n: int = 10) -> DataFrame:
    """The cohort's rows for its top indications, with the reports' outcomes."""
    s = _study(spark, tables_dir, drug=drug, top_n=top_n)
    kept = s.cohort.join(s.top_indications.select("indi_pt"), "indi_pt", "left_semi")
    return cohort.with_outcomes(kept, clean.clean_outc(s.t.outc)).select(
        "primaryid", "caseid", "drug_seq", "drugname", "age_years", "sex", "indi_pt",
        "outc_cod", "outc_label")


def filter_terms_any(spark: SparkSession, tables_dir: str, terms_list=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    wanted = terms_list if terms_list is not None else default_terms(spark, tables_dir)
    return cohort.filter_terms_any(clean.collect_reactions(t.reac), wanted)


def filter_terms_all(spark: SparkSession, tables_dir: str, terms_list=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    wanted = terms_list if terms_list is not None else default_terms(spark, tables_dir)[:1]
    return cohort.filter_terms_all(clean.collect_reactions(t.reac), wanted)


def default_terms(spark, tables_dir):
    return list(DEFAULT_TERMS)


def drug_cohort(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                min_age: float = 0, max_age: float = 100) -> DataFrame:
    s = _study(spark, tables_dir, drug=drug, min_age=min_age, max_age=max_age)
    return s.cohort.select("primaryid", "caseid", "drug_seq", "drugname", "age_years", "sex",
                           "indi_pt")


def top_indications(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                    top_n: int = 10) -> DataFrame:
    return _study(spark, tables_dir, drug=drug, top_n=top_n).top_indications


def comparator_all(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                   comparator_base: str = "all") -> DataFrame:
    s = _study(spark, tables_dir, drug=drug, comparator="all", comparator_base=comparator_base)
    return s.comparator


def comparator_indication(spark: SparkSession, tables_dir: str,
                          drug: str = DEFAULT_DRUG) -> DataFrame:
    return _study(spark, tables_dir, drug=drug).comparator


def cohort_events(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    s = _study(spark, tables_dir, drug=drug)
    return cohort.cohort_events(s.clean_reac, s.reports)


def event_counts(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                 count: str = "reports") -> DataFrame:
    s = _study(spark, tables_dir, drug=drug)
    arms = contingency.stack_arms(s.keyed(s.reports), s.keyed(s.comparator), ["drug"])
    counts = contingency.event_counts(arms, s.clean_reac, ["drug"], count=count)
    return counts.select(F.when(F.col("arm") == 1, "exposed").otherwise("comparator")
                         .alias("arm"), "pt", "reports")


def contingency_pt(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                   comparator: str = "indication", zero_cells: str = "drop",
                   count: str = "reports", min_age: float = 0,
                   max_age: float = 100) -> DataFrame:
    s = _study(spark, tables_dir, drug=drug, comparator=comparator, zero_cells=zero_cells,
               count=count, min_age=min_age, max_age=max_age)
    return s.cells


def filter_min_count(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                     min_a: int = 3) -> DataFrame:
    return _study(spark, tables_dir, drug=drug, min_a=min_a).frequent


def incomplete_tables(spark: SparkSession, tables_dir: str,
                      drug: str = DEFAULT_DRUG) -> DataFrame:
    s = _study(spark, tables_dir, drug=drug, zero_cells="keep")
    return s.cells.where(F.col("c") == 0)


def attrition(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
              min_age: float = 0, max_age: float = 100) -> DataFrame:
    """Rows and distinct reports left after each cleaning and cohort step.

    Each table is read once.  Its rows are counted per report and step reached,
    and the steps' totals are sums over reports.
    """
    t = load_tables(spark, tables_dir)
    versions = Window.partitionBy("caseid").orderBy(*clean.version_order())
    demo = (t.demo.withColumn("latest", F.row_number().over(versions) == 1)
            .withColumn("age_years", F.when(F.col("latest"), age_to_years("age", "age_cod"))))
    kept = F.col("latest") & F.col("age_years").isNotNull()
    people = demo.groupBy("primaryid", "caseid").agg(F.count(F.lit(1)).alias("raw_demo"), F.count_if("latest").alias("latest_case"),
                                                     F.count_if(kept).alias("clean_demo"), F.max(F.when(kept, F.col("age_years"))).alias("age_years"))
    # A report's first named primary-suspect row is its clean one.
    rows = clean.normalised_drug_rows(t.drug)
    suspect = F.coalesce(F.col("role_cod") == "PS", F.lit(False))
    known = suspect & is_known("drugname")
    order = Window.partitionBy("primaryid").orderBy(F.desc("known"), *clean.drug_order())
    rows = rows.withColumn("suspect", suspect).withColumn("known", known).withColumn("first", F.col("known") & (F.row_number().over(order) == 1))
    matched = F.col("first") & cohort.drug_match(drug)
    drugs = rows.groupBy("primaryid", "caseid").agg(
        F.count(F.lit(1)).alias("raw_drug"), F.count_if("suspect").alias("primary_suspect"), F.count_if("known").alias("known_name"),
        F.count_if("first").alias("clean_drug"), F.count_if(matched).alias("drug_match"))
    both = people.join(drugs, ["primaryid", "caseid"], "full")
    in_cohort = F.when(F.col("clean_demo") > 0, F.col("drug_match"))
    both = both.withColumn("with_demo", in_cohort).withColumn(
        "age_range", F.when(F.col("age_years").between(float(min_age), float(max_age)), in_cohort))
    steps = ["raw_demo", "latest_case", "clean_demo", "raw_drug", "primary_suspect", "known_name", "clean_drug", "drug_match",
             "with_demo", "age_range"]
    of_report = both.groupBy("primaryid").agg(*[F.sum(step).alias(step) for step in steps])
    totals = of_report.agg(*[F.struct(F.coalesce(F.sum(step), F.lit(0)).alias("rows"), F.count_if(F.col(step) > 0).alias("reports")).alias(step)
                             for step in steps])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(step)["rows"].alias("rows"),
                                                     F.col(step)["reports"].alias("reports")) for i, step in enumerate(steps, 1)])))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw report table: rows, distinct reports, extra rows, exact repeats."""
    t = load_tables(spark, tables_dir)
    parts = []
    for name in ("demo", "drug", "reac", "outc", "ther", "indi", "rpsr"):
        df = t.table(name)
        # Dealt by report first, so no task gathers the distinct rows of a whole file split.
        distinct_rows = df.repartition("primaryid").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        of_report = distinct_rows.groupBy("primaryid").agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        counts = of_report.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "distinct_rows")],
                               F.count("primaryid").alias("reports"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"), "rows", "reports",
            (F.col("rows") - F.col("reports")).alias("extra"),
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- measures -----------------------------------------------------------------

def ror(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_ror(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "a", "ror", "ci_low_ror", "ci_high_ror")


def prr(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_prr(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "a", "prr", "se_prr", "ci_lower_prr", "ci_upper_prr")


def haldane(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
            correction: float = 0.5) -> DataFrame:
    s = _study(spark, tables_dir, drug=drug, zero_cells="keep")
    df = signals.with_haldane(s.frequent, correction)
    return df.select("pt", "ror", "ci_low_ror", "ci_high_ror", "prr", "ci_lower_prr",
                     "ci_upper_prr")


def information_component(spark: SparkSession, tables_dir: str,
                          drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_ic(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "ic", "ic_025", "ic_var")


def fisher_exact(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_fisher(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "a", "b", "c", "d", "p_val_fisher")


def chi_squared(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_chi_squared(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "chi2", "p_chi2")


def expected_count(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.with_expected(_study(spark, tables_dir, drug=drug).frequent)
    return df.select("pt", "a", "e")


def bh_adjust(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    df = signals.bh_adjust(signals.with_fisher(_study(spark, tables_dir, drug=drug).frequent))
    return df.select("pt", "p_val_fisher", "p_adj_bh")


def _theta_frame(spark, fit) -> DataFrame:
    schema = "r1 double, b1 double, r2 double, b2 double, w double, nll double, n_terms bigint"
    if fit is None:
        return spark.createDataFrame([], schema)
    theta, nll, n = fit
    return spark.createDataFrame([(*[float(x) for x in theta], float(nll), int(n))], schema)


def mgps_fit(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    """Fitted shrinkage prior for the drug's frequent terms; no rows, no fit."""
    return _theta_frame(spark, signals.fit_prior(_study(spark, tables_dir, drug=drug).frequent))


def ebgm(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
         theta=shrinkage.DEFAULT_THETA) -> DataFrame:
    df = signals.with_ebgm(_study(spark, tables_dir, drug=drug).frequent, theta, alpha=None)
    return df.select("pt", "e", "q", "ebgm")


def ebgm_interval(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                  theta=shrinkage.DEFAULT_THETA, alpha: float = 0.05) -> DataFrame:
    df = signals.with_ebgm(_study(spark, tables_dir, drug=drug).frequent, theta, alpha)
    return df.select("pt", "ci_low", "ci_high")


def signal_stats(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                 theta=shrinkage.DEFAULT_THETA) -> DataFrame:
    df = signals.score(_study(spark, tables_dir, drug=drug).frequent, theta)
    return df.select(*SIGNAL_COLUMNS)


def rank_signals(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                 by: str = "ror", k: int = 10) -> DataFrame:
    if by not in ("ror", "prr", "ic", "a", "p_val_fisher"):
        raise ValueError("by must be one of ror, prr, ic, a, p_val_fisher")
    scored = signal_stats(spark, tables_dir, drug)
    ranked = signals.rank_by(scored, by, ascending=(by == "p_val_fisher"))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "pt", F.col(by).cast("double").alias("value"))


# --- reports --------------------------------------------------------------------

def _persist_table(spark, df: DataFrame, path: str) -> DataFrame:
    """Write a table to the work folder and read it back (cuts lineage, survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pt_signal_report(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                     out_dir: str | None = None, min_age: float = 0, max_age: float = 100,
                     min_a: int = 3) -> DataFrame:
    """Flagship: every frequent term of a drug scored against the indication comparator.

    Persists the contingency table, fits the shrinkage prior to it, scores
    every measure in place, attaches the organ class, ranks by ROR and
    writes the signal table (CSV with header) and the fitted prior.
    """
    out_dir = out_dir or scratch_path(spark, "pt_signal_report")
    t = load_tables(spark, tables_dir)
    return signal_report_of(Study(t, drug=drug, min_age=min_age, max_age=max_age, min_a=min_a), t.hierarchy, out_dir)


def _fit_and_record(cells: DataFrame, drug: str, out_dir: str) -> tuple:
    """The shrinkage prior fitted to the cells, also written to ``out_dir``; the default without any cells."""
    fit = signals.fit_prior(cells)
    _theta_frame(cells.sparkSession, fit).withColumn("drug", F.lit(drug)).write.mode("overwrite").json(os.path.join(out_dir, "prior"))
    if fit is None:
        warnings.warn(f"no reaction term has enough reports with {drug!r}")
    return fit[0] if fit else shrinkage.DEFAULT_THETA


def signal_report_of(s: Study, hierarchy: DataFrame, out_dir: str) -> DataFrame:
    """The signal report of a study, written to ``out_dir``."""
    spark = hierarchy.sparkSession
    cells = _persist_table(spark, s.frequent, os.path.join(out_dir, "contingency"))
    scored = signals.score(cells, _fit_and_record(cells, s.drug, out_dir)).select(*SIGNAL_COLUMNS)
    soc = (terms.term_classes(hierarchy).groupBy("pt")
           .agg(F.min("soc_name").alias("soc_name")))
    report = signals.rank_by(scored.join(soc, "pt", "left"), "ror")
    report = _persist_table(spark, report, os.path.join(out_dir, "signals"))
    write_csv(report, os.path.join(out_dir, "signals_csv"))
    return report.select(*SIGNAL_COLUMNS, "soc_name", "rank")


def text_signal_report(spark: SparkSession, text_dir: str, hierarchy: DataFrame, drug: str = DEFAULT_DRUG,
                       out_dir: str | None = None) -> DataFrame:
    """The signal report from comma-separated demo, drug, reac and indi files.

    Without an indication file, all other reports are the comparator.
    """
    tables = scan_text_tables(spark, text_dir)
    # Text is parsed once, since many steps read the tables.
    tables = {name: _persist_table(spark, df, scratch_path(spark, f"text-{name}")) for name, df in tables.items()}
    comparator = "indication" if "indi" in tables else "all"
    tables.setdefault("indi", spark.createDataFrame([], "primaryid bigint, caseid bigint, quarter string, indi_drug_seq int, indi_pt string"))
    study = Study(load_tables(spark, text_dir).with_tables(**tables), drug=drug, comparator=comparator)
    return signal_report_of(study, hierarchy, out_dir or scratch_path(spark, "text_signal_report"))


def score_counts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Every measure for a text file of ready-made counts (pt, a, b, c, d), under a prior fitted to its rows."""
    out_dir = out_dir or scratch_path(spark, "score_counts")
    cells = _persist_table(spark, scan_counts(spark, path), os.path.join(out_dir, "contingency"))
    return signals.score(cells, _fit_and_record(cells, path, out_dir)).select(*SIGNAL_COLUMNS)


def annotate_soc(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG) -> DataFrame:
    t = load_tables(spark, tables_dir)
    s = Study(t, drug=drug)
    return terms.annotate_soc(s.frequent.select("pt", "a"), t.hierarchy)


def _soc_cells(s: Study, hierarchy: DataFrame, rollup: str = "recount") -> DataFrame:
    mapping = terms.term_classes(hierarchy)
    freq_terms = s.frequent.select("pt").join(mapping, "pt")
    if rollup == "sum_cells":
        return contingency.sum_cells(s.frequent.withColumn("drug", F.lit(s.drug)), mapping,
                                     ["drug"]).drop("drug")
    if rollup != "recount":
        raise ValueError("rollup must be 'recount' or 'sum_cells'")
    # At most the dictionary's terms with their classes, however many reports there are.
    events = (s.clean_reac.select("primaryid", "pt").join(F.broadcast(freq_terms), "pt")
              .select("primaryid", "soc_name"))
    cells = contingency.contingency(s.keyed(s.reports), s.keyed(s.comparator), events,
                                    keys=["drug"], term="soc_name", zero_cells="keep")
    return cells.drop("drug")


def contingency_soc(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                    rollup: str = "recount") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return _soc_cells(Study(t, drug=drug), t.hierarchy, rollup).select(
        "soc_name", "a", "b", "c", "d")


def soc_signal_report(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                      out_dir: str | None = None) -> DataFrame:
    """Organ-class table scored with its own fitted prior, ranked, written as CSV."""
    t = load_tables(spark, tables_dir)
    return soc_report_of(Study(t, drug=drug), t.hierarchy, out_dir or scratch_path(spark, "soc_signal_report"))


def soc_report_of(s: Study, hierarchy: DataFrame, out_dir: str) -> DataFrame:
    """The organ-class report of a study, written to ``out_dir``."""
    spark = hierarchy.sparkSession
    cells = _persist_table(spark, _soc_cells(s, hierarchy), os.path.join(out_dir, "contingency"))
    fit = signals.fit_prior(cells)
    theta = fit[0] if fit else shrinkage.DEFAULT_THETA
    scored = signals.score(cells, theta, order="soc_name", alpha=None)
    report = signals.rank_by(scored, "ror", order="soc_name").select(
        "soc_name", "a", "b", "c", "d", "ror", "prr", "p_val_fisher", "p_adj_bh", "ic",
        "ic_025", "ebgm", "rank")
    report = _persist_table(spark, report, os.path.join(out_dir, "signals"))
    write_csv(report, os.path.join(out_dir, "signals_csv"))
    return report


def analyze_events(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                   terms_list=None, methods=("ror", "prr", "ic", "ebgm"),
                   out_dir: str | None = None) -> DataFrame:
    """Chosen measures for chosen terms, from the full report (prior fitted first)."""
    report = pt_signal_report(spark, tables_dir, drug, out_dir)
    if terms_list is None:
        chosen = report
    else:
        wanted = normalize_terms(terms_list)
        chosen = report.where(F.array_contains(wanted, F.col("pt")))
    cols = [F.col(m) if m in methods else F.lit(None).cast("double").alias(m)
            for m in ("ror", "prr", "ic", "ebgm")]
    return chosen.select("pt", "a", *cols)


def role_sensitivity(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                     min_age: float = 0, max_age: float = 100, min_a: int = 3) -> DataFrame:
    """The term analysis under two exposure definitions in one pass over reactions.

    primary_suspect: the cleaned primary-suspect cohort against every other
    cleaned primary-suspect report.  any_role: reports naming the drug in
    any role (current, age-eligible), also by ingredient where the name is
    unknown, against every other report with a known drug name in any role.
    """
    t = load_tables(spark, tables_dir)
    s = Study(t, drug=drug, min_age=min_age, max_age=max_age, comparator="all")
    ps_exposed = s.reports.select(F.lit("primary_suspect").alias("definition"), "primaryid")
    ps_comp = s.comparator.select(F.lit("primary_suspect").alias("definition"), "primaryid")
    any_rows = clean.named_drug_rows(t.drug, roles=None)
    any_match = (clean.normalised_drug_rows(t.drug).where(cohort.drug_match(drug)).select("primaryid", "caseid")
                 .distinct())
    any_exposed = (cohort.eligible_reports(any_match, s.clean_demo, min_age, max_age)
                   .select(F.lit("any_role").alias("definition"), "primaryid").distinct())
    any_comp = (any_rows.select("primaryid").distinct()
                .join(any_exposed.select("primaryid"), "primaryid", "left_anti")
                .select(F.lit("any_role").alias("definition"), "primaryid"))
    cells = contingency.contingency(ps_exposed.unionByName(any_exposed),
                                    ps_comp.unionByName(any_comp), s.clean_reac,
                                    keys=["definition"])
    cells = cells.where(F.col("a") >= min_a)
    return signals.with_prr(signals.with_ror(cells)).select(
        "definition", "pt", "a", "b", "c", "d", "ror", "prr")


def compare_drugs(spark: SparkSession, tables_dir: str, drugs=("zorvelin", "tambrexa"),
                  min_a: int = 3) -> DataFrame:
    """Each drug's frequent-term profile side by side (each equals a single-drug run)."""
    s = _study(spark, tables_dir)
    exposed, comparator = cohort.arms_by_drug(s.clean_drug, s.clean_demo, s.clean_indi, drugs)
    cells = contingency.contingency(exposed, comparator, s.clean_reac, keys=["drug"])
    out = signals.with_ic(signals.with_ror(cells.where(F.col("a") >= min_a)))
    return out.select("drug", "pt", "a", "c", "ror", "ic")


def signal_update(tables: ReportTables, arrived: DataFrame, drug: str = DEFAULT_DRUG) -> DataFrame:
    """Each frequent term's cells and ROR before and after the rows of new quarterly files.

    ``arrived`` has the rows of the new files as ``scan_quarter`` gives them.
    Cohort and comparator are drawn anew from the extended tables.
    """
    spark = arrived.sparkSession
    arrived = _persist_table(spark, arrived, scratch_path(spark, "arrived"))  # read many times below
    extended = {}
    for name in ("demo", "drug", "reac", "indi"):
        old = tables.table(name)
        extended[name] = old.unionByName(arrived.where(F.col("table_name") == name).select(*old.columns))
    sides = []
    for side, source in (("before", tables), ("after", tables.with_tables(**extended))):
        scored = signals.with_ror(Study(source, drug=drug).frequent)
        sides.append(scored.select("pt", *[F.col(c).alias(f"{c}_{side}")
                                           for c in ("a", "b", "c", "d", "ror", "ci_low_ror")]))
    return sides[0].join(sides[1], "pt", "full")


def signal_timeline(spark: SparkSession, tables_dir: str, drug: str = DEFAULT_DRUG,
                    min_a: int = 3) -> DataFrame:
    """Each frequent term's cells and ROR as they stood at the end of every quarter."""
    t = load_tables(spark, tables_dir)
    # One value per quarter of the calendar.
    quarters = sorted(r["quarter"] for r in t.demo.select("quarter").distinct().collect())
    cells = timeline.cells_by_quarter(t.demo, t.drug, t.reac, t.indi, quarters, drug)
    return signals.with_ror(cells.where((F.col("a") >= min_a) & (F.col("c") > 0))).select(
        "quarter", "pt", "a", "b", "c", "d", "ror", "ci_low_ror", "ci_high_ror")


def pair_cells(t: ReportTables, min_a: int = 1) -> DataFrame:
    """Cells of every observed (drugname, pt) pair with at least ``min_a`` reports, against all other reports.

    Reports meet their terms once.  One aggregation keyed by drug and term
    counts the observed pairs and, under a null term, each drug's reports.  A
    report has one suspect drug, so a term's reports are the sum over drugs.
    """
    s = Study(t)
    terms_of = s.clean_reac.groupBy("primaryid").agg(F.collect_set("pt").alias("pts"))
    reports = (s.clean_drug.select("primaryid", "caseid", "drugname")
               .join(s.clean_demo.select("primaryid", "caseid"), ["primaryid", "caseid"]).join(terms_of, "primaryid"))
    counts = (reports.select("drugname", F.explode(F.concat(F.array(F.lit(None).cast("string")), "pts")).alias("pt"))
              .groupBy("drugname", "pt").agg(F.count(F.lit(1)).alias("a")))
    counts = _persist_table(t.spark, counts, scratch_path(t.spark, "pair_counts"))
    of_drug, pairs = counts.where("pt is null"), counts.where("pt is not null")
    total = of_drug.agg(F.sum("a")).first()[0] or 0
    return (pairs.where(F.col("a") >= min_a)
            .join(of_drug.select("drugname", F.col("a").alias("n_drug")), "drugname")
            .join(pairs.groupBy("pt").agg(F.sum("a").alias("n_term")), "pt")
            .select("drugname", "pt", "a",
                    (F.col("n_drug") - F.col("a")).alias("b"),
                    (F.col("n_term") - F.col("a")).alias("c"),
                    (F.lit(total) - F.col("n_drug") - F.col("n_term") + F.col("a")).alias("d")))


def emerging_signals(spark: SparkSession, tables_dir: str, min_a: int = 3) -> DataFrame:
    """Pairs of all drugs and terms that became a signal with the newest quarter.

    The database is counted twice: as it stands, and as it stood before that
    quarter's rows.  A signal has at least ``min_a`` reports and a lower bound
    of the information component above zero.
    """
    t = load_tables(spark, tables_dir)
    newest = t.demo.agg(F.max("quarter")).first()[0]
    upto = lambda keep: t.with_tables(**{name: t.table(name).where(keep) for name in ("demo", "drug", "reac")})
    is_signal = (F.col("a") >= min_a) & (F.col("ic_025") > 0)
    now = signals.with_ic(pair_cells(upto(F.col("quarter") <= newest), min_a)).where(is_signal)
    before = signals.with_ic(pair_cells(upto(F.col("quarter") < newest))).select(
        "drugname", "pt", F.col("a").alias("a_before"), is_signal.alias("known"))
    return (now.join(before, ["drugname", "pt"], "left").where(~F.coalesce("known", F.lit(False)))
            .select("drugname", "pt", F.coalesce("a_before", F.lit(0)).alias("a_before"), "a", "b", "c", "d", "ic", "ic_025"))


def screen_all_pairs(spark: SparkSession, tables_dir: str, min_a: int = 3,
                     fit: bool = True) -> DataFrame:
    """Every observed (drug, term) pair scored against all other reports.

    The prior is fitted over all pairs kept, with the likelihood conditioned
    on the minimum count.
    """
    cells = pair_cells(load_tables(spark, tables_dir), min_a)
    cells = _persist_table(spark, cells, scratch_path(spark, "screen_all_pairs"))
    scored = signals.with_ic(signals.with_prr(signals.with_ror(cells)))
    scored = signals.bh_adjust(signals.with_fisher(scored), keys=["drugname"])
    theta = shrinkage.DEFAULT_THETA
    if fit:
        fitted = signals.fit_prior(cells, min_count=min_a, all_drugs=True)
        if fitted is not None:
            theta = fitted[0]
    scored = signals.with_ebgm(scored, theta, alpha=None)
    return scored.select("drugname", "pt", "a", "b", "c", "d", "ror", "prr", "ic",
                         "p_adj_bh", "ebgm")


def rank_all_pairs(spark: SparkSession, tables_dir: str, min_a: int = 3) -> DataFrame:
    """All drug and term pairs in one ranking by the lower bound of the information component.

    Unlike the screen, which adjusts p-values for the terms of one drug, this
    takes all pairs as one family of tests: what counts when a whole database is
    searched for its strongest signals.
    """
    cells = signals.with_fisher(signals.with_ic(pair_cells(load_tables(spark, tables_dir), min_a)))
    adjusted = ranking.bh_adjust_rows(cells, "p_val_fisher", ["drugname", "pt"])
    ranked = ranking.rank_rows(adjusted, [F.desc("ic_025"), F.col("drugname"), F.col("pt")])
    return ranked.select("rank", "drugname", "pt", "a", "b", "c", "d", "ic", "ic_025", "p_val_fisher", "p_adj_bh")


# --- DuckDB statements of what the cohort and signal queries return --------

FILTER_DRUG_SQL = (f"{_q.cohort()} SELECT primaryid, caseid, drug_seq, drugname, prod_ai "
                   "FROM matched")

FILTER_AGE_SQL = (f"WITH {_q.CLEAN_DEMO} SELECT primaryid, caseid, age_years FROM clean_demo "
                  "WHERE age_years BETWEEN 0 AND 100")

DRUG_COHORT_SQL = (f"{_q.cohort()} SELECT primaryid, caseid, drug_seq, drugname, age_years, sex, "
                   "indi_pt FROM cohort")

TOP_INDICATIONS_SQL = f"{_q.cohort()} SELECT indi_pt, rows, rank::INTEGER AS rank FROM top_ind"

COMPARATOR_ALL_SQL = f"{_q.cohort()} SELECT primaryid FROM comparator_all"

COMPARATOR_INDICATION_SQL = f"{_q.cohort()} SELECT primaryid FROM comparator"

COHORT_EVENTS_SQL = (f"{_q.cohort()} SELECT primaryid, caseid, pt FROM clean_reac "
                     "WHERE primaryid IN (SELECT primaryid FROM reports)")

EVENT_COUNTS_SQL = f"""{_q.cohort()}{_q.cells()}
SELECT CASE WHEN arm = 1 THEN 'exposed' ELSE 'comparator' END AS arm, pt, count(*) AS reports
FROM arms JOIN ev USING (primaryid) GROUP BY ALL"""

CONTINGENCY_PT_SQL = f"{_q.cohort()}{_q.cells()} SELECT * FROM cells"

FILTER_MIN_COUNT_SQL = f"{_q.cohort()}{_q.cells()} SELECT * FROM cells WHERE a >= 3"

INCOMPLETE_TABLES_SQL = f"{_q.cohort()}{_q.cells(keep_zero=True)} SELECT * FROM cells WHERE c = 0"

_FREQ = f"{_q.cohort()}{_q.cells()}, f AS (SELECT pt, a::DOUBLE a, b::DOUBLE b, c::DOUBLE c, d::DOUBLE d, a AS a0 FROM cells WHERE a >= 3)"

ROR_SQL = f"""{_FREQ}
SELECT pt, a0 AS a, a*d/(b*c) AS ror,
       a*d/(b*c) * exp(-1.96 * sqrt(1/a + 1/b + 1/c + 1/d)) AS ci_low_ror,
       a*d/(b*c) * exp(1.96 * sqrt(1/a + 1/b + 1/c + 1/d)) AS ci_high_ror
FROM f WHERE a > 0 AND b > 0 AND c > 0 AND d > 0
UNION ALL SELECT pt, a0, NULL, NULL, NULL FROM f WHERE NOT (a > 0 AND b > 0 AND c > 0 AND d > 0)"""

PRR_SQL = f"""{_FREQ}, s AS (SELECT *, (a/(a+b))/(c/(c+d)) AS prr,
  sqrt(1/a - 1/(a+b) + 1/c - 1/(c+d)) AS se FROM f WHERE a > 0 AND c > 0)
SELECT pt, a0 AS a, prr, se AS se_prr, prr * exp(-1.96 * se) AS ci_lower_prr,
       prr * exp(1.96 * se) AS ci_upper_prr FROM s
UNION ALL SELECT pt, a0, NULL, NULL, NULL, NULL FROM f WHERE NOT (a > 0 AND c > 0)"""

INFORMATION_COMPONENT_SQL = f"""{_FREQ},
g AS (SELECT pt, a, a+b+c+d AS n, a+b+0.5 AS r, a+c+0.5 AS cc FROM f),
h AS (SELECT *, 0.5*(n+2)*(n+2)/(r*cc) AS gam FROM g),
i AS (SELECT pt, log2((a+0.5)*(n+2)*(n+2)/((n+gam)*r*cc)) AS ic,
        (((n+gam)-(a+0.5))/((a+0.5)*(1+n+gam)) + ((n+2)-r)/(r*(1+n+2))
          + ((n+2)-cc)/(cc*(1+n+2))) / (ln(2)*ln(2)) AS v FROM h)
SELECT pt, ic, ic - 2*sqrt(v) AS ic_025, v AS ic_var FROM i"""

EXPECTED_COUNT_SQL = f"{_FREQ} SELECT pt, a0 AS a, (a+b)*(a+c)/(a+b+c+d) AS e FROM f"

_SOC_MAP = ("term_soc AS (SELECT DISTINCT lower(" + _q.strip("pt_name") + ") AS pt, soc_name "
            "FROM meddra_hierarchy WHERE primary_soc_fg = 'Y')")

ANNOTATE_SOC_SQL = (f"{_FREQ}, {_SOC_MAP} SELECT f.pt, f.a0 AS a, t.soc_name FROM f "
                    "LEFT JOIN term_soc t USING (pt)")

CONTINGENCY_SOC_SQL = f"""{_FREQ}, {_SOC_MAP},
fs AS (SELECT f.pt, t.soc_name FROM f JOIN term_soc t USING (pt)),
socc AS (SELECT soc_name, count(DISTINCT primaryid) FILTER (WHERE arm = 1) AS a,
                count(DISTINCT primaryid) FILTER (WHERE arm = 0) AS c
         FROM arms JOIN ev USING (primaryid) JOIN fs USING (pt) GROUP BY soc_name)
SELECT soc_name, a, n1 - a AS b, c, n0 - c AS d FROM socc, sizes"""

ATTRITION_SQL = f"""{_q.cohort()},
with_demo AS (SELECT m.primaryid, d.age_years FROM matched m JOIN clean_demo d USING (primaryid, caseid)),
steps AS (
  SELECT 1 AS step_no, 'raw_demo' AS step, primaryid FROM ae_demo UNION ALL SELECT 2, 'latest_case', primaryid FROM latest
  UNION ALL SELECT 3, 'clean_demo', primaryid FROM clean_demo UNION ALL SELECT 4, 'raw_drug', primaryid FROM ae_drug
  UNION ALL SELECT 5, 'primary_suspect', primaryid FROM ps_named
  UNION ALL SELECT 6, 'known_name', primaryid FROM ps_named WHERE drugname IS NOT NULL AND drugname NOT IN ('', 'unknown')
  UNION ALL SELECT 7, 'clean_drug', primaryid FROM clean_drug UNION ALL SELECT 8, 'drug_match', primaryid FROM matched
  UNION ALL SELECT 9, 'with_demo', primaryid FROM with_demo
  UNION ALL SELECT 10, 'age_range', primaryid FROM with_demo WHERE age_years BETWEEN 0 AND 100)
SELECT step_no, step, count(*) AS rows, count(DISTINCT primaryid) AS reports FROM steps GROUP BY ALL"""


def _pairs_sql(quarters: str) -> str:
    """Cells and information component of all drug and term pairs in the rows of some quarters."""
    sql = f"""WITH {_q.CLEAN_DEMO}, {_q.CLEAN_DRUG}, {_q.CLEAN_REAC},
ev AS (SELECT DISTINCT primaryid, pt FROM clean_reac),
pop AS (SELECT primaryid, drugname FROM clean_drug JOIN clean_demo USING (primaryid, caseid) WHERE primaryid IN (SELECT primaryid FROM ev)),
ab AS (SELECT drugname, pt, count(*) AS a FROM pop JOIN ev USING (primaryid) GROUP BY ALL),
r AS (SELECT drugname, count(*) AS r FROM pop GROUP BY ALL), k AS (SELECT pt, sum(a)::BIGINT AS k FROM ab GROUP BY ALL),
total AS (SELECT count(*) AS n FROM pop),
x AS (SELECT *, r + 0.5 AS rr, k + 0.5 AS kk, 0.5 * (n + 2.0) * (n + 2.0) / (rr * kk) AS g
      FROM ab JOIN r USING (drugname) JOIN k USING (pt) CROSS JOIN total)
SELECT drugname, pt, a, r - a AS b, k - a AS c, n - r - k + a AS d, log2((a + 0.5) * (n + 2.0) * (n + 2.0) / ((n + g) * rr * kk)) AS ic,
       ic - 2 * sqrt(((n + g - a - 0.5) / ((a + 0.5) * (1 + n + g)) + (n + 2 - rr) / (rr * (3 + n)) + (n + 2 - kk) / (kk * (3 + n))) / (ln(2) * ln(2))) AS ic_025
FROM x"""
    for table in ("ae_demo", "ae_drug", "ae_reac"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE quarter {quarters} (SELECT max(quarter) FROM  ae_demo))")
    return sql


EMERGING_SIGNALS_SQL = f"""
SELECT drugname, pt, coalesce(old.a, 0) AS a_before, now.a, now.b, now.c, now.d, now.ic, now.ic_025
FROM ({_pairs_sql("<=")}) now LEFT JOIN ({_pairs_sql("<")}) old USING (drugname, pt)
WHERE now.a >= 3 AND now.ic_025 > 0 AND NOT coalesce(old.a >= 3 AND old.ic_025 > 0, false)"""
