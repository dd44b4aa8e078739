"""Cleaning of the seven report tables.

Each function is ``DataFrame -> DataFrame`` over raw rows, so it applies to
one quarter, a range, or the whole store.  Shuffles are keyed by the case
or report id, which are never hot: a case has a handful of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.functions.codes import outcome_labels, source_label
from adrsignal.functions.dates import age_to_years, parse_date
from adrsignal.functions.text import is_known, normalize_text, ustrip

REPORT_KEY = ["primaryid", "caseid"]


def version_order() -> list[Column]:
    """Best version of a case first."""
    return [parse_date("fda_dt").desc_nulls_last(), F.desc("primaryid"), F.desc("quarter")]


def drug_order(extra=()) -> list:
    """Best drug row of a report first."""
    return [F.asc_nulls_last("drug_seq"), "drugname", F.asc_nulls_last("prod_ai"),
            F.asc_nulls_last("caseid"), F.desc("quarter"), F.asc_nulls_last("dechal"),
            F.asc_nulls_last("rechal"), *extra]


def latest_case(demo: DataFrame, scope: str = "all") -> DataFrame:
    """One row per case: the greatest parsed FDA date, then the greatest report id.

    A null date ranks below every date.  ``scope="quarter"`` applies the
    rule within each quarter, giving one row per (quarter, caseid).
    Exact repeat rows count as one (row_number keeps one of them).
    """
    if scope == "all":
        part = ["caseid"]
    elif scope == "quarter":
        part = ["quarter", "caseid"]
    else:
        raise ValueError("scope must be 'all' or 'quarter'")
    w = Window.partitionBy(*part).orderBy(*version_order())
    return demo.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_demo(demo: DataFrame, require_age: bool = True, scope: str = "all",
               decades: str = "multiply") -> DataFrame:
    """Latest version per case with age in years; cases without a usable age dropped.

    A case whose latest version lacks an age is lost even if an older one
    has it (``require_age=False`` keeps it with a null age).
    """
    out = latest_case(demo, scope).withColumn(
        "age_years", age_to_years("age", "age_cod", decades))
    if require_age:
        out = out.where(F.col("age_years").isNotNull())
    return out.select("primaryid", "caseid", "age_years", "sex", "wt", "fda_dt",
                      "event_dt", "occr_country", "quarter")


def normalised_drug_rows(drug: DataFrame) -> DataFrame:
    """All drug rows with normalised names, unknown ones included."""
    return (drug.withColumn("drugname", normalize_text("drugname", "drug"))
            .withColumn("prod_ai", F.lower(ustrip("prod_ai"))))


def named_drug_rows(drug: DataFrame, roles=("PS",)) -> DataFrame:
    """Drug rows of the given roles with a normalised, known drug name."""
    if roles is not None:
        drug = drug.where(F.col("role_cod").isin(*roles))
    return normalised_drug_rows(drug).where(is_known("drugname"))


def clean_drug(drug: DataFrame, extra=()) -> DataFrame:
    """One primary-suspect drug per report with a normalised, known name.

    Per report the surviving row with the lowest ``drug_seq`` is kept;
    superseded versions are not removed here.  ``extra`` names further
    columns of the kept row.
    """
    w = Window.partitionBy("primaryid").orderBy(*drug_order(extra))
    return (named_drug_rows(drug)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("primaryid", "caseid", "drug_seq", "drugname", "prod_ai",
                    "dechal", "rechal", "quarter", *extra))


def clean_reac(reac: DataFrame) -> DataFrame:
    """Normalised preferred terms; unknown and empty terms removed, repeats kept."""
    return (reac.withColumn("pt", normalize_text("pt", "term"))
            .where(is_known("pt"))
            .select("primaryid", "caseid", "pt", "quarter"))


def clean_outc(outc: DataFrame) -> DataFrame:
    """One row per report: sorted distinct outcome codes and their labels."""
    return (outc.groupBy(*REPORT_KEY)
            .agg(F.array_sort(F.collect_set("outc_cod")).alias("outc_cod"),
                 F.max("quarter").alias("quarter"))
            .withColumn("outc_label", outcome_labels("outc_cod"))
            .select("primaryid", "caseid", "outc_cod", "outc_label", "quarter"))


def clean_ther(ther: DataFrame) -> DataFrame:
    """Therapy episodes with the drug key renamed for joining to drug rows."""
    return ther.select("primaryid", "caseid", F.col("dsg_drug_seq").alias("drug_seq"),
                       "start_dt", "end_dt", "dur", "dur_cod", "quarter")


def clean_indi(indi: DataFrame) -> DataFrame:
    """Indication rows with the drug key renamed; the text keeps its case."""
    return indi.select("primaryid", "caseid", F.col("indi_drug_seq").alias("drug_seq"),
                       "indi_pt", "quarter")


def clean_rpsr(rpsr: DataFrame) -> DataFrame:
    """Report-source rows with a readable label (null for other codes)."""
    return rpsr.select("primaryid", "caseid", "rpsr_cod",
                       source_label("rpsr_cod").alias("rpsr_label"), "quarter")


def collect_sorted(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Per report, the ascending array of distinct non-null values of ``column``."""
    return df.groupBy(*REPORT_KEY).agg(
        F.array_sort(F.collect_set(column)).alias(alias or column))


def collect_reactions(reac: DataFrame) -> DataFrame:
    """Per report, the sorted distinct cleaned reaction terms."""
    return collect_sorted(clean_reac(reac), "pt")


def collect_outcomes(outc: DataFrame) -> DataFrame:
    return collect_sorted(outc, "outc_cod")


def collect_sources(rpsr: DataFrame) -> DataFrame:
    return collect_sorted(rpsr, "rpsr_cod")


def collect_therapy(ther: DataFrame) -> DataFrame:
    """Per report, the distinct (start_dt, end_dt, dur, dur_cod) episodes."""
    episode = F.struct("start_dt", "end_dt", "dur", "dur_cod")
    return ther.groupBy(*REPORT_KEY).agg(F.collect_set(episode).alias("therapy"))


def outcomes_wide(outc: DataFrame, width: int = 7) -> DataFrame:
    """Sorted distinct outcome codes spread over ``outc_cod1..width`` columns."""
    codes = collect_outcomes(outc)
    return codes.select(*REPORT_KEY, *[
        F.try_element_at("outc_cod", F.lit(i)).alias(f"outc_cod{i}")
        for i in range(1, width + 1)])


def concat_distinct(children: dict[str, DataFrame]) -> DataFrame:
    """Flat per-report view: each child column's distinct values joined by '; '.

    ``children`` maps an output column to a table holding that column and
    the report key.  All children are stacked into one long table so that
    a single shuffle on the report key builds every column.
    """
    names = list(children)
    parts = []
    for name, df in children.items():
        cols = [F.col(c) if c == name else F.lit(None).cast("string").alias(c) for c in names]
        parts.append(df.select(*REPORT_KEY, *cols))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = []
    for name in names:
        values = F.array_sort(F.collect_set(name))
        aggs.append(F.when(F.size(values) > 0, F.array_join(values, "; ")).alias(name))
    return stacked.groupBy(*REPORT_KEY).agg(*aggs)


def flat_drug_rows(drug: DataFrame, demo: DataFrame, reac: DataFrame, outc: DataFrame,
                   rpsr: DataFrame, ther: DataFrame) -> DataFrame:
    """Every raw drug row with its report's demographics and child values, within its quarter.

    Child columns hold the report's distinct values joined by '; '.  Their
    tables are stacked, so one shuffle on the report collapses them all.
    Exact repeats of demographic rows count once; differing ones repeat the
    drug row.
    """
    key = ["quarter", *REPORT_KEY]
    columns = {"pt": reac, "outc_cod": outc, "rpsr_cod": rpsr}
    stacked = ther.select(*key, "start_dt", "end_dt", "dur", "dur_cod")
    for name, child in columns.items():
        stacked = stacked.unionByName(child.select(*key, name), allowMissingColumns=True)
    texts = [*columns, "start_dt", "end_dt", "dur", "dur_cod"]
    values = {name: F.array_sort(F.collect_set(name)) for name in texts}
    children = stacked.groupBy(*key).agg(*[F.when(F.size(v) > 0, F.array_join(v, "; ")).alias(name) for name, v in values.items()])
    people = demo.distinct()
    return (drug.join(people, key, "left").join(children, key, "left")
            .select(*key, *[c for c in drug.columns if c not in key], *[c for c in people.columns if c not in key], *texts))


def case_view(drug: DataFrame, demo: DataFrame, reac: DataFrame, outc: DataFrame,
              rpsr: DataFrame, ther: DataFrame) -> DataFrame:
    """Each cleaned primary-suspect drug row with demographics and per-report lists.

    Children are collapsed to one row per report before the left joins, so
    the row count equals the cleaned drug table's.
    """
    return case_view_of({"drug": clean_drug(drug), "demo": clean_demo(demo),
                         "reac": clean_reac(reac), "outc": clean_outc(outc), "rpsr": rpsr,
                         "ther": ther})


def case_view_of(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The case view from tables that are clean already."""
    base = cleaned["drug"].select(*REPORT_KEY, "drugname")
    dem = cleaned["demo"].select(*REPORT_KEY, "age_years", "sex")
    out_ = cleaned["outc"].select(*REPORT_KEY, "outc_cod", "outc_label")
    return (base.join(dem, REPORT_KEY, "left")
            .join(collect_sorted(cleaned["reac"], "pt"), REPORT_KEY, "left")
            .join(out_, REPORT_KEY, "left")
            .join(collect_sources(cleaned["rpsr"]), REPORT_KEY, "left")
            .join(collect_therapy(cleaned["ther"]), REPORT_KEY, "left")
            .select(*REPORT_KEY, "drugname", "age_years", "sex", "pt", "outc_cod",
                    "outc_label", "rpsr_cod", "therapy"))


CLEANERS = {
    "demo": clean_demo,
    "drug": clean_drug,
    "reac": clean_reac,
    "outc": clean_outc,
    "ther": clean_ther,
    "indi": clean_indi,
    "rpsr": clean_rpsr,
}
