"""The reaction-term hierarchy: flat dictionary, organ classes, hierarchy filters.

The hierarchy and term sets are fixed-size dictionaries (tens of thousands
of rows at most), so Spark's size-checked broadcast joins them to report
tables without a shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.functions.text import normalize_text, ustrip

PATH_COLUMNS = ["pt_code", "hlt_code", "hlgt_code", "soc_code", "pt_name", "hlt_name",
                "hlgt_name", "soc_name", "soc_abbrev"]
LEVELS = ("pt", "hlt", "hlgt", "soc")


def primary_paths(hierarchy: DataFrame) -> DataFrame:
    """Primary paths only, identical repeats counted once."""
    return hierarchy.where(F.col("primary_soc_fg") == "Y").select(*PATH_COLUMNS).distinct()


def one_path_per_term(hierarchy: DataFrame) -> DataFrame:
    """One primary path per preferred-term code: the smallest by codes, then names.

    A term should have one primary path; when the dictionary lists two,
    the choice is deterministic.
    """
    order = ["soc_code", "hlgt_code", "hlt_code", "soc_name", "hlgt_name", "hlt_name",
             "pt_name", "soc_abbrev"]
    best = F.min(F.struct(*order)).alias("p")
    return (primary_paths(hierarchy).groupBy("pt_code").agg(best)
            .select("pt_code", *[F.col(f"p.{c}").alias(c) for c in order]))


def flat_dictionary(llt: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each lowest-level term with its preferred term and primary path."""
    paths = one_path_per_term(hierarchy)
    return (llt.where(F.col("pt_code").isNotNull())
            .select("llt_code", "llt_name", "pt_code")
            .join(paths, "pt_code", "left")
            .select("llt_code", "llt_name", "pt_code", "pt_name", "hlt_code", "hlt_name",
                    "hlgt_code", "hlgt_name", "soc_code", "soc_name", "soc_abbrev"))


def llt_to_soc(llt: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Organ class code of every lowest-level term code; null when unknown."""
    paths = one_path_per_term(hierarchy).select("pt_code", "soc_code")
    return llt.select("llt_code", "pt_code").join(paths, "pt_code", "left") \
        .select("llt_code", "soc_code")


def term_classes(hierarchy: DataFrame) -> DataFrame:
    """Distinct (normalised term name, organ class name) pairs of primary paths."""
    return (primary_paths(hierarchy)
            .select(F.lower(ustrip("pt_name")).alias("pt"), "soc_name").distinct())


def annotate_soc(terms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Left-joins each term row to its organ class name(s) by normalised name."""
    return terms.join(term_classes(hierarchy), "pt", "left")


def terms_under(hierarchy: DataFrame, level: str, names) -> DataFrame:
    """Normalised preferred-term names whose primary path passes a chosen node."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    wanted = [n.strip().lower() for n in names if n is not None]
    col = F.lower(ustrip(f"{level}_name"))
    return (primary_paths(hierarchy).where(col.isin(*wanted))
            .select(F.lower(ustrip("pt_name")).alias("pt")).distinct())


def filter_hierarchy(clean_reac: DataFrame, hierarchy: DataFrame, level: str = "soc",
                     names=()) -> DataFrame:
    """Reports with a reaction under any chosen node; unmapped terms never match."""
    return (clean_reac.join(terms_under(hierarchy, level, names), "pt", "left_semi")
            .select("primaryid", "caseid").distinct())


def term_set_cohort(clean_reac: DataFrame, term_sets: DataFrame) -> DataFrame:
    """One row per (set, report) for reports with at least one term of the set."""
    sets = (term_sets.select("set_name", normalize_text("pt_name", "term").alias("pt"))
            .where(F.col("pt").isNotNull()).distinct())
    return (clean_reac.select("primaryid", "caseid", "pt").join(sets, "pt")
            .select("set_name", "primaryid", "caseid").distinct())


def changed_classes(old: DataFrame, new: DataFrame, latest: DataFrame,
                    clean_reac: DataFrame) -> DataFrame:
    """Organ classes that terms lose or gain between two hierarchies, with the cases affected.

    One row per (term, class) that only one side has; a moved term thus has
    two.  ``latest`` holds the current report of each case.
    """
    def pairs(hierarchy: DataFrame, change: str) -> DataFrame:
        return (hierarchy.where(F.col("primary_soc_fg") == "Y")
                .select(normalize_text("pt_name", "term").alias("pt"), "soc_name")
                .dropna().distinct().withColumn("change", F.lit(change)))

    both = pairs(old, "removed").unionByName(pairs(new, "added"))
    changed = both.groupBy("pt", "soc_name").agg(
        F.count(F.lit(1)).alias("sides"), F.min("change").alias("change")).where("sides = 1")
    # Cases are counted for changed terms alone, which the dictionary bounds.
    cases = (clean_reac.join(F.broadcast(changed.select("pt").distinct()), "pt", "left_semi")
             .select("primaryid", "caseid", "pt").distinct()
             .join(latest.select("primaryid", "caseid"), ["primaryid", "caseid"])
             .groupBy("pt").agg(F.count(F.lit(1)).alias("cases")))
    return changed.join(cases, "pt", "left").select(
        "pt", "soc_name", "change", F.coalesce("cases", F.lit(0)).alias("cases"))
