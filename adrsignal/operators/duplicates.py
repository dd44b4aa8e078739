"""Cases that were reported more than once under different case numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.functions.dates import age_to_years, parse_date
from adrsignal.functions.text import is_known, normalize_text
from adrsignal.operators.clean import REPORT_KEY
from adrsignal.operators.components import connected_components
from adrsignal.session import staged


def ingredients(drug: DataFrame) -> DataFrame:
    """(primaryid, caseid, ingredient): distinct known active ingredients of a report, in any role."""
    return (drug.select(*REPORT_KEY, normalize_text("prod_ai", "drug").alias("ingredient"))
            .where(is_known("ingredient")).distinct())


def link_duplicates(latest: DataFrame, clean_reac: DataFrame, drug: DataFrame) -> DataFrame:
    """Each current case with the case to keep for its group, and the group's size.

    Two cases match if event date, sex, country and whole years of age are
    equal and known, and they share a reaction term and an ingredient.  So they
    have a whole key of these six values in common, and linking every case with
    the smallest one of its key joins all of them without listing pairs.
    Chains of matches form one group, which keeps its smallest case id.
    """
    person = {"event": parse_date("event_dt"), "sex": F.col("sex"), "country": F.col("occr_country"),
              "years": F.floor(age_to_years("age", "age_cod"))}
    key = [*person, "pt", "ingredient"]
    keyed = (latest.select(*REPORT_KEY, *[value.alias(name) for name, value in person.items()]).dropna()
             .join(clean_reac.select(*REPORT_KEY, "pt").distinct(), REPORT_KEY)
             .join(ingredients(drug), REPORT_KEY).select("caseid", *key))
    keyed = staged(keyed, "case-keys")
    shared = keyed.groupBy(*key).agg(F.min("caseid").alias("first"), F.max("caseid").alias("last"))
    links = keyed.join(shared.where("first < last").drop("last"), key).select(F.col("caseid").alias("a"), F.col("first").alias("b"))
    groups = staged(connected_components(links), "case-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = groups.join(sizes, "component").select(F.col("id").alias("caseid"), "component", "size")
    return latest.select("caseid", "primaryid").join(grouped, "caseid", "left").select(
        "caseid", "primaryid", F.coalesce("component", "caseid").alias("kept_caseid"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"))
