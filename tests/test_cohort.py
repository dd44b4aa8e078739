"""Cohorts, comparators and two-by-two counting on small built stores."""

import pytest
from pyspark.sql import functions as F

from adrsignal.operators import clean, cohort, contingency
from builders import demo, drug


def test_latest_case_rules(spark):
    rows = [demo(11, 1, fda="20240101", q="2024Q1"), demo(12, 1, fda="20240301", q="2024Q2"),
            demo(21, 2, fda="20240101"), demo(22, 2, fda="20240101"),
            demo(31, 3, fda="20240101"), demo(32, 3, fda=None),
            demo(41, 4, fda="20240101.0"), demo(41, 4, fda="20240101.0")]
    from builders import DEMO
    df = spark.createDataFrame(rows, DEMO)
    got = {r.caseid: r.primaryid for r in clean.latest_case(df).collect()}
    assert got == {1: 12, 2: 22, 3: 31, 4: 41}
    per_q = clean.latest_case(df, scope="quarter").where(F.col("caseid") == 1).count()
    assert per_q == 2


def test_clean_demo_drops_case_whose_latest_lacks_age(spark):
    from builders import DEMO
    df = spark.createDataFrame([demo(1, 1, age="30", fda="20240101"),
                                demo(2, 1, age=None, fda="20240201")], DEMO)
    assert clean.clean_demo(df).count() == 0
    assert clean.clean_demo(df, require_age=False).count() == 1


def test_clean_drug_rules(spark):
    from builders import DRUG
    rows = [drug(1, 1, 2, "UNKNOWN"), drug(1, 1, 3, " Zorvelin."), drug(1, 1, 4, "Other"),
            drug(2, 2, 1, None), drug(2, 2, 2, "beta", role="SS"),
            drug(3, 3, 5, "Beta"), drug(3, 3, 1, "Alpha"), drug(3, 3, 1, "Alpha")]
    got = {r.primaryid: (r.drug_seq, r.drugname) for r in
           clean.clean_drug(spark.createDataFrame(rows, DRUG)).collect()}
    assert got == {1: (3, "zorvelin"), 3: (1, "alpha")}


def test_terms_any_all(spark):
    df = spark.createDataFrame([(1, 1, ["nausea", "rash"]), (2, 2, ["rash"]), (3, 3, None)],
                               "primaryid long, caseid long, pt array<string>")
    anyhit = {r.primaryid for r in cohort.filter_terms_any(df, ["Rash ", "NAUSEA."]).collect()}
    allhit = {r.primaryid for r in cohort.filter_terms_all(df, ["Rash ", "NAUSEA."]).collect()}
    assert anyhit == {1, 2} and allhit == {1}
    assert cohort.filter_terms_any(df, []).count() == 0
    assert cohort.filter_terms_all(df, []).count() == 3


def test_keyed_contingency_matches_single_runs(spark):
    exposed = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "drug string, primaryid long")
    comp = spark.createDataFrame([("x", 3), ("x", 4), ("y", 1), ("y", 2), ("y", 4)],
                                 "drug string, primaryid long")
    ev = spark.createDataFrame([(1, "p"), (2, "p"), (3, "p"), (4, "q"), (3, "q")],
                               "primaryid long, pt string")
    got = {(r.drug, r.pt): (r.a, r.b, r.c, r.d) for r in contingency.contingency(
        exposed, comp, ev, ["drug"], zero_cells="keep").collect()}
    assert got == {("x", "p"): (2, 0, 1, 1), ("y", "p"): (1, 0, 2, 1), ("y", "q"): (1, 0, 1, 2)}
