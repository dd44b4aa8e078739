"""Scalar column functions on small built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from adrsignal.functions.codes import outcome_label, source_label
from adrsignal.functions.dates import age_to_years, parse_date
from adrsignal.functions.text import normalize_text, strip_dose_form


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_drug_and_term(spark):
    got = one_col(spark, ["\tAlpha\\Beta.", "x..", "  Zorvelin ", None, " Éclair ", "a b"],
                  lambda c: normalize_text(c, "drug"))
    assert got == ["alpha/beta", "x.", "zorvelin", None, "éclair", "a b"]
    terms = one_col(spark, ["Rash\\Itch.", " UNKNOWN "], lambda c: normalize_text(c, "term"))
    assert terms == ["rash\\itch", "unknown"]


def test_strip_dose_form(spark):
    got = one_col(spark, ["Zorvex 2.5 MG Oral Tablet (Acme)", "zorvex tablets", None,
                          "Brand 10mg injection.", "100 units cream", "x 5 mgs"],
                  strip_dose_form)
    assert got == ["zorvex", "zorvex tablets", "", "brand", "", "x 5 mgs"]


def test_parse_date(spark):
    got = one_col(spark, ["20240229", "20240229.0", "20240230", "202402", "10010101", None,
                          "2024", "x20230115y"], parse_date)
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), None, None, None, None, None,
                   dt.date(2023, 1, 15)]


def test_age_to_years(spark):
    rows = [("18", "MON"), ("26", "WK"), ("730", "DY"), ("8760", "HR"), ("6", "DEC"),
            ("40", None), ("abc", "YR"), ("18 MON", None), ("NaN", "YR"), ("5d", "YR"),
            (" 7 ", " yr "), ("-3", "YR"), ("", "YR"), (None, "YR"), ("12", "mon"), ("3", "XX")]
    df = spark.createDataFrame(rows, "age string, age_cod string")
    got = [r[0] for r in df.select(age_to_years("age", "age_cod")).collect()]
    assert got == [1.5, 0.5, 2.0, 1.0, 60.0, 40.0, None, None, None, None, 7.0, -3.0, None, None,
                   1.0, 3.0]
    drop = [r[0] for r in df.select(age_to_years("age", "age_cod", "drop")).collect()]
    assert drop[4] is None
    as_years = [r[0] for r in df.select(age_to_years("age", "age_cod", "as_years")).collect()]
    assert as_years[4] == 6.0


def test_labels(spark):
    assert one_col(spark, ["DE", "ho", "OT ", "XX", None, "CA"], outcome_label) == \
        ["Death", None, None, None, None, "Congenital Anomaly"]
    assert one_col(spark, ["CSM", "HP", "OT", "hp", "XX"], source_label) == \
        ["Consumer", "Health Professional", "Other", None, None]
