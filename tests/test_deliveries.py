"""Text files of a delivery, stored clean bundles, and dictionary changes; all rows are made up."""

import os

import pytest

from adrsignal.operators import clean, cohort, contingency, terms
from adrsignal.plans.study import Study
from adrsignal.sources import text_files
from adrsignal.tables import load_tables
from builders import HIER, demo, drug


def write(folder, name, *lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write("".join(line + end for line in lines).encode("latin-1"))


def test_quarter_files_are_read_by_their_own_headers(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "2025Q2")
    write(folder, "DEMO25Q2.txt", "caseid$primaryid$caseversion$wt$extra", "7$70$x$61.5$?", "8$80$2$heavy$", "9$90$1", "-1$5$1$1$")
    write(folder, "reac25q2.TXT", "primaryid$caseid$pt$", "70$7$ Fièvre \"$", "70$7$ Fièvre \"$", "80$8$$", "", end="\r\n")
    write(folder, "reac25q2_2.txt", "90$9$rash", "91$9$rash")
    write(folder, "notes.txt", "primaryid$caseid", "1$1")
    rows = text_files.scan_quarter(spark, tmp_dir, "2025Q2").collect()
    assert sorted((r.primaryid, r.caseid, r.caseversion, r.wt) for r in rows if r.table_name == "demo") == [
        (70, 7, None, 61.5), (80, 8, 2, None)]
    assert sorted((r.primaryid, r.pt or "") for r in rows if r.table_name == "reac") == [
        (70, ' Fièvre "'), (70, ' Fièvre "'), (80, "")]
    assert len(rows) == 5
    with pytest.raises(Exception):
        text_files.scan_quarter(spark, tmp_dir, "2025Q3")


def test_large_files_keep_their_header_over_many_splits(spark, tmp_dir):
    write(os.path.join(tmp_dir, "2025Q1"), "OUTC25Q1.txt", "primaryid$caseid$outc_cod", *[f"{i}${i}$DE" for i in range(1, 5001)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = text_files.scan_quarter(spark, tmp_dir, "2025Q1")
        assert rows.rdd.getNumPartitions() > 3 and rows.where("outc_cod = 'DE'").count() == 5000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_fields_of_a_line_are_looked_up_at_once(spark, tmp_dir):
    write(os.path.join(tmp_dir, "2025Q1"), "OUTC25Q1.txt", "primaryid$caseid$outc_cod", "1$1$DE")
    rows = text_files.scan_quarter(spark, tmp_dir, "2025Q1")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The two ids are looked up once more, to tell good lines.
    assert plan.count("array_position(") < len(rows.columns) / 2


def test_release_files_are_read_by_position(spark, tmp_dir):
    write(tmp_dir, "llt.asc", "1$ache$10$$$$$$$$Y$", "2$$10$$$$$$$$Y$", "3$pain$10")
    write(tmp_dir, "mdhier.asc", "10$20$30$40$Pain$h$g$Nerves$Nerv$$$N$", "")
    rows = {tuple(v for v in r if v is not None) for r in text_files.scan_release(spark, tmp_dir).collect()}
    assert rows == {("llt", "1", "ache", "10", "Y"), ("llt", "3", "pain", "10"),
                    ("mdhier", "10", "20", "30", "40", "Pain", "h", "g", "Nerves", "Nerv", "N")}


def test_moved_terms_are_listed_with_their_cases(spark, tmp_dir):
    path = lambda pt, soc, primary="Y": ("1", "2", "3", "4", pt, "h", "g", soc, "s", primary)
    old = spark.createDataFrame([path("Rash", "Skin"), path("Pain", "Nerves"), path("Pain", "Bones", "N")], HIER)
    new = spark.createDataFrame([path("Rash ", "Immune"), path("Pain", "Nerves")], HIER)
    latest = spark.createDataFrame([(1, 1), (2, 2)], "primaryid long, caseid long")
    reac = clean.clean_reac(spark.createDataFrame(
        [(1, 1, "rash", "q"), (1, 1, "Rash", "q"), (3, 3, "rash", "q")], "primaryid long, caseid long, pt string, quarter string"))
    assert sorted(map(tuple, terms.changed_classes(old, new, latest, reac).collect())) == [
        ("rash", "Immune", "added", 1), ("rash", "Skin", "removed", 1)]
    assert terms.changed_classes(old, old, latest, reac).count() == 0


def test_several_drugs_equal_single_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    s = Study(load_tables(spark, folder))
    drugs = ["zorvelin", "tambrexa", "absent"]
    exposed, comparator = cohort.arms_by_drug(s.clean_drug, s.clean_demo, s.clean_indi, drugs)
    cells = contingency.contingency(exposed, comparator, s.clean_reac, keys=["drug"])
    together = {tuple(r) for r in cells.collect()}
    alone = {(d, *r) for d in drugs for r in Study(s.t, drug=d).cells.collect()}
    assert together == alone and together
