"""Report jobs on a small made-up store, with answers worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F
from adrsignal.plans import  signals
from adrsignal.plans.study import Study
from adrsignal.streaming.latest_case import current_table, run_latest_case_stream
from adrsignal.tables import load_tables
from builders import DEMO, demo, drug

HEADINGS = ("1", "2", "3", "4")


def test_stream_goes_on_where_it_stopped(spark, tmp_dir):
    source, state = os.path.join(tmp_dir, "arriving"), os.path.join(tmp_dir, "state")

    def after(*rows):
        spark.createDataFrame(rows, DEMO).coalesce(1).write.mode("append").parquet(source)
        log = run_latest_case_stream(spark, source, state)
        return {r.caseid: r.primaryid for r in current_table(spark, log).collect()}, len(os.listdir(log))
    assert after(demo(11, 1), demo(21, 2, fda="20240301")) == ({1: 11, 2: 21}, 1)
    # A newer version of case 1, an older one of case 2 that arrives late, and a new case: only they are read.
    assert after(demo(12, 1, fda="20240401"), demo(22, 2, fda="20240201"), demo(31, 3, fda=None)) == ({1: 12, 2: 21, 3: 31}, 2)


def cells(rows):
    return {(r.quarter, r.pt): (r.a, r.b, r.c, r.d) for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_timeline_equals_the_store_cut_at_a_quarter(spark, data_root, name):
    folder = os.path.join(data_root, name)
    tables = load_tables(spark, folder)
    timeline = cells(signals.signal_timeline(spark, folder, min_a=1).collect())
    quarters = sorted(r.quarter for r in tables.demo.select("quarter").distinct().collect())
    for quarter in (quarters[0], quarters[len(quarters) // 2], quarters[-1]):
        until = {t: tables.table(t).where(F.col("quarter") <= quarter) for t in ("demo", "drug", "reac", "indi")}
        alone = Study(tables.with_tables(**until), min_a=1).frequent.withColumn("quarter", F.lit(quarter))
        assert {k: v for k, v in timeline.items() if k[0] == quarter} == cells(alone.collect())
    assert timeline
