"""Ranks and adjusted p-values over whole tables, against plain Python versions."""

import os
import random

import pytest
from pyspark.sql import functions as F

from adrsignal.operators import ranking
from adrsignal.plans import signals


def adjusted(values):
    """Benjamini-Hochberg by its definition: {name: q} for {name: p}."""
    known = sorted((p, name) for name, p in values.items() if p is not None)
    ratios = [len(known) * p / (i + 1) for i, (p, _) in enumerate(known)]
    return {name: None for name in values} | {name: min(1.0, *ratios[i:]) for i, (_, name) in enumerate(known)}


@pytest.mark.parametrize("count", [0, 1, 500])
def test_ranges_give_the_ranks_of_the_whole(spark, count):
    choose = random.Random(7)
    # A third of all rows share one value.
    rows = {f"r{i}": choose.choice([0.03, choose.random() ** 4, choose.choice([None, choose.random()])]) for i in range(count)}
    df = spark.createDataFrame(list(rows.items()), "name string, p double")
    got = ranking.bh_adjust_rows(df, "p", ["name"], ranges=7).collect()
    assert {r.name: r.p_adj_bh for r in got} == pytest.approx(adjusted(rows)) and len(got) == count
    ranked = ranking.rank_rows(df, [F.desc_nulls_last("p"), F.col("name")], ranges=7).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, count + 1))
    assert [r.name for r in ranked] == sorted(rows, key=lambda name: (rows[name] is None, -(rows[name] or 0), name))


def test_pairs_of_all_drugs_are_one_family(spark, data_root):
    rows = signals.rank_all_pairs(spark, os.path.join(data_root, "sf0.001"), min_a=1).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    assert [(r.drugname, r.pt) for r in rows] == [(r.drugname, r.pt) for r in sorted(rows, key=lambda r: (-r.ic_025, r.drugname, r.pt))]
    assert {(r.drugname, r.pt): r.p_adj_bh for r in rows} == pytest.approx(adjusted({(r.drugname, r.pt): r.p_val_fisher for r in rows}))
