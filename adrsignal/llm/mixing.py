"""Mixing the sources of a corpus to target shares of its words.

Entropy balancing finds, among all document rates that meet the targets, the
ones closest to one copy of everything, measured in words.  They are
exponential tilts: a document's rate is the exponential of the sum of its
groups' multipliers, which Newton steps on the convex dual find from word
totals alone.  Rates then become whole copies, with each source's words kept
near its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.llm.common import WORD
from adrsignal.session import staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
PRECISION = 1e-9
MOST_STEPS = 500


def same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words of each whole text; null has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def numbered(sources: DataFrame) -> DataFrame:
    """Add each source's place in code-point order from 0, null last, without sorting them all in one task."""
    order = F.col("source").asc_nulls_last()
    parts = staged(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    # One row per partition.
    before = parts.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return parts.withColumn("place", place).join(before, "part").withColumn("place", F.col("place") + F.col("before"))


def weighted_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared out by repeating weights, up to ``most`` times a source's size.

    What a full source can't take is shared among the others by weight, until none is above its bound.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = staged(sources.select("source", "source_size", weight.cast("double").alias("weight")), "source-weights")
    bound = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        # A source is full if the level, in words per weight, would lift it above its bound.
        is_full = F.col("weight") * level > bound
        row = sources.agg(F.sum("source_size"), F.sum(F.when(is_full, bound)), F.sum(F.when(~is_full, F.col("weight"))),
                          F.count(F.when(is_full, 1))).first()
        if row[3] == full or not row[2]:
            break
        full, level = row[3], ((row[0] or 0) - (row[1] or 0)) / row[2]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, bound.cast("double")).alias("target"))


def balanced_rates(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``rate`` to cells of documents so that each group's words times their rates meet its target.

    ``cells`` has the group columns and ``words``; all documents of a cell
    share a rate.  ``targets`` maps a group column to a table (that column,
    target).  Each Newton step of a column's multipliers takes its gradient
    and curvature from one aggregation.  Cells without words get rate 1.
    Raises if the targets can't be met together.
    """
    cells = staged(cells.withColumn("tilt", F.lit(0.0)), "cells")
    for _ in range(MOST_STEPS):
        worst = 0.0
        for column, wanted in targets.items():
            now = (cells.where("words > 0").groupBy(F.col(column).alias("group"))
                   .agg(F.sum(F.col("words") * F.exp("tilt")).alias("now")))
            goal = wanted.select(F.col(column).alias("goal_group"), "target")
            # The dual's gradient is now - target, its curvature is now.  Long steps upwards would overshoot.
            steps = staged(now.join(goal, same("group", "goal_group")).select(
                "group", F.least(F.col("target") / F.col("now") - 1, F.lit(1.0)).alias("step")), "newton-steps")
            worst = max(worst, steps.agg(F.max(F.abs("step"))).first()[0] or 0.0)
            if worst > PRECISION:
                cells = staged(cells.join(steps, same(column, "group"), "left")
                               .withColumn("tilt", F.col("tilt") + F.coalesce("step", F.lit(0.0)))
                               .drop("group", "step"), "cells")
        if worst <= PRECISION:
            return cells.withColumn("rate", F.exp("tilt")).drop("tilt")
    raise ValueError("the targets contradict each other: no document rates meet them all")


def nearest_overshoot(units: DataFrame, taken: DataFrame, gaps: DataFrame) -> DataFrame:
    """(source, doc_id) of the smallest document not taken, where it overshoots a gap by less than the gap."""
    left = units.where("words > 0").join(taken.toDF("of", "of_doc"), same("source", "of") & same("doc_id", "of_doc"), "left_anti")
    smallest = left.groupBy("source").agg(F.min(F.struct("words", "doc_id")).alias("smallest"))
    return (smallest.join(gaps, same("source", "of")).where(F.col("smallest.words") < 2 * F.col("gap"))
            .select("source", "smallest.doc_id"))


def rounded_up(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """(source, doc_id) of the documents that get one copy more, so many that no other one fits its source's gap.

    ``units`` has source, doc_id and words, ``gaps`` has ``of`` (a source) and
    ``gap``, its missing words.  Each pass leaves out documents larger than the
    gap and takes the others in the order of a hash of doc_id until it is full.
    Once the largest that fits fills more than half of what is left, that one
    is taken instead.  So every pass after the first at least halves the gap.
    At the end, the smallest document left out is taken too if that brings its
    source nearer to the target.  Running totals are taken in two levels, so a
    source's documents never meet in one task.
    """
    spot = F.xxhash64("doc_id", F.lit("mix"))
    left = units.where("words > 0").select("source", "doc_id", "words", spot.alias("spot"), F.shiftrightunsigned(spot, 52).alias("slot"))
    source, order = Window.partitionBy("source"), Window.partitionBy("source").orderBy("slot")
    within = Window.partitionBy("source", "slot").orderBy("spot", "doc_id")
    taken, by_hash = [], F.lit(True)
    while True:
        fitting = left.join(gaps, same("source", "of")).where("words <= gap + 0.5").drop("of")
        slots = fitting.groupBy("source", "slot").agg(F.sum("words").alias("slot_words"), F.max(F.struct("words", "doc_id")).alias("largest"))
        slots = slots.select(F.col("source").alias("of"), F.col("slot").alias("of_slot"), F.max("largest").over(source).alias("largest"),
                             (F.sum("slot_words").over(order) - F.col("slot_words")).alias("before"))
        in_order = F.col("before") + F.col("upto") <= F.col("gap") + 0.5
        more = F.when(by_hash | (2 * F.col("largest.words") <= F.col("gap")), in_order).otherwise(same("doc_id", "largest.doc_id"))
        tried = staged(fitting.withColumn("upto", F.sum("words").over(within))
                       .join(slots, same("source", "of") & (F.col("slot") == F.col("of_slot")))
                       .select("source", "doc_id", "words", "spot", "slot", more.alias("more")), "rounded-up")
        taken.append(tried.where("more").select("source", "doc_id"))
        if tried.isEmpty():
            chosen = reduce(DataFrame.union, taken)
            return chosen.union(nearest_overshoot(units, chosen, gaps))
        filled = tried.where("more").groupBy("source").agg(F.sum("words").alias("filled"))
        gaps = staged(gaps.join(filled, same("of", "source"), "left")
                      .select("of", (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap")), "source-gaps")
        left, by_hash = tried.where("not more").drop("more"), F.lit(False)


def whole_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """(doc_id, source, size, copies): each document's rate rounded down or up.

    ``rates`` has source, source_size, target and rate.  Rows that share a
    doc_id and a source are rounded alike.
    """
    floor = F.floor(F.col("rate") + PRECISION)
    plan = staged(rates.select(F.col("source").alias("of"), floor.alias("least"),
                               (F.col("target") - floor * F.col("source_size")).alias("gap")), "source-gaps")
    units = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("words"))
    extra = rounded_up(units, plan.select("of", "gap")).toDF("extra_source", "extra_doc").withColumn("extra", F.lit(1))
    return (sizes.join(plan, same("source", "of"))
            .join(extra, same("source", "extra_source") & same("doc_id", "extra_doc") & (F.col("size") > 0), "left")
            .select("doc_id", "source", "size", (F.col("least") + F.coalesce("extra", F.lit(0))).alias("copies")))


def mixed_sizes(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) of every document.

    ``taken`` is the words of all copies the mix takes of a document.  Texts
    without words take part with size 0.  Documents without a source form a
    source of their own, the last one.  Only doc_id, text and source are read.
    """
    sizes = staged(document_sizes(docs), "document-sizes")
    targets = staged(weighted_targets(sizes, weights, most), "source-targets")
    cells = targets.select("source", F.col("source_size").alias("words"))
    rates = balanced_rates(cells, {"source": targets}).select(F.col("source").alias("of"), "rate")
    rates = staged(targets.join(rates, same("source", "of")).drop("of"), "source-rates")
    return (whole_copies(sizes, rates).join(targets.withColumnRenamed("source", "of"), same("source", "of"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, columns unchanged.

    Rows that share a doc_id are taken alike; rows without one are left out.
    """
    copies = mixed_sizes(docs, weights, most).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(docs.columns)
