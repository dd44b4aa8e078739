"""Repairs the turn structure of conversations at the least cost.

A sound conversation may open with a system turn; after that, user and
assistant turns alternate, from a user turn to an assistant turn.  Damaged ones
have turns dropped, emptied, repeated, cut short or given to the wrong role.

The cheapest repair is a lightest derivation.  An item says that the turns from
some place on have been made into the rest of a sound conversation; each edit
deduces an item from another one.  The agenda hands items out in the order of
cost, then of turns used, so an item is final once it comes out, and the search
ends with the item for the whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.session import staged

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# Where a conversation stands: at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# For each state, the states before it and the turn that leads from there.
BEFORE = {START: [], SYSTEM: [(START, "s")], ASSISTANT: [(USER, "a")],
          USER: [(START, "u"), (SYSTEM, "u"), (ASSISTANT, "u")]}
SOUND_ENDS = (START, ASSISTANT)


@lru_cache(100_000)
def lightest_repair(turns: str) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair; of equally cheap ones, that with the least edits as text.

    ``turns`` has a letter per turn: s, u, a or x for another role, in upper
    case if the turn is cut short, or - if it has to go.  Edits are K (keep), R
    (change the role), D (delete) and I (insert); a deleted turn's role is -.
    """
    size = len(turns)
    derived = {(size, state): (0, "", "", None) for state in SOUND_ENDS}
    agenda = [(0, 0, state) for state in SOUND_ENDS]
    final: dict[int, list[int]] = {}
    ahead = set()  # pairs of final items of one place and cost; the first one's edits come first

    def comes_first(one, other) -> bool:
        return one[1] < other[1] if one[1] != other[1] else (one[3], other[3]) in ahead

    while agenda:
        cost, used, state = heapq.heappop(agenda)
        place = size - used
        if state in final.setdefault(place, []):
            continue
        item = place, state
        for peer in final[place]:
            peer = place, peer
            if derived[peer][0] == cost:
                if comes_first(derived[item], derived[peer]):
                    ahead.add((item, peer))
                elif comes_first(derived[peer], derived[item]):
                    ahead.add((peer, item))
        final[place].append(state)
        if item == (0, START):
            break
        deduced = [((place, before), INSERT, "I", role) for before, role in BEFORE[state] if role != "s"]
        if place:
            turn = turns[place - 1]
            deduced.append(((place - 1, state), DELETE, "D", "-"))
            if turn != "-":
                extra = CUT_SHORT if turn.isupper() else 0
                deduced += [((place - 1, before), extra + (KEEP if kept else REROLE), "K" if kept else "R", role)
                            for before, role in BEFORE[state] for kept in [role == turn.lower()] if kept or role != "s"]
        for new, price, edit, role in deduced:
            found, known = (cost + price, edit, role, item), derived.get(new)
            if known is None or found[0] < known[0] or (found[0] == known[0] and comes_first(found, known)):
                derived[new] = found
                heapq.heappush(agenda, (found[0], size - new[0], new[1]))
    edits, roles, item = [], [], (0, START)
    while item:
        _, edit, role, item = derived[item]
        edits.append(edit)
        roles.append(role)
    return derived[0, START][0], "".join(edits), "".join(roles)


def filled(turns: DataFrame) -> DataFrame:
    """The columns that count, with a space for null roles and texts."""
    return turns.select("conv_id", "turn", *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that make it sound.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    roles).  Turns are taken in the order of ``turn``, nulls first, then of role
    and text.  Each turn's first fault counts: no visible character, role and
    text of an earlier turn, or no sentence end.  ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles can't follow each other.
    Blank turns and duplicates are always deleted.  Only a letter per turn is
    gathered of each conversation.  Other columns are ignored.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin(*ROLES), initial).otherwise("x")
    turns = (filled(turns).withColumn("place", F.row_number().over(in_order))
             .withColumn("follows", F.concat(F.lag(initial).over(in_order), initial))
             .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
             .withColumn("fault", fault)
             .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                         .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    whole = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.count_if(~F.col("follows").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("turns"))

    @F.pandas_udf("cost bigint, audit string, roles string")
    def repair(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lightest_repair(t) for t in turns], columns=["cost", "audit", "roles"])
    return whole.withColumn("repair", repair("turns")).select("*", "repair.*").drop("turns", "repair")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) after the edits of ``repair_plans``; inserted ones have no text.

    The turns of a conversation lie together and in order.  They pass through
    one task as a stream behind their plan, so long conversations need no more
    memory than their plan takes.
    """
    turns = filled(turns)
    plans = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.col("roles").alias("role"), F.col("audit").alias("text"))
    stream = (plans.withColumn("is_turn", F.lit(False)).union(turns.withColumn("is_turn", F.lit(True)))
              .repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, roles, step, place = "", "", 0, 0
        for batch in batches:
            out = []
            for conv_id, role, text, is_turn in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "is_turn"))):
                if is_turn:
                    if edits[step] != "D":
                        place += 1
                        out.append((conv_id, place, role if edits[step] == "K" else ROLES[roles[step]], text))
                    step += 1
                else:
                    edits, roles, step, place = text, role, 0, 0
                while step < len(edits) and edits[step] == "I":
                    place += 1
                    out.append((conv_id, place, ROLES[roles[step]], ""))
                    step += 1
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)],
                                             ["conv_id", "place", "role", "text"])
    return stream.mapInArrow(edit, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; its turns must lie together and in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([seen.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if seen:
                        yield row()
                    last, seen = conv_id, hashlib.sha256()
                else:
                    seen.update(b"\n")
                seen.update(f"{role}:{text}".encode())
        if seen:
            yield row()
    return turns.select("conv_id", "place", "role", "text").mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired transcript for every conversation in ``conversations`` (conv_id).

    Conversations without turns have no faults, no edits and an empty transcript.
    """
    plans = staged(repair_plans(turns), "repair-plans")
    digests = transcript_digests(repaired_turns(turns, plans))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = (conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
              .na.fill(0, numbers).na.fill("", ["audit"]).na.fill(hashlib.sha256().hexdigest(), ["repaired_sha256"]))
    return report.select("conv_id", *numbers, "audit", "repaired_sha256")
