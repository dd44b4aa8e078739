"""Formats conversations for fine-tuning, in windows that fit a token budget.

Prefix sums of the turns' tokens decide where a window opens, so turns are never
cut.  Each window starts with the system turn and the last turns before it, as
far as they fit; the loss mask leaves these repeated turns out.  A conversation
is never gathered as a whole, only the turns of one window are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates and tokenizers take for control signs: <|name|>, <s>, </s>, [INST], [/INST].
# They are told apart from template marks by a backslash after the bracket; one more is added where there are some.
BRACKET = r"([<\[])"
CONTROL = r"(\\*)(?=\||/?s>|/?INST\])"
# More turns than any window has.
ALL = 2 ** 30
# Tokens that the marks and the role take.
MARK_TOKENS = 5


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, BRACKET + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, BRACKET + r"\\" + CONTROL, "$1$2")


def role_line(role: Column) -> Column:
    """The role without line breaks."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def role_of(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def estimated_tokens(text: Column) -> Column:
    """About the tokens of a byte-pair vocabulary: pieces of words and numbers, and single signs."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Format (conv_id, turn, role, text) rows; returns (conv_id, window, text, n_tokens, n_repeated, loss).

    ``tokens`` gives the tokens of a turn's text, by default an estimate.  A
    window holds new turns, which lie together and fill about half of the room
    at least, after ``n_repeated`` earlier ones: the system turn that opens the
    conversation and at most ``history`` tokens of the turns right before.
    ``loss`` lists the (start, end) characters of the assistant texts to learn;
    each text is in one window's list.  Only a turn that is longer than the room
    exceeds the budget, alone in its window.  A system turn longer than a
    quarter of the budget is not repeated.

    Turns are taken in the order of ``turn``, nulls first, then of role and
    text; repeated rows are turns of their own.  Null role and text are empty.
    Other columns are ignored, and an empty table gives no windows.
    """
    if not 0 <= 2 * history <= budget:
        raise ValueError("history may take half of the budget at most")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, size = F.col("place"), F.col("size")
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = conversations.select("conv_id", "turn", empty("role"), empty("text"), (
        MARK_TOKENS + F.coalesce(estimated_tokens(F.col("text")) if tokens is None else tokens, F.lit(0))).cast("long").alias("size"))
    turns = (turns.withColumn("place", F.row_number().over(in_order))
             .withColumn("leads", (place == 1) & (F.col("role") == "system") & (4 * size <= budget))
             .withColumn("system", F.coalesce(F.first(F.when(F.col("leads"), size)).over(so_far), F.lit(0)))
             .withColumn("start", F.sum(F.when(~F.col("leads"), size)).over(so_far) - size)
             .withColumn("start", F.coalesce("start", F.lit(0))))
    # Turns that start in the same half of the room lie together, and turns longer than that lie alone.
    half = F.floor((budget - history - F.col("system") + 1) / 2)
    before = lambda value: F.lag(value).over(in_order)
    long, half_room = size > half, F.floor(F.col("start") / half)
    first = (place == 1) | ((place == 2) & (F.col("system") > 0))
    turns = (turns.withColumn("opens", F.when(first, place == 1).otherwise(long | before(long) | (half_room != before(half_room))))
             .withColumn("own", F.count_if("opens").over(so_far)))
    soon = Window.partitionBy("conv_id").orderBy("start").rangeBetween(1, history)
    turns = (turns.withColumn("next", F.collect_list(F.when(F.col("opens"), F.col("own"))).over(soon))
             .withColumn("last", F.max("own").over(Window.partitionBy("conv_id"))))
    shown = F.when(F.col("leads"), F.sequence(F.lit(1).cast("long"), F.col("last"))).otherwise(F.concat(F.array("own"), F.col("next")))
    copies = turns.select("conv_id", "place", "role", "text", "size", "own", F.explode(shown).alias("window"))

    turn = F.struct("place", (F.col("own") != F.col("window")).alias("repeated"), (F.col("role") == "assistant").alias("answers"),
                    F.concat(F.lit(OPEN), role_line(F.col("role")), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("text"))
    windows = copies.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("size").alias("n_tokens"))
    state = lambda at, loss: F.struct(at.alias("at"), loss.alias("loss"))

    def add_turn(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return state(end + len(CLOSE), F.when(turn["answers"] & ~turn["repeated"], F.concat(done["loss"], span)).otherwise(done["loss"]))
    nothing = state(F.lit(0), F.array().cast("array<struct<start:int,end:int>>"))
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), "").alias("text"),
        "n_tokens", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", nothing, add_turn)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted window."""
    def read(turn: Column) -> Column:
        line = F.substring_index(turn, "\n", 1)
        body = F.substring(turn, F.length(line) + 2, F.length(turn) - F.length(line) - 1 - len(CLOSE))
        return F.struct(role_of(line).alias("role"), unescaped(body).alias("text"))
    return F.transform(F.slice(F.split(text, r"<\|im_start\|>"), 2, ALL), read)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: new turns, text under the loss mask, and digests of both.

    A digest covers the whole text of a conversation, which is put together for it.
    """
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, ALL)
    learnt = F.transform("loss", lambda span: unescaped(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])))
    parts = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), new.alias("new"), F.array_join(learnt, "").alias("learnt"))
    parts = parts.select("conv_id", "chars", F.size("new").alias("turns"), F.struct(
        "window", F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("new"), "learnt").alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    joined = lambda name: F.array_join(F.col("parts")[name], "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("new"), 256).alias("turns_sha256"),
                        F.length(joined("learnt")).cast("long").alias("loss_chars"),
                        F.sha2(joined("learnt"), 256).alias("loss_sha256"), "formatted_chars")
