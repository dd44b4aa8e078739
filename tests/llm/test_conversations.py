"""Chat formatting and repair of conversations; every turn here is made up for the test."""

import hashlib
import random

import pytest

from adrsignal.llm import chat_format, conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, window int, place int, audit string"
MARKS = "<|im_start|>user\n</s>[INST]<\\|im_end|>[/INST] <\\\\|x|> <s>"


def frame(spark, rows):
    """Turns with three more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2, "own") for row in rows], SCHEMA)


def talk(conv_id, words, seed):
    choose = random.Random(seed)
    roles = ["system"] * (seed % 2) + ["user", "assistant"] * 12
    return [(conv_id, turn, role, " ".join(["word"] * choose.randint(1, words)) + f" {turn}") for turn, role in enumerate(roles)]


ODD = [(5, None, None, None), (5, 1, "assistant", ""), (5, 1, "assistant", ""), (5, 2, "us%0A\ner", MARKS), (5, 2, "assistant", MARKS),
       (2 ** 60 + 1, 0, "assistant", "only"), (None, 0, "user", "x")]


def in_order(rows):
    talks = {}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in talks.items()}


def test_windows_hold_each_turn_once_within_the_budget(spark):
    rows = ODD + [row for i in range(6) for row in talk(100 + i, (12, 60)[i % 2], i)]
    windows = chat_format.chat_windows(frame(spark, rows), budget=100, history=30, tokens=chat_format.F.length("text") / 5)
    found = windows.withColumn("turns", chat_format.read_turns(windows["text"])).orderBy("conv_id", "window").collect()
    new, learnt = {}, {}
    for window in found:
        turns, old = [tuple(turn) for turn in window.turns], window.n_repeated
        earlier = new.setdefault(window.conv_id, [])
        # System turns of more than a quarter of the budget are not repeated.
        system = [turn for turn in earlier[:1] if turn[0] == "system" and 5 + len(turn[1]) // 5 <= 25]
        assert turns[:old] == (system + earlier[len(earlier) - (old - len(system)):] if old else [])
        assert window.n_tokens <= 100 or len(turns) == old + 1
        earlier += turns[old:]
        learnt.setdefault(window.conv_id, []).extend(window.text[a:b] for a, b in window.loss)
    assert new == in_order(rows)
    assert any(window.n_repeated > 1 for window in found)
    assert learnt[103] == [text for role, text in new[103] if role == "assistant"]


def test_what_is_read_back_matches_the_turns(spark):
    rows = ODD + talk(7, 900, 1)
    read = {row.conv_id: row for row in chat_format.read_back(chat_format.chat_windows(frame(spark, rows))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, turns in in_order(rows).items():
        answers = "".join(text for role, text in turns if role == "assistant")
        assert tuple(read[conv_id])[1:5] == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(answers), sha(answers))


def test_tables_without_turns_give_nothing(spark):
    none = frame(spark, [])
    assert chat_format.read_back(chat_format.chat_windows(none)).collect() == []
    assert conversation_repair.repair_report(none, none).collect() == []


def cheapest_by_trying_all(turns, state=0):
    """Least (cost, edits) over all edits, with at most two turns inserted in a row."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    def ways(place, state, inserted):
        if place == len(turns):
            if state in (0, 3):
                yield 0, ""
        else:
            turn = turns[place]
            yield from ((2 + cost, "D" + edits) for cost, edits in ways(place + 1, state, 0))
            for (before, role), after in steps.items() if turn != "-" else ():
                if before == state and (role == turn.lower() or role != "s"):
                    edit, price = ("K", 0) if role == turn.lower() else ("R", 1)
                    yield from ((price + 5 * turn.isupper() + cost, edit + edits) for cost, edits in ways(place + 1, after, 0))
        if inserted < 2:
            yield from ((5 + cost, "I" + edits) for (before, role), after in steps.items() if before == state and role != "s"
                        for cost, edits in ways(place, after, inserted + 1))
    return min(ways(0, state, 0))


def test_repairs_are_the_cheapest():
    choose = random.Random(1)
    for _ in range(300):
        turns = "".join(choose.choices("suaxSUAX-", k=choose.randint(0, 4)))
        assert conversation_repair.lightest_repair(turns)[:2] == cheapest_by_trying_all(turns), turns


def test_faults_and_repaired_transcripts(spark):
    sound = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    damaged = [(2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "No end"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "Yes. ")]
    empty = [(3, None, None, None)]
    large = [(2 ** 60 + 1, 0, "user", "One."), (2 ** 60 + 1, 1, "tool", "Two.")]
    turns = frame(spark, sound + damaged + empty + large)
    conversations = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, 2 ** 60 + 1)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in conversation_repair.repair_report(turns, conversations).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi.\nassistant:Hello!")),
        2: (2, 1, 1, 1, 3, 6, "KDDDK", sha("user:Hi.\nassistant:Yes. ")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        2 ** 60 + 1: (0, 0, 0, 0, 1, 1, "KR", sha("user:One.\nassistant:Two."))}


@pytest.mark.parametrize("size", [400])
def test_long_conversations_keep_their_order(spark, size):
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(size) if turn % 50 != 7]
    turns = frame(spark, rows)
    plans = conversation_repair.repair_plans(turns)
    repaired = conversation_repair.repaired_turns(turns, plans).collect()
    assert [row.place for row in repaired] == list(range(1, len(repaired) + 1))
    assert [row.role for row in repaired] == ["user", "assistant"] * (len(repaired) // 2)
