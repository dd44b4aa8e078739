"""Document operators on small made-up rows, against plain Python versions."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adrsignal.llm import licenses, line_dedup, mixing, near_dedup, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, copies int"


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "own", 7) for i, t in enumerate(texts)], SCHEMA)


PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
ODD = [None, "", " \n\t ", "word", "word", PROSE, PROSE, PROSE.upper(), PROSE + " seventeen", "é\xa0ü " * 30, "a b c d e " * 40,
       "x\n" * 12, "# * $ % | < > & one two three", "long " * 20000 + "end", "\x1c one\x1ftwo \x85"]


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + [PROSE.replace("nine", f"n{i}") + " " + " ".join(f"w{k}" for k in range(40)) for i in range(30)]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, texts), size=4).collect()}
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[k])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_blocks_of_a_large_group_still_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    choose, rows, expected = random.Random(7), [], []
    for group in range(40):
        # Equal sketches share all bands.  Only one member of the first component has the same set as the other component's only one.
        registers, (x, y) = near_dedup.sketch(near_dedup.shingles(f"group {group}", 1)), choose.sample(range(20), 2)
        own_set = lambda i: near_dedup.shingles(f"set {x if i == y else i}", 2).tobytes()
        rows += [(int(near_dedup.band_keys(registers)[0]), 20, group * 20 + i, group * 20 + (i == x), registers.tobytes(), own_set(i))
                 for i in range(20)]
        expected.append(tuple(sorted((group * 20 + x, group * 20 + y))))
    members = spark.createDataFrame(rows, "band long, n long, doc_id long, component long, registers binary, hashes binary")
    likely = near_dedup.in_blocks(members.drop("hashes"), near_dedup.members_with_partners, 80, "band long, doc_id long")
    assert likely.distinct().count() == len(rows)
    links = near_dedup.in_blocks(members, near_dedup.links_across_components, 80, "a long, b long").collect()
    assert sorted(tuple(sorted(link)) for link in links) == expected


def test_estimates_follow_the_true_similarity():
    words = [f"w{i}" for i in range(900)]
    a, b = (near_dedup.sketch(near_dedup.shingles(" ".join(w), 1)) for w in (words[:800], words[100:]))
    assert abs((a == b).mean() - 700 / 900) < 0.08


def test_estimates_lose_no_more_pairs_than_bands():
    limit, n = 0.8, near_dedup.BUCKETS
    equal = near_dedup.COLLISION + (1 - near_dedup.COLLISION) * limit
    least = math.ceil(near_dedup.similar_share(limit) * n)
    dropped = sum(math.comb(n, k) * equal ** k * (1 - equal) ** (n - k) for k in range(least))
    assert dropped <= (1 - limit ** near_dedup.BAND_ROWS) ** near_dedup.BANDS


def test_quality_measures_match_plain_counts(spark):
    for row in quality_rules.verdicts(frame(spark, ODD)).collect():
        text = ODD[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if often[w] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_hosts_that_mostly_fail_lose_their_good_documents(spark):
    good = [f"{PROSE} {i}" for i in range(40)]
    bad = ["too short"] * 39 + [f"{PROSE} last"]
    docs = frame(spark, good + bad + good, lambda i: "bad" if 40 <= i < 80 else ["a", None][i % 2])
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {*range(40), *range(80, 120)}
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_lines_of_many_sites_stay_once(spark):
    texts = [f"menu\nown {i}\n\nmenu" for i in range(12)] + ["menu", None, "", "rare\nrare"]
    rows = {r.doc_id: r for r in line_dedup.remove_shared_lines(frame(spark, texts, lambda i: f"s{i}")).collect()}
    assert rows[0].text == texts[0] and rows[3].text == "own 3\n" and rows[3].n_removed == 2
    assert rows[12].emptied and rows[13].text is None and rows[14].text == "" and rows[15].text == "rare\nrare"
    one_site = line_dedup.remove_shared_lines(frame(spark, texts, lambda i: "same"))
    assert one_site.where("n_removed > 0").count() == 0
    kept = line_dedup.clean_lines(frame(spark, texts, lambda i: f"s{i}"))
    assert 12 not in {r.doc_id for r in kept.collect()} and kept.where("n_chars != length(text)").count() == 0


def test_shared_lines_match_a_plain_version(spark):
    choose = random.Random(3)
    pool = ["}", "a", "ab", "Thanks!", "é é", "ok ok", "", "  ", *(f"line {i}" for i in range(20))]
    rows = [(i, "\n".join(choose.choices(pool, range(len(pool), 0, -1), k=choose.randint(0, 6))), choose.choice([None, *"abcdefgh"]), True, 5)
            for i in range(80)]
    sites, first = {}, {}
    for doc_id, text, source, *_ in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(source or "")
            first.setdefault(line, doc_id)
    shared = {line for line, found in sites.items() if len(found) >= 5 and re.search(r"[^\W_]{2}", line)}
    kept = {i: "\n".join(x for x in text.split("\n") if x not in shared or first[x] == i) for i, text, *_ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, emptied boolean, n_removed int")
    cleaned = line_dedup.remove_shared_lines(docs)
    assert {r.doc_id: r.text for r in cleaned.collect()} == kept and sorted(cleaned.columns) == sorted(docs.columns)
    had_words = {i for i, text, *_ in rows if text.strip()}
    left = line_dedup.clean_lines(docs)
    assert left.columns == docs.columns and all(r.emptied and r.n_removed == 5 for r in left.collect())
    assert {r.doc_id for r in left.collect()} == {i for i, text in kept.items() if text.strip() or i not in had_words}


def test_lines_shared_by_few_sites_go_if_there_are_few(spark):
    docs = frame(spark, [f"menu\nown {i}" for i in range(12)], lambda i: f"s{i % 4}")
    assert [r.text for r in line_dedup.remove_shared_lines(docs).orderBy("doc_id").collect()] == [
        "menu\nown 0"] + [f"own {i}" for i in range(1, 12)]


@pytest.mark.parametrize("sizes", [[[100]] * 6, [[100, 30], [7], [50, 50, 1], [5000], [40] * 3, [1]], [[20] * 40, [9000]]])
def test_sources_of_few_documents_come_as_near_as_they_can(spark, sizes):
    texts = [("w " * size, source) for source, group in enumerate(sizes) for size in group]
    taken, target, copies = Counter(), {}, {}
    for row in mixing.mixed_sizes(frame(spark, [text for text, _ in texts], lambda i: f"s{texts[i][1]}")).collect():
        source = texts[row.doc_id][1]
        taken[source] += row.taken
        target[source] = row.target
        copies.setdefault(source, []).append((row.copies, row.size))
    for source, group in copies.items():
        least = math.floor(target[source] / sum(sizes[source]) + 1e-9)
        assert {n for n, _ in group} <= {least, least + 1}
        missed = abs(taken[source] - target[source])
        # No document more brings the source nearer to its target, and none less.
        assert all(abs(taken[source] + (size if n == least else -size) - target[source]) >= missed - 1e-6
                   for n, size in group if (n, least) != (3, 3)), (source, group, target[source])


def test_rates_meet_targets_of_two_groupings(spark):
    cells = [("a", "en", 100), ("a", "fr", 50), ("b", "en", 10), ("b", "fr", 400), ("c", "en", 7)]
    wanted = {"source": {"a": 100.0, "b": 500.0, "c": 700.0}, "lang": {"en": 900.0, "fr": 400.0}}
    targets = {column: spark.createDataFrame(list(goals.items()), f"{column} string, target double") for column, goals in wanted.items()}
    rows = mixing.balanced_rates(spark.createDataFrame(cells, "source string, lang string, words long"), targets).collect()
    for column, goals in wanted.items():
        for name, goal in goals.items():
            assert math.isclose(sum(r.words * r.rate for r in rows if r[column] == name), goal, rel_tol=1e-6)
    # Exponential tilts: the odds between sources are the same in both languages.
    rate = {(r.source, r.lang): r.rate for r in rows}
    assert math.isclose(rate["a", "en"] / rate["b", "en"], rate["a", "fr"] / rate["b", "fr"], rel_tol=1e-6)


def test_sources_meet_their_targets(spark):
    texts = ["w " * (i % 17) for i in range(600)] + [None, ""]
    docs = frame(spark, texts, lambda i: [None, "a", "é", "b"][i % 4])
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        name = [None, "a", "é", "b"][r.doc_id % 4]
        sizes[name] += r.size
        taken[name] += r.taken
        target[name] = r.target
    total = sum(sizes.values())
    # a, b, é and null in this order weigh 5, 2, 1 and 5.
    assert {k: round(v / total, 6) for k, v in target.items()} == {
        "a": round(5 / 13, 6), "b": round(2 / 13, 6), "é": round(1 / 13, 6), None: round(5 / 13, 6)}
    assert all(abs(taken[k] - target[k]) <= 17 for k in target)
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)


def test_repeated_rows_are_taken_alike(spark):
    docs = frame(spark, ["w " * (i % 9 + 1) for i in range(60)])
    docs = docs.union(docs).union(docs.where("doc_id < 9").withColumn("source", F.lit("s1")))
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == docs.count()
    own = docs.groupBy("doc_id", "source").count().collect()
    mixed = Counter((r.doc_id, r.source) for r in mixing.mix(docs).collect())
    assert all(mixed[r.doc_id, r.source] % r["count"] == 0 and mixed[r.doc_id, r.source] <= 3 * r["count"] for r in own)


def test_full_sources_pass_their_excess_on(spark):
    docs = frame(spark, ["w"] * 10 + ["w " * 100], lambda i: "a" if i < 10 else "b")
    assert {r.source_size: r.target for r in mixing.mixed_sizes(docs).collect()} == {10: 30.0, 100: 80.0}


def test_contradicting_targets_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_STEPS", 3)
    cells = spark.createDataFrame([("a", "x", 10)], "source string, lang string, words long")
    targets = {"source": spark.createDataFrame([("a", 5.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 9.0)], "lang string, target double")}
    with pytest.raises(ValueError):
        mixing.balanced_rates(cells, targets)


def test_licences_come_from_headers_and_folders_above(spark):
    rows = [(1, "top/LICENSE", "Released under the MIT License."), (2, "top/a/b/x.py", "code"), (3, "top/a/COPYING", "Licensed under CC BY-NC 4.0."),
            (4, "top/y.py", "# Licensed under the Apache License, Version 2.0"), (5, "other/z", None), (6, None, "text"),
            (7, "topmost/z", "a license to dream of many other things than software")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.origin, r.folder) for r in licenses.file_licences(files).collect()}
    assert found == {1: ("MIT", "header", None), 2: ("CC-BY-NC-4.0", "folder", "top/a"), 3: ("CC-BY-NC-4.0", "header", None),
                     4: ("Apache-2.0", "header", None), 5: (None, None, None), 6: (None, None, None), 7: (None, None, None)}


def test_licence_texts_and_wrapped_headers_are_found(spark):
    full = dict(licenses.TEXTS)
    wrapped = lambda text, mark: "".join(f"{mark} {line}\n" for line in textwrap.wrap(text, 70)) + "\ncode = 1\n" * 50
    headers = [(f"h{i}/x", wrapped(text, "#*;"[i % 3] if i % 3 != 1 else "//"), name) for i, (name, text) in enumerate(licenses.HEADERS)]
    files = [(f"{name}/LICENSE", "Copyright 2020 Some Body\n\n" + text, name) for name, text in full.items()]
    below = [(f"{name}/src/x", "code", name) for name in full]
    other = [("d/x", "// SPDX-License-Identifier: MIT\ncode", "MIT"), ("d/y", "/* SPDX-License-Identifier: GPL-2.0-or-later OR ISC */", "GPL-2.0 OR ISC"),
             ("d/z", "# a comment\n" * 100000, None), ("d/LICENSE-notes", "the a of to and in it is or that this for as be by " * 200 + "license", None)]
    rows = headers + files + below + other
    frame = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(rows)], "doc_id long, path string, text string")
    found = {r.path: r.license for r in licenses.file_licences(frame).collect()}
    assert found == {path: name for path, _, name in rows}


def test_common_words_weigh_little_in_large_corpora(spark):
    notice = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    prose = F.when(F.col("id") % 100 == 0, notice).when(F.col("id") % 5 < 2, "you may not use the file this way").otherwise("other words")
    files = spark.range(50000).select(F.col("id").alias("doc_id"), F.lit("src/x").alias("path"), prose.alias("text"))
    found = licenses.own_licences(files)
    assert found.groupBy("license").count().collect() == [("Apache-2.0", 500)]


@pytest.mark.parametrize("operator", [near_dedup.near_duplicates, quality_rules.verdicts, line_dedup.remove_shared_lines, mixing.mixed_sizes,
                                      near_dedup.keep_one_of_each, quality_rules.keep_good, line_dedup.clean_lines, mixing.mix])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
