"""Drug-name candidate search against a brute-force scan with the standard library."""

import random
import tracemalloc
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adrsignal.functions.similarity import EncodedNames, matched_chars, ratio
from adrsignal.operators import name_blocks, names

VOCAB = "rxcui string, name string, source string, suppress string"


def _brute_force(queries, vocab_rows, k):
    out = {}
    for q in queries:
        scored = [(SequenceMatcher(None, q, (n or "").lower(), autojunk=False).ratio(),
                   (n or "").lower(), rx) for rx, n, _, _ in vocab_rows]
        scored.sort(key=lambda t: (-t[0], t[1], t[2]))
        out[q] = [(name, rx, r) for r, name, rx in scored[:k]]
    return out


def _vocab_rows():
    # Made-up vocabulary: repeated names under several codes, equal names
    # in different case, an empty name, names longer than 64 characters
    # and accented letters, so that ties and fallbacks are exercised.
    rng = random.Random(7)
    rows = [("1", "ZORVELINIB", "RXNORM", "N"), ("2", "zorvelinib", "MTHSPL", "N"),
            ("3", "Zorvelinib Hydrochloride", "RXNORM", "O"), ("4", "", "RXNORM", "N"),
            ("5", "nikoran", "RXNORM", "N"), ("6", "NIKORAN", "RXNORM", "N"),
            ("7", "Éfavirenz", "RXNORM", "N"),
            ("8", "a very long product description of an extended release oral product form",
             "MTHSPL", "N")]
    letters = "abcdeilnorstuvz "
    for i in range(9, 300):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(3, 30)))
        rows.append((str(i), word, rng.choice(["RXNORM", "MTHSPL", "VANDF"]),
                     rng.choice(["N", "N", "O"])))
    return rows


QUERIES = ["zorvelinib", "zorvelinb", "nikoran", ". nikoran", "efavirenz", "x", "aaaa",
           "zorvelinib and a long narrative about the patient who took the product for "
           "several weeks before the event occurred and then stopped it"]


@pytest.mark.parametrize("block_rows", [50_000, 40, 7])
def test_candidates_equal_brute_force(spark, block_rows):
    rows = _vocab_rows()
    vocab = spark.createDataFrame(rows, VOCAB)
    queries = spark.createDataFrame([(q,) for q in QUERIES], "query_name string")
    got = names.name_candidates(queries, vocab, k=15, query_bucket_rows=3,
                                vocab_block_rows=block_rows).collect()
    expected = _brute_force(QUERIES, rows, 15)
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_name, r.rank)):
        by_query.setdefault(r.query_name, []).append((r.candidate_name, r.rxcui, r.ratio))
    assert by_query.keys() == expected.keys()
    for q in QUERIES:
        assert [(n, rx) for n, rx, _ in by_query[q]] == [(n, rx) for n, rx, _ in expected[q]], q
        assert np.allclose([r for *_, r in by_query[q]], [r for *_, r in expected[q]], atol=0)
    ranks = {(r.query_name, r.rank) for r in got}
    assert len(ranks) == len(got)


def test_blocks_that_cannot_win_are_skipped(spark):
    # Made-up names of two kinds that share few letters.
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(6, 12)))
    rows = [(str(i), word("abcdefg" if i % 2 else "rstuvwxyz"), "RXNORM", "N") for i in range(600)]
    queries = [row[1] for row in rows[::20]]
    vocab = name_blocks.in_blocks(spark.createDataFrame(rows, VOCAB).withColumnRenamed("name", "candidate_name"), 30)
    bounds = name_blocks.BlockBounds(vocab)
    best = _brute_force(queries, rows, 5)
    visits = spark.createDataFrame([(q, 0, best[q][-1][2]) for q in queries], "query_name string, block long, floor double")
    seen = {(r.query_name, r.block) for r in name_blocks.other_blocks(visits, bounds).collect()}
    assert len(bounds.block) >= 15 and len(seen) < 0.6 * len(queries) * len(bounds.block)
    block = {r.rxcui: r.block for r in vocab.collect()}
    assert {(q, block[rxcui]) for q in queries for _, rxcui, _ in best[q]} <= seen


def test_ratio_examples():
    assert ratio(". nikoran", "nikoran") == pytest.approx(0.875)
    assert ratio("abc", "abc") == 1.0
    assert ratio("abc", "xyz") == 0.0
    assert ratio("", "") == 1.0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc. ", max_size=30),
       st.lists(st.text(alphabet="abcd ", max_size=25), min_size=1, max_size=12))
def test_matched_chars_equals_matching_blocks(query, candidates):
    encoded = EncodedNames(candidates)
    got = matched_chars(encoded.encode(query), encoded, np.arange(len(candidates)))
    expected = [sum(b.size for b in SequenceMatcher(None, query, c,
                                                    autojunk=False).get_matching_blocks())
                for c in candidates]
    assert list(got) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abc. ", max_size=20), min_size=1, max_size=6),
       st.lists(st.text(alphabet="abcd ", max_size=25), min_size=1, max_size=8))
def test_queries_matched_side_by_side_stay_apart(queries, candidates):
    encoded = EncodedNames(candidates)
    ends = np.cumsum([len(q) for q in queries])
    begins = ends - [len(q) for q in queries]
    pairs = [(q, c) for q in range(len(queries)) for c in range(len(candidates))]
    query, row = np.array(pairs).T
    got = matched_chars(encoded.encode("".join(queries)), encoded, row, begins[query], ends[query])
    assert list(got) == [sum(b.size for b in SequenceMatcher(None, queries[q], candidates[c], autojunk=False).get_matching_blocks())
                         for q, c in pairs]


def test_many_short_names_are_matched_in_few_calls(monkeypatch):
    # Made-up names of syllables; a call for each of them would cost more than its comparisons.
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["vo", "gal", "ri", "tex", "mo", "lin", "sta"], k=4))
    vocab = pd.DataFrame({"candidate_name": [word() for _ in range(400)], "rxcui": "1", "source": "RXNORM", "suppress": "N"})
    calls = []
    monkeypatch.setattr(names, "matched_chars", lambda *a: calls.append(1) or matched_chars(*a))
    queries = sorted({word() for _ in range(300)})
    found = names._VocabularyIndex(vocab).top_k(pd.DataFrame({"query_name": queries, "floor": -1.0}), 5)
    assert len(found) == 5 * len(queries) and len(calls) < len(queries) / 4
    for q in queries[::60]:
        best = sorted((SequenceMatcher(None, q, c, autojunk=False).ratio() for c in vocab["candidate_name"]), reverse=True)
        assert list(found.loc[found["query_name"] == q, "ratio"]) == best[:5]


def test_long_text_needs_little_memory_per_name():
    # Made-up narrative and names; most names share letters with it, few share words.
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("aeilnorst", k=7)) for _ in range(120))
    encoded = EncodedNames(["".join(rng.choices("aeilnorstbcdfgh ", k=25)) for _ in range(1000)])
    tracemalloc.start()
    got = matched_chars(encoded.encode(text), encoded, np.arange(1000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.min() > 0 and peak < 60_000 * 1000


def test_stored_map_grows_without_changing_answers(spark, tmp_dir):
    from builders import DRUG, drug
    vocab = spark.createDataFrame(_vocab_rows(), VOCAB)
    # Made-up drug rows: spellings that strip to one name, a null and a long narrative.
    spellings = ["Zorvelinib 50 MG Tablet", "zorvelinib", "ZORVELINIB (ACME)", "Nikoran.",
                 None, "efavirenz 600 mg", "unknown", QUERIES[-1], "tambrexa", "  nikoran  "]
    rows = [drug(i, i, 1, name, q="2024Q1" if i < 5 else "2024Q2")
            for i, name in enumerate(spellings)]
    drugs = spark.createDataFrame(rows, DRUG)
    direct_names = names.distinct_names(drugs)
    direct = names.name_mapping(direct_names, names.best_name_match(
        names.name_candidates(names.query_names(direct_names), vocab)))
    names.stored_name_map(drugs.where("quarter = '2024Q1'"), vocab, tmp_dir).count()
    grown = names.stored_name_map(drugs, vocab, tmp_dir)
    key = lambda r: repr(tuple(r))
    assert sorted(grown.collect(), key=key) == sorted(direct.collect(), key=key)
    again = names.stored_name_map(drugs, vocab, tmp_dir)
    assert again.count() == direct.count()
    assert {r.drugname: r.rxnorm_name for r in grown.collect()}["zorvelinib"] == "zorvelinib"


def test_stored_map_collapses_batches_added_twice(spark, tmp_dir):
    from builders import DRUG, drug
    vocab = spark.createDataFrame(_vocab_rows(), VOCAB)
    drugs = spark.createDataFrame([drug(1, 1, 1, "zorvelinib"), drug(2, 2, 1, "nikoran")], DRUG)
    first = names.stored_name_map(drugs, vocab, tmp_dir).collect()
    # Simulate a second job that resolved the same names at the same time.
    import glob
    import os
    import shutil
    batch = glob.glob(os.path.join(tmp_dir, "vocabulary-*", "batch-*"))[0]
    shutil.copytree(batch, batch + "-again")
    again = names.stored_name_map(drugs, vocab, tmp_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
