"""Distances between sources on small made-up documents, against a plain version."""

import random
import re
from collections import Counter, defaultdict

from adrsignal.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_version(rows, least_docs, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang, docs in holders.items():
        kept = [term for term, n in docs.items() if n >= least_docs]
        of_lang = {source: group for (its_lang, source), group in counts.items() if its_lang == lang}

        def rates(group):
            total = sum(group[term] for term in kept)
            return {term: 1 + 10 ** 9 * (group[term] + 5) // (total + 5 * len(kept)) for term in kept}
        own, whole = {source: rates(group) for source, group in of_lang.items()}, rates(sum(of_lang.values(), Counter()))
        for source, rate in own.items():
            pairs = sorted((-sum(abs(rate[t] - own[other][t]) for t in kept), other) for other in own if other != source)
            terms = sorted((whole[t] - rate[t], t) for t in kept if of_lang[source][t] and rate[t] > whole[t])
            yield from ((lang, source, "pair", item, -value, i) for i, (value, item) in enumerate(pairs, 1))
            yield from ((lang, source, "term", item, -value, i) for i, (value, item) in enumerate(terms[:top], 1))


def test_distances_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "RUN_POSTINGS", 40)
    choose = random.Random(2)
    vocabulary = ["the", "The", "a", "é", "É", "w1x", "漢字", "\x85", "no-go", *(f"{a}{b}" for a in "qrst" for b in "uvwxyz")]
    rows = [(" ".join(choose.choices(vocabulary, range(len(vocabulary), 0, -1), k=choose.randint(0, 30))), choose.choice(["en", "fr", None]),
             choose.choice(["a", "b", "é", "", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "de", "alone"), ("once", "de", "other"), ("word " * 50_000, "en", "a")] + [rows[0]] * 5
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], "text string, lang string, source string, rank int, term string")
    found = divergence.source_divergence(docs.repartition(5), least_docs=3, top=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_version(rows, 3, 4))


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
