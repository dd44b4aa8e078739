"""Vector search against brute force, archives against their pages, and the classifier's held-out accuracy."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrsignal.llm import quality_model, topk_search, warc


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(topk_search, "QUERIES_AT_ONCE", 10)
    make = np.random.default_rng(2)
    vectors = [make.normal(size=6).tolist() for _ in range(200)]
    vectors += [vectors[0]] * 30 + [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [], [1.0], [3e30] * 6]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in topk_search.top_k(rows, F.col("vec_id") % 7 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v in enumerate(vectors)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-max(min(sum(a * b for a, b in zip(whole[q], v)), 2 ** 63 - 1), -2 ** 63), i) for i, v in whole.items() if i != q)
        assert sorted(found.pop(q)) == [(rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert not found


def test_too_few_vectors_give_all(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk_search.top_k(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert topk_search.top_k(rows.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("runs", range(9))
def test_runs_merge_in_order(runs):
    make = random.Random(runs)
    items = [sorted((make.randint(0, 30),) for _ in range(make.randint(0, 12))) for _ in range(runs)]
    assert list(warc.merged([iter(run) for run in items])) == sorted(sum(items, []))


def test_archives_give_their_pages_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 40)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    same, short = "<p>é\r\n\r\n</p>" * 200, "short"
    pages = [(i, f"http://www.h{i % 5}.example/{i}?q=é", [same, short, None, f"page {i} " * 150][i % 4]) for i in range(200)]
    pages += [(200, None, same), (201, "http://[bad", ""), (202, "", "x")]
    index = warc.archive_index(spark, spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, n int"))
    rows = {r.page_id: r for r in index.collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        body, row = (html or "").encode(), rows[page_id]
        stored = max(i for i, _, h in pages if h == html) if len(body) >= 1000 else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if stored == page_id else ("revisit", stored))
    order = [(r.url_key, r.captured, r.page_id) for r in sorted(rows.values(), key=lambda r: (r.key_range, r.place))]
    assert order == sorted(order) and len({r.key_range for r in rows.values()}) > 1


def test_large_page_ids_stay_exact(spark):
    ids = [2 ** 60, 2 ** 60 + 1, 2 ** 60 + 3, 2 ** 63 - 1]
    pages = [(i, "http://a.example/", "x" * 2000) for i in ids[:3]] + [(ids[3], "http://a.example/", "short"), (None, "http://b.example/", "no id")]
    index = warc.archive_index(spark, spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.refers_to for r in index.collect()} == {ids[0]: ids[2], ids[1]: ids[2], ids[2]: None, ids[3]: None}


def test_no_pages_give_no_index(spark):
    assert warc.archive_index(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classifier_tells_held_out_texts_apart(spark):
    make = random.Random(1)
    word = lambda: "".join(make.choices("abcdefgh", k=make.randint(2, 8)))
    good = [" ".join(word() for _ in range(60)) for _ in range(150)]
    bad = [" ".join(word() + "!!" for _ in range(60)) if i % 2 else " ".join([word()] * 9 + [word()] * 9) for i in range(150)]
    docs = spark.createDataFrame([*enumerate(good + bad), (300, None), (301, ""), (302, "é")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 300, (F.col("doc_id") < 150).cast("int")).alias("label"))
    model = quality_model.fit(docs, labels.where("doc_id % 3 != 0"))
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model).collect()}
    held_out = range(0, 300, 3)
    assert sum((scores[i] >= 0.5) == (i < 150) for i in held_out) >= 0.95 * len(held_out)
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    nothing = quality_model.score(docs, quality_model.fit(docs, labels.limit(0)))
    assert {r.score for r in nothing.collect()} == {0.5}


def test_a_rare_class_is_learnt(spark):
    make = random.Random(4)
    word = lambda: "".join(make.choices("abcdefgh", k=make.randint(2, 8)))
    texts = ["buy now!! " * 20 if i % 1000 == 0 else " ".join(word() for _ in range(30)) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_model.fit(docs, docs.select("doc_id", (F.col("doc_id") % 1000 != 0).cast("int").alias("label")), sample=100)
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model).collect()}
    assert max(scores[i] for i in (0, 1000, 2000)) < min(score for i, score in scores.items() if i % 1000)
