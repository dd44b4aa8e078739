"""Encoding, decoding and counting of tokens, against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adrsignal.llm import bpe, token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "  x", "a\n\n b\t", "don't 's", "<|endoftext|> x  <|endoftext|>", "a" * 3000, "\x1c x \x85 z　q", "漢字 😀 é́ ½", "x\r\n\r\ny"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(spark, PATH)


def made_up(count, seed=3):
    choose = random.Random(seed)
    return ["".join(choose.choices("ab '\n\t sl1é漢<|>\xa0.", k=choose.randint(0, 60))) for _ in range(count)]


def test_ids_and_texts_match_the_library(spark, vocabulary):
    texts = ODD + made_up(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    library = Tokenizer.from_file(PATH)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_edits_keep_exact_counts(spark, vocabulary):
    texts, choose = ODD + made_up(60, 4), random.Random(5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edits = [(i, seq, choose.randint(0, 50), choose.choice([0, 2, 90]), choose.choice([None, "", "new words", " '"]))
             for i in [*range(len(texts)), 10 ** 6] for seq in range(3)]
    edited = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary),
                                      spark.createDataFrame(edits, "doc_id long, seq int, start long, length long, replacement string"), vocabulary)
    rows, library = {r.doc_id: r for r in edited.collect()}, Tokenizer.from_file(PATH)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        assert rows[i].n_tokens_before == count(text)
        for _, _, start, length, new in edits[3 * i:3 * i + 3]:
            start = min(start, len(text))
            text = text[:start] + (new or "") + text[start + length:]
        assert (rows[i].text, rows[i].n_tokens) == (text, count(text))


def test_growing_texts_encode_little_and_repeated_rows_agree(spark, vocabulary):
    docs = spark.createDataFrame([(1, ""), (1, ""), (2, "one"), (2, "other")], "doc_id long, text string")
    edits = spark.createDataFrame([(i, 1, 99, 0, " more") for i in (1, 2)], "doc_id long, seq int, start long, length long, replacement string")
    edited = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary), edits, vocabulary)
    assert sorted(r.text for r in edited.collect()) == [" more", " more", "one more", "other more"]

    counter, text, encoded = token_counts.EditCounter(vocabulary), "", 0
    tree, count = counter.trees([text])[0], Tokenizer.from_file(PATH).encode
    for i in range(400):  # pieces at the end, then in the middle, each one counted at once
        text = counter.edit(text, tree, len(text) if i < 300 else len(text) // 2, 0, f"piece number {i} ")
        encoded += counter.settle([(text, tree)])[0]
    assert tree.nodes[1, 1] == len(count(text, add_special_tokens=False).ids) and encoded < 12 * len(text)
    for i in range(50):  # many edits before one count
        text = counter.edit(text, tree, 37 * i, 20 * (i % 3), "x y " * (i % 5 * 40))
    counter.settle([(text, tree)])
    assert tree.nodes[1, 1] == len(count(text, add_special_tokens=False).ids) and tree.nodes[0, 1] == len(text)
