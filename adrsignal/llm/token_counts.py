"""Token counts of texts that are edited, without encoding them anew.

A text is cut at word ends into leaves of about LEAF_CHARS characters.  A
segment tree over the leaves keeps characters and tokens of every subtree.  An
edit finds its leaves by character sums, together with the leaves that hold the
character before it and the one after it.  Only these are encoded anew, once all
edits are in and for many documents together, and the sums above them follow.
Where text outgrows its leaves, new leaves are put between the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.llm.bpe import CHARS_AT_ONCE, SPACE, PieceEncoder, Vocabulary
from adrsignal.llm.common import chunks_by_size, small_text_batches

LEAF_CHARS = 128


class TokenTree:
    """Characters (row 0) and tokens (row 1) of each node; node 1 is the top, leaves fill the second half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, nodes.shape[1] // 2
        self.changed: set[int] = set()

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        """The tree over leaves given by their characters (row 0) and tokens (row 1)."""
        width = 1 << max(0, leaves.shape[1] - 1).bit_length()
        nodes = np.zeros((2, 2 * width), np.int64)
        nodes[:, width:width + leaves.shape[1]] = leaves
        level = width
        while level > 1:
            nodes[:, level // 2:level] = nodes[:, level:2 * level:2] + nodes[:, level + 1:2 * level:2]
            level //= 2
        return cls(nodes)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if start + self.nodes[0, node] <= place:
                start += int(self.nodes[0, node])
                node += 1
        return node - self.width, start

    def replace_leaves(self, first: int, last: int, lengths: list[int]) -> None:
        """Put changed leaves of the given lengths in the place of those from ``first`` to ``last``."""
        more = len(lengths) - (last - first + 1)
        if more <= 0:
            for leaf, chars in zip_longest(range(first, last + 1), lengths, fillvalue=0):
                self.set_leaf(leaf, 0, chars)
            self.changed.update(range(first, last + 1))
            return
        old = self.nodes[:, self.width:]
        new = np.array([lengths, [0] * len(lengths)], np.int64)
        leaves = np.concatenate([old[:, :first], new, old[:, last + 1:]], axis=1)
        used = int(np.flatnonzero(leaves[0]).max()) + 1
        changed = {leaf if leaf < first else leaf + more for leaf in self.changed if not first <= leaf <= last}
        grown = TokenTree.over(leaves[:, :used])
        self.nodes, self.width = grown.nodes, grown.width
        self.changed = {leaf for leaf in changed if leaf < used} | set(range(first, first + len(lengths)))

    def set_leaf(self, leaf: int, row: int, value: int) -> None:
        node = leaf + self.width
        change = value - self.nodes[row, node]
        while change and node:
            self.nodes[row, node] += change
            node //= 2


def leaves_of(text: str, find_end) -> list[str]:
    """Cuts only between a word and the white space after it: no token crosses these, whatever lies beyond."""
    leaves, last = [], 0
    while end := find_end(text, last + LEAF_CHARS - 1):
        leaves.append(text[last:end.end()])
        last = end.end()
    return leaves + [text[last:]] if last < len(text) else leaves


class EditCounter:
    def __init__(self, vocabulary: Vocabulary):
        import re
        self.encoder = PieceEncoder(vocabulary)
        self.find_end = re.compile(f"[^{SPACE}](?=[{SPACE}])").search

    def count(self, leaves: list[str]) -> list[int]:
        return [len(ids) // 4 for some in chunks_by_size(leaves, len, CHARS_AT_ONCE) for ids in self.encoder.encode(some)]

    def trees(self, texts: list[str]) -> list[TokenTree]:
        leaves = [leaves_of(text, self.find_end) for text in texts]
        tokens = iter(self.count(list(chain.from_iterable(leaves))))
        return [TokenTree.over(np.array([[len(leaf) for leaf in own], list(islice(tokens, len(own)))], np.int64)) for own in leaves]

    def edit(self, text: str, tree: TokenTree, start: int, length: int, new: str) -> str:
        """The text with ``length`` characters from ``start`` replaced.  The tree's tokens wait for ``settle``."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        first, region_start = tree.leaf_at(max(start - 1, 0)) if text else (0, 0)
        last, last_start = tree.leaf_at(min(end, len(text) - 1)) if text else (0, 0)
        region_end = last_start + int(tree.nodes[0, tree.width + last])
        region = text[region_start:start] + new + text[end:region_end]
        tree.replace_leaves(first, last, [len(part) for part in leaves_of(region, self.find_end)])
        return text[:region_start] + region + text[region_end:]

    def settle(self, edited: list[tuple[str, TokenTree]]) -> list[int]:
        """Encode the changed leaves of many documents; returns how many characters each one had in them."""
        leaves, places = [], []
        for text, tree in edited:
            ends = np.cumsum(tree.nodes[0, tree.width:])
            places.append(sorted(tree.changed))
            leaves.append([text[ends[leaf] - tree.nodes[0, tree.width + leaf]:ends[leaf]] for leaf in places[-1]])
        tokens = iter(self.count(list(chain.from_iterable(leaves))))
        for (_, tree), own in zip(edited, places):
            for leaf in own:
                tree.set_leaf(leaf, 1, next(tokens))
            tree.changed.clear()
        return [sum(map(len, own)) for own in leaves]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text, n_tokens, tree) of whole texts; ``tree`` is kept for later edits.  Null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = EditCounter(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            trees = [tree.nodes for tree in counter.trees(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_tokens": [int(t[1, 1]) for t in trees],
                                "tree": [t.astype("<i4").tobytes() for t in trees]})
    small_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, text string, n_tokens long, tree binary")


def apply_edits(counted: DataFrame, edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The counted documents after their edits, with ``n_tokens_before`` and ``encoded_chars``.

    ``edits`` has doc_id, seq (their order), start, length and replacement;
    places refer to the text as the earlier edits left it and are cut to its
    bounds.  Null replacements delete, null numbers count as 0, and edits of
    unknown documents are ignored.  A document's edits are read one by one.
    Rows with the same doc_id all get its edits and are all returned; equal ones
    are edited once.
    """
    columns = ["doc_id", "text", "n_tokens", "tree", "n_tokens_before", "encoded_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of the document whose edits are being read: id, text, tree, tokens before, number of equal rows.
        counter, rows = EditCounter(vocabulary), []

        def settled(docs: list) -> pd.DataFrame:
            encoded = counter.settle([(text, tree) for _, text, tree, *_ in docs])
            return pd.DataFrame([row for (doc_id, text, tree, before, copies), chars in zip(docs, encoded) for row in
                                 [(doc_id, text, int(tree.nodes[1, 1]), tree.nodes.astype("<i4").tobytes(), before, chars)] * copies], columns=columns)

        for batch in batches:
            done = []
            for doc_id, text, tree, start, length in zip(*(batch[c] for c in ("doc_id", "text", "tree", "start", "length"))):
                if tree is not None:
                    if rows and rows[0][0] != doc_id:
                        done += rows
                        rows = []
                    equal = next((row for row in rows if row[1] == text), None)
                    if equal:
                        equal[4] += 1
                        continue
                    nodes = np.frombuffer(tree, "<i4").reshape(2, -1).astype(np.int64)
                    rows.append([doc_id, text, TokenTree(nodes), int(nodes[1, 1]), 1])
                elif rows and rows[0][0] == doc_id:
                    for row in rows:
                        row[1] = counter.edit(row[1], row[2], int(start), int(length), text or "")
            yield settled(done)
        if rows:
            yield settled(rows)

    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    none = F.lit(0).cast("long")
    rows = counted.select("doc_id", F.lit(0).alias("is_edit"), none.alias("seq"), "text", "tree", none.alias("start"), none.alias("length")).union(
        edits.select("doc_id", F.lit(1), number("seq"), "replacement", F.lit(None).cast("binary"), number("start"), number("length")))
    small_text_batches(counted.sparkSession)
    return (rows.repartition("doc_id").sortWithinPartitions("doc_id", "is_edit", "seq", "start")
            .select("doc_id", "text", "tree", "start", "length")
            .mapInPandas(run, "doc_id long, text string, n_tokens long, tree binary, n_tokens_before long, encoded_chars long"))
