"""Blocks of similar vocabulary names, and bounds that tell which blocks a name can skip.

A block is summed up by the largest count of each letter among its names and by
their lengths.  A query shares no more characters with any of them than its own
letters and these counts allow, which bounds the similarity of the whole block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters are counted in this many slots; characters that share one only loosen the bounds.
SLOTS = 96
# Names from which the borders between blocks are chosen.
SAMPLE_ROWS = 20_000


def letter_counts(names: list[str]) -> np.ndarray:
    """Characters of each name per slot, and its length in the last column."""
    lengths = np.array([len(name) for name in names], np.int64)
    slots = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), "<u4") % SLOTS
    counts = np.zeros((len(names), SLOTS + 1), np.int32)
    np.add.at(counts, (np.repeat(np.arange(len(names)), lengths), slots), 1)
    counts[:, SLOTS] = lengths
    return counts


def choose_borders(counts: np.ndarray, blocks: int):
    """A tree of (column, value, lower part, upper part) that cuts names into about equal blocks.

    Each cut halves the names at the median of the column that varies most.
    """
    if blocks < 2 or len(counts) < 2:
        return None
    column = counts.var(axis=0).argmax()
    values = np.sort(counts[:, column])
    value = values[(len(values) - 1) // 2]
    if value == values[-1]:
        if value == values[0]:
            return None
        value = values[values < value][-1]
    low = counts[:, column] <= value
    return column, value, choose_borders(counts[low], blocks // 2), choose_borders(counts[~low], blocks - blocks // 2)


def block_numbers(counts: np.ndarray, borders, number: int = 1) -> np.ndarray:
    """The block each name lies in."""
    if borders is None:
        return np.full(len(counts), number)
    column, value, lower, upper = borders
    low = counts[:, column] <= value
    numbers = np.empty(len(counts), np.int64)
    numbers[low] = block_numbers(counts[low], lower, 2 * number)
    numbers[~low] = block_numbers(counts[~low], upper, 2 * number + 1)
    return numbers


def in_blocks(vocabulary: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block`` to vocabulary rows with ``candidate_name``; similar names share blocks of about ``block_rows``.

    The borders come from a bounded sample; every row gets its block.
    """
    rows = vocabulary.count()
    blocks = -(-rows // block_rows)
    if blocks < 2:
        return vocabulary.withColumn("block", F.lit(1).cast("long"))
    name = F.coalesce("candidate_name", F.lit(""))
    sample = vocabulary.select(name.alias("name")).orderBy(F.xxhash64("name")).limit(SAMPLE_ROWS).toPandas()
    borders = choose_borders(letter_counts(sample["name"].tolist()), blocks)

    @F.pandas_udf("long")
    def block(names: pd.Series) -> pd.Series:
        return pd.Series(block_numbers(letter_counts(names.tolist()), borders))
    return vocabulary.withColumn("block", block(name))


class BlockBounds:
    """Upper bounds on the similarity of a query and any name of each block."""

    def __init__(self, vocabulary: DataFrame):
        """Sums up the blocks of ``in_blocks``: about 400 bytes each, one for thousands of names."""
        def summary(names: pd.DataFrame) -> pd.DataFrame:
            counts = letter_counts(names["candidate_name"].fillna("").tolist())
            return pd.DataFrame([(names["block"].iat[0], counts[:, SLOTS].min(), counts.max(axis=0))], columns=["block", "shortest", "most"])
        found = (vocabulary.select("block", "candidate_name").groupBy("block")
                 .applyInPandas(summary, "block long, shortest int, most array<int>").orderBy("block").toPandas())
        self.block = found["block"].to_numpy()
        self.shortest = found["shortest"].to_numpy()
        self.most = np.stack(found["most"]) if len(found) else np.zeros((0, SLOTS + 1), np.int32)

    def of(self, query: str) -> np.ndarray:
        """2M / T at its largest: M is at most the letters in common, T least for names of just that length."""
        counts = letter_counts([query])[0]
        common = np.minimum(self.most[:, :SLOTS], counts[:SLOTS]).sum(axis=1)
        length = np.clip(common, self.shortest, self.most[:, SLOTS])
        return 2.0 * np.minimum(common, length) / np.maximum(len(query) + length, 1)


def best_blocks(queries: DataFrame, bounds: BlockBounds) -> DataFrame:
    """(query_name, block, floor): the block with the highest bound for each name."""
    if len(bounds.block) == 1:
        return queries.select("query_name", F.lit(int(bounds.block[0])).cast("long").alias("block"), F.lit(-1.0).alias("floor"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [bounds.block[bounds.of(query).argmax()] for query in batch["query_name"]]
            yield pd.DataFrame({"query_name": batch["query_name"], "block": best, "floor": -1.0})
    return queries.select("query_name").mapInPandas(choose, "query_name string, block long, floor double")


def other_blocks(visited: DataFrame, bounds: BlockBounds) -> DataFrame:
    """All other blocks that may hold a name at least as similar as ``floor``; the rest can't change the result."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, seen, floor in zip(batch["query_name"], batch["block"], batch["floor"]):
                may_win = bounds.block[(bounds.of(query) >= floor) & (bounds.block != seen)]
                yield pd.DataFrame({"query_name": query, "block": may_win, "floor": floor})
    return visited.select("query_name", "block", "floor").mapInPandas(choose, "query_name string, block long, floor double")
