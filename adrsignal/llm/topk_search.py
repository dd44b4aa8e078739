"""Exact top-k search by inner product, pruned block at a time.

Vectors take part as whole numbers.  A shard of them is cut into blocks, each
with its smallest and largest value per dimension, which bound every score in
the block.  For a query, blocks are scored from the highest bound down, until
the next bound lies below the k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.session import staged

SCALE = 256
SHARD_ROWS = 8192
BLOCK_ROWS = 256
QUERIES_AT_ONCE = 2048
# Up to here, sums of products are exact in double precision.
EXACT = 2.0 ** 53
LONG = 2 ** 63


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """floor(SCALE * x) for each component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(out * SCALE)


def blocks_of(points: np.ndarray) -> np.ndarray:
    """An order that puts vectors with alike leading signs next to each other, for tight bounds."""
    lead = np.argsort(-np.abs(points).sum(axis=0), kind="stable")[:12]
    return np.lexsort((points[:, lead] > 0).T)


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best points other than itself; ties go to smaller ids."""
    if np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * max(1, points.shape[1]) >= EXACT:
        # Very large numbers: exact, but slow, and scores end at the range of a long.
        queries, points = (np.array([[int(x) for x in row] for row in side], object) for side in (queries, points))
    order = blocks_of(points)
    points, ids = points[order], ids[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visit = np.argsort(-bounds, axis=1, kind="stable")
    found = [(np.zeros(0, queries.dtype), np.zeros(0, ids.dtype)) for _ in queries]
    running = np.arange(len(queries))
    for turn in range(len(starts)):
        # A block is scored at once for all queries whose turn it is.
        block_of = visit[running, turn]
        open_ = np.array([len(found[q][0]) < k or bounds[q, b] >= found[q][0][-1] for q, b in zip(running, block_of)], bool)
        running, block_of = running[open_], block_of[open_]
        if not len(running):
            break
        for block in np.unique(block_of):
            own = running[block_of == block]
            rows = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores, block_ids = queries[own] @ points[rows].T, ids[rows]
            for q, row in zip(own, scores):
                least = found[q][0][-1] if len(found[q][0]) >= k else None
                good = np.flatnonzero((row >= least) if least is not None else np.ones(len(row), bool))
                good = good[block_ids[good] != query_ids[q]]
                if len(good):
                    s, i = np.append(found[q][0], row[good]), np.append(found[q][1], block_ids[good])
                    top = np.lexsort((i, -s))[:k]
                    found[q] = s[top], i[top]
    counts = [len(s) for s, _ in found]
    scores = np.concatenate([s for s, _ in found])
    if scores.dtype == object:
        scores = np.array([min(max(x, -LONG), LONG - 1) for x in scores], object)
    return np.repeat(query_ids, counts), np.concatenate([i for _, i in found]), scores.astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query row's k best other rows, ranked from 1.

    ``vectors`` has vec_id and embedding.  Null vectors and those with null or
    non-finite components take no part.  Every batch of queries meets every
    shard of vectors in a task of its own, which holds just these two.
    """
    usable_rows = staged(vectors.where(usable(F.col("embedding"))).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    n, n_queries, width = usable_rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("embedding"))).first()
    shards, batches = -(-n // SHARD_ROWS) or 1, -(-n_queries // QUERIES_AT_ONCE) or 1
    part = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    points = usable_rows.select("vec_id", "embedding", part(shards, 1).alias("shard")).withColumn("batch", every(batches))
    queries = (usable_rows.where("is_query").select("vec_id", "embedding", part(batches, 2).alias("batch"))
               .withColumn("shard", every(shards)))

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_id, vec_id, score = best_in_shard(
            whole_numbers(queries["embedding"], width), queries["vec_id"].to_numpy(),
            whole_numbers(points["embedding"], width), points["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    best = (queries.groupBy("shard", "batch").cogroup(points.groupBy("shard", "batch"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
