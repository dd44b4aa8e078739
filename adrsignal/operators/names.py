"""Drug-name resolution against a vocabulary table.

Raw names are stripped of doses and forms, each distinct stripped name is
resolved once, and the answer is joined back to every raw spelling.

Candidate search is exact: every vocabulary row may be a candidate.  The
vocabulary lies in blocks of similar names.  A name first searches the block
that promises most, and then only those blocks that could still hold a better
match.  Inside a block an exact upper bound on the similarity (the longest
common subsequence, computed for all candidates at once) skips candidates
that cannot enter the top k, so exact ratios are computed only for the few
that can.  The winners of all blocks are then ranked again.
"""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.functions.similarity import CandidateBounds, EncodedNames, matched_chars
from adrsignal.functions.text import is_known, normalize_text, strip_dose_form
from adrsignal.operators.name_blocks import BlockBounds, best_blocks, in_blocks, other_blocks
from adrsignal.session import staged

TOP_K = 15
# Block sizes of the candidate search: a task matches at most this many
# query names against at most this many vocabulary rows.
QUERY_BUCKET_ROWS = 10_000
VOCAB_BLOCK_ROWS = 8_192
# A query name longer than this (narrative text) costs about as much as so many short ones.
LONG_NAME = 64
LONG_NAME_COST = 10
# Names that a task searches side by side, and characters of candidates that it compares at once.
SEARCHED_AT_ONCE = 64
MATCHED_AT_ONCE = 50_000
# Part of a stored map's key: raise it when the stripping or matching rules change.
RULES_VERSION = 2

CANDIDATE_COLUMNS = ["query_name", "candidate_name", "rxcui", "source", "suppress", "ratio"]
CANDIDATE_SCHEMA = ("query_name string, candidate_name string, rxcui string, source string, "
                    "suppress string, ratio double")


def distinct_names(drug: DataFrame) -> DataFrame:
    """Distinct raw drug names exactly as written, with how many rows carry each."""
    return (drug.where(F.col("drugname").isNotNull()).groupBy("drugname")
            .agg(F.count(F.lit(1)).alias("rows")))


def query_names(names: DataFrame) -> DataFrame:
    """Distinct non-empty stripped names: the names to resolve."""
    return (names.select(strip_dose_form("drugname").alias("query_name"))
            .where(F.col("query_name") != "").distinct())


class _VocabularyIndex:
    """A vocabulary block prepared for exact top-k search.

    Candidates are scored in order of falling upper bound; once the k-th best
    ratio exceeds the bounds of all others, no unscored row can enter.  The
    first round is small and tells what the others must reach.  Many names are
    searched side by side, so that short ones cost little each.
    """

    def __init__(self, vocab: pd.DataFrame):
        # Position in (candidate name, rxcui) order is the tie-break at equal ratio.
        self.vocab = vocab.fillna({"candidate_name": "", "rxcui": ""}).sort_values(
            ["candidate_name", "rxcui"], kind="stable").reset_index(drop=True)
        self.encoded = EncodedNames(self.vocab["candidate_name"].tolist())
        self.bounds = CandidateBounds(self.encoded)

    def ratios(self, queries: list[str], query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact ratios of pairs, given as places in ``queries`` (ascending) and in the vocabulary."""
        lengths = np.array([len(text) for text in queries])
        codes = np.concatenate([self.encoded.encode(text) for text in queries])
        ends = np.cumsum(lengths)
        matched = []
        # So many characters at a time, which bounds the memory.
        slices = np.cumsum(self.encoded.lengths[rows] + 1) // MATCHED_AT_ONCE
        for pairs in np.split(np.arange(rows.size), np.flatnonzero(np.diff(slices)) + 1):
            to = ends[query[pairs]]
            start = to - lengths[query[pairs]]
            matched.append(matched_chars(codes[start[0]:to[-1]], self.encoded, rows[pairs], start - start[0], to - start[0]))
        total = self.encoded.lengths[rows] + lengths[query]
        return np.where(total > 0, 2.0 * np.concatenate(matched) / np.maximum(total, 1), 1.0)

    def best(self, queries: list[str], k: int, floors: np.ndarray, first_round: int = 32, next_rounds: int = 256):
        """(query, position, ratio) of the k best rows for each query, best first; rows below its floor may be missing."""
        bounds = [self.bounds.upper_bounds(text) for text in queries]
        reach = np.array(floors, dtype=float)
        query, position = np.empty((2, 0), dtype=np.int64)
        ratio = np.empty(0)
        size, open_ = first_round, range(len(queries))
        while True:
            picked = {}
            for q in open_:
                rows = np.flatnonzero(bounds[q] >= reach[q])
                if rows.size > size:
                    rows = rows[np.argpartition(-bounds[q][rows], size)[:size]]
                if rows.size:
                    picked[q] = rows
            if not picked:
                return query, position, ratio
            of = np.repeat(list(picked), [rows.size for rows in picked.values()])
            rows = np.concatenate(list(picked.values()))
            for q, scored in picked.items():
                bounds[q][scored] = -np.inf
            query, position = np.append(query, of), np.append(position, rows)
            ratio = np.append(ratio, self.ratios(queries, of, rows))
            order = np.lexsort((position, -ratio, query))
            query, position, ratio = query[order], position[order], ratio[order]
            rank = np.arange(query.size) - np.searchsorted(query, query)
            keep = rank < k
            full = rank == k - 1
            reach[query[full]] = np.maximum(reach[query[full]], ratio[full])
            query, position, ratio = query[keep], position[keep], ratio[keep]
            size, open_ = next_rounds, list(picked)

    def top_k(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        found = []
        for start in range(0, len(queries), SEARCHED_AT_ONCE):
            some = queries.iloc[start:start + SEARCHED_AT_ONCE]
            query, position, ratio = self.best(some["query_name"].tolist(), k, some["floor"].to_numpy())
            picked = self.vocab.iloc[position].reset_index(drop=True)
            picked["query_name"] = some["query_name"].to_numpy()[query]
            picked["ratio"] = ratio
            found.append(picked[CANDIDATE_COLUMNS])
        return pd.concat(found, ignore_index=True)


def _search(visits: DataFrame, vocab: DataFrame, k: int, query_bucket_rows: int) -> DataFrame:
    """The k best rows of each visited block for each visiting name (query_name, block, floor).

    A block's visitors are dealt over tasks by cost, and the block's rows go
    to each of these tasks once.
    """
    cost = F.when(F.length("query_name") > LONG_NAME, LONG_NAME_COST).otherwise(1)
    # One row per block.
    load = {row["block"]: row["cost"] for row in visits.groupBy("block").agg(F.sum(cost).alias("cost")).collect()}
    if not load:
        return vocab.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)
    cores = vocab.sparkSession.sparkContext.defaultParallelism
    share = min(query_bucket_rows, max(1, sum(load.values()) // (6 * cores)))
    parts = {block: math.ceil(cost / share) for block, cost in load.items()}
    dealt = lambda df: df.join(F.broadcast(df.sparkSession.createDataFrame(list(parts.items()), "block long, parts int")), "block")
    visits = dealt(visits).withColumn("part", F.pmod(F.xxhash64("query_name"), "parts").cast("int"))
    rows = dealt(vocab).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def match(queries: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or names.empty:
            return pd.DataFrame(columns=CANDIDATE_COLUMNS)
        return _VocabularyIndex(names.drop(columns=["block", "parts", "part"])).top_k(queries, k)
    # A stated number of partitions keeps the small but costly groups apart.
    keyed = lambda df: df.repartition(2 * sum(parts.values()), "block", "part").groupBy("block", "part")
    return keyed(visits).cogroup(keyed(rows)).applyInPandas(match, CANDIDATE_SCHEMA)


def name_candidates(queries: DataFrame, vocabulary: DataFrame, k: int = TOP_K,
                    query_bucket_rows: int = QUERY_BUCKET_ROWS,
                    vocab_block_rows: int = VOCAB_BLOCK_ROWS) -> DataFrame:
    """Per query name, the k most similar vocabulary rows, ranked 1..k.

    Ties go to candidate name, then rxcui, ascending.  No block is left out
    that could hold a row of the result.
    """
    vocab = in_blocks(vocabulary.select(F.lower("name").alias("candidate_name"), "rxcui", "source", "suppress"), vocab_block_rows)
    bounds = BlockBounds(vocab)
    if not len(bounds.block):
        return queries.sparkSession.createDataFrame([], CANDIDATE_SCHEMA).withColumn("rank", F.lit(1)).select(
            "query_name", "rank", *CANDIDATE_COLUMNS[1:])
    visits = staged(best_blocks(queries, bounds), "first-visits")
    found = _search(visits, vocab, k, query_bucket_rows)
    if len(bounds.block) > 1:
        found = staged(found, "first-candidates")
        full = (found.groupBy("query_name").agg(F.count(F.lit(1)).alias("n"), F.min("ratio").alias("least"))
                .where(F.col("n") >= k).drop("n"))
        visits = visits.drop("floor").join(full, "query_name", "left").withColumn("floor", F.coalesce("least", F.lit(-1.0)))
        found = found.union(_search(staged(other_blocks(visits, bounds), "block-visits"), vocab, k, query_bucket_rows))
    w = Window.partitionBy("query_name").orderBy(F.desc("ratio"), F.asc("candidate_name"),
                                                 F.asc("rxcui"))
    return (found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("query_name", "rank", "candidate_name", "rxcui", "source", "suppress", "ratio"))


def verbatim_matches(queries: DataFrame, vocabulary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Answers of ``best_name_match`` for names that stand in the vocabulary as live entries.

    Equal names are the most similar ones, so no search can find better.
    """
    vocab = vocabulary.select(F.lower("name").alias("candidate_name"), "rxcui", "source",
                              "suppress")
    w = Window.partitionBy("candidate_name").orderBy(F.asc_nulls_first("rxcui"))
    ranked = (vocab.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))
    found = queries.join(ranked, F.col("query_name") == F.col("candidate_name"))
    return best_name_match(found).where(F.col("rxnorm_name").isNotNull())


def best_name_match(candidates: DataFrame) -> DataFrame:
    """Best candidate of any source, and best live RXNORM candidate, per query name."""
    live = ((F.col("source") == "RXNORM") & (F.col("suppress") == "N")
            & F.col("candidate_name").isNotNull() & (F.col("candidate_name") != ""))
    pick = F.struct("rank", "candidate_name", "rxcui")
    return candidates.groupBy("query_name").agg(
        F.min(pick).alias("_best"), F.min(F.when(live, pick)).alias("_rx")).select(
        F.col("query_name").alias("rxnorm_input"),
        F.col("_best.candidate_name").alias("best_match_name"),
        F.col("_best.rxcui").alias("best_match_rxcui"),
        F.col("_rx.candidate_name").alias("rxnorm_name"),
        F.col("_rx.rxcui").alias("rxnorm_rxcui"))


def name_mapping(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Every raw name with its stripped form and the answer for that form."""
    return (names.select("drugname", strip_dose_form("drugname").alias("rxnorm_input"))
            .join(matches, "rxnorm_input", "left")
            .select("drugname", "rxnorm_input", "best_match_name", "best_match_rxcui",
                    "rxnorm_name", "rxnorm_rxcui"))


def _completeness() -> "F.Column":
    cols = ["best_match_name", "best_match_rxcui", "rxnorm_name", "rxnorm_rxcui"]
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def most_complete(mappings: list[DataFrame], key: str = "drugname") -> DataFrame:
    """Merge lookup runs, keeping per key the row with most non-null fields (later run on ties)."""
    tagged = [m.withColumn("_run", F.lit(i)) for i, m in enumerate(mappings)]
    allrows = tagged[0]
    for t in tagged[1:]:
        allrows = allrows.unionByName(t)
    w = Window.partitionBy(key).orderBy(_completeness().desc(), F.desc("_run"))
    return (allrows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "_run"))


def map_drug_names(clean_drug: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cleaned drug rows with resolved names; one map row per normalised key."""
    keyed = mapping.withColumn("_key", normalize_text("drugname", "drug")).where(
        is_known("_key"))
    w = Window.partitionBy("_key").orderBy(_completeness().desc(), F.asc("drugname"))
    one = (keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
           .select(F.col("_key").alias("drugname"), "best_match_name", "rxnorm_name"))
    return clean_drug.join(one, "drugname", "left")


def mapping_coverage(mapping: DataFrame) -> DataFrame:
    """Resolved and unresolved counts per level (raw, stripped) and target column."""
    parts = []
    stripped = mapping.groupBy("rxnorm_input").agg(
        F.max(F.col("best_match_name").isNotNull()).alias("best_match"),
        F.max(F.col("rxnorm_name").isNotNull()).alias("rxnorm"))
    raw = mapping.select(F.col("best_match_name").isNotNull().alias("best_match"),
                         F.col("rxnorm_name").isNotNull().alias("rxnorm"))
    for level, df in (("raw", raw), ("stripped", stripped)):
        for target in ("best_match", "rxnorm"):
            parts.append(df.agg(F.count(F.lit(1)).alias("total"),
                                F.count_if(F.col(target)).alias("resolved"))
                         .select(F.lit(level).alias("level"), F.lit(target).alias("target"),
                                 "total", "resolved",
                                 (F.col("total") - F.col("resolved")).alias("unresolved")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MAP_COLUMNS = ["drugname", "rxnorm_input", "best_match_name", "best_match_rxcui",
               "rxnorm_name", "rxnorm_rxcui"]


def vocabulary_fingerprint(vocabulary: DataFrame) -> str:
    """Order-free fingerprint of a vocabulary's rows (row count and XOR of row hashes)."""
    row = vocabulary.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("rxcui", "name", "source", "suppress")).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def _stored_batches(spark, base: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(os.path.join(base, "batch-*"))
    except AnalysisException:
        return None


def stored_name_map(drug: DataFrame, vocabulary: DataFrame, store_dir: str) -> DataFrame:
    """The drug-name map of ``drug``'s raw names, kept and grown under ``store_dir``.

    The map of one vocabulary lives in its own folder (keyed by the
    vocabulary's fingerprint and the version of the rules) as committed batches.  Only raw names not yet
    in it are looked at; of those, stripped names already answered reuse
    that answer and the rest go through the exact candidate search once.
    The new rows are appended as one more batch, so newly arrived quarters
    cost only their new names.  A batch becomes visible only when its write
    commits, so a stopped run leaves the map as it was and a rerun resumes.
    Two jobs growing the map at once may both add a name; reading keeps one.
    """
    spark = drug.sparkSession
    base = os.path.join(store_dir, f"vocabulary-{vocabulary_fingerprint(vocabulary)}-rules-{RULES_VERSION}")
    raw = staged(distinct_names(drug).select("drugname"), "raw-names")
    known = _stored_batches(spark, base)
    new_raw = raw if known is None else raw.join(known.select("drugname"), "drugname",
                                                 "left_anti")
    if not new_raw.isEmpty():
        to_resolve = query_names(new_raw)
        answers = None
        if known is not None:
            answers = (known.where(F.col("rxnorm_input") != "").drop("drugname")
                       .dropDuplicates(["rxnorm_input"]))
            to_resolve = to_resolve.join(
                answers.select(F.col("rxnorm_input").alias("query_name")), "query_name",
                "left_anti")
        to_resolve = staged(to_resolve, "new-names")
        verbatim = verbatim_matches(to_resolve, vocabulary)
        to_search = to_resolve.join(verbatim, F.col("query_name") == F.col("rxnorm_input"), "left_anti")
        resolved = verbatim.unionByName(best_name_match(name_candidates(to_search, vocabulary)))
        if answers is not None:
            resolved = resolved.unionByName(answers)
        batch = os.path.join(base, f"batch-{uuid.uuid4().hex[:12]}")
        name_mapping(new_raw, resolved).select(*MAP_COLUMNS).write.parquet(batch)
    # Jobs appending at the same time may both add a name; the answer for a
    # name under one vocabulary is deterministic, so repeats are identical.
    return (spark.read.parquet(os.path.join(base, "batch-*")).select(*MAP_COLUMNS)
            .join(raw, "drugname", "left_semi").dropDuplicates(["drugname"]))
