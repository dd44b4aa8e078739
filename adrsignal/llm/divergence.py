"""How far the word use of sources lies apart, within each language.

Terms are counted by single-pass in-memory indexing.  Each task adds up the
postings of its documents in memory; when they reach a limit it passes them on
as a run in term order and starts anew.  Runs are cut by a hash of the posting
into shards, and each shard merges its runs with a heap into frequencies.

Two sources are compared by the sum of the differences of their smoothed term
rates.  Most terms are absent from most sources, so that sum starts from the
rates of absent terms.  It is corrected for each source's own terms, which only
depend on their counts, and then for the terms that both have, streamed in
term order.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.session import staged

# Distinct (language, source, term) that a task holds before it passes on a run: about 150 MB.
RUN_POSTINGS = 500_000
# Terms are ASCII letters, lower-cased, and all characters beyond ASCII; other bytes separate them.
TERM_BYTES = bytes(b if b >= 0x80 else b | 0x20 if chr(b).isalpha() else 0x20 for b in range(256))
UNIT = 1_000_000_000

POSTING = ["term", "lang", "source", "count", "docs"]
RUN = ("shard int, term array<binary>, lang array<string>, source array<string>, "
       "count array<bigint>, docs array<bigint>")


def sorted_run(block: dict[tuple[str, str], tuple[Counter, Counter]], shards: int) -> pa.RecordBatch:
    """The postings of a block in term order, one row per shard."""
    groups = sorted(block)
    counted = [block[group] for group in groups]
    terms = pa.chunked_array([pa.array(counts, pa.binary()) for counts, _ in counted]).combine_chunks().dictionary_encode()
    in_order = pc.sort_indices(terms.dictionary).to_numpy()
    rank = np.empty(len(in_order), np.int64)
    rank[in_order] = np.arange(len(in_order))
    found = terms.indices.to_numpy()
    group = np.repeat(np.arange(len(groups)), [len(counts) for counts, _ in counted])
    # Postings of frequent terms are spread over shards by their source.
    shard = (np.array([crc32(term) for term in terms.dictionary.to_pylist()])[found]
             + np.array([crc32(repr(name).encode()) for name in groups])[group]) % shards
    order = np.argsort((shard * len(rank) + rank[found]) * len(groups) + group)
    shard, group = shard[order], pa.array(group[order])
    numbers = [np.concatenate([np.fromiter(part.values(), np.int64, len(part)) for part in parts])[order] for parts in zip(*counted)]
    columns = [terms.dictionary.take(pa.array(found[order])), *(pa.array(names).take(group) for names in zip(*groups)), *map(pa.array, numbers)]
    starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    ends = pa.array(np.append(starts, len(shard)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(shard[starts], pa.int32()), *(pa.ListArray.from_arrays(ends, column) for column in columns)],
                                      ["shard", *POSTING])


def index_in_runs(docs: DataFrame, shards: int) -> DataFrame:
    """Count the terms of (lang, source, text) rows in memory-bounded blocks; returns their runs."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts, holders = block.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                size -= len(counts)
                counts.update(terms)
                holders.update(iter(dict.fromkeys(terms)))  # both counters get new terms in the same order
                size += len(counts)
                if size >= RUN_POSTINGS:
                    yield sorted_run(block, shards)
                    block, size = {}, 0
        if size:
            yield sorted_run(block, shards)
    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(index, RUN)


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Frequencies of one shard's postings, from its runs in term order."""
    keys, counts, docs = [], [], []
    last = None
    for *key, count, holders in heapq.merge(*(zip(*(column.tolist() for column in run)) for run in zip(*(runs[name] for name in POSTING)))):
        if key == last:
            counts[-1] += count
            docs[-1] += holders
        else:
            keys.append(key)
            counts.append(count)
            docs.append(holders)
            last = key
    return pd.DataFrame(keys, columns=POSTING[:3]).assign(count=counts, docs=docs)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(term, lang, source, count, docs): how often and in how many documents each source has a term.

    There are four shards for each task that reads documents, so a shard gathers
    about a quarter of the postings that one task passes on, at any size.
    """
    shards = 4 + 4 * (docs.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0)
    merged = index_in_runs(docs, shards).groupBy("shard").applyInPandas(
        merge_runs, "term binary, lang string, source string, count bigint, docs bigint")
    return merged.withColumn("term", F.col("term").cast("string"))


def rate(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """A term's smoothed share of all term occurrences in billionths, exact, rounded down, plus one."""
    whole = lambda value: value.cast("decimal(20,0)")
    share = F.call_function("div", whole(count + smoothing) * F.lit(UNIT), whole(total + smoothing * terms))
    return F.when(terms > 0, 1 + share).otherwise(1)


def shared_term_corrections(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For terms that two sources both have: what their pair's sum must change by.

    Rows come in the order of language, term and source.  The rows of a term,
    at most one per source, are held back until all of them are there.
    """
    def sums(part: pd.DataFrame) -> pd.DataFrame:
        new_term = (part["term"] != part["term"].shift()) | (part["lang"] != part["lang"].shift())
        term = new_term.cumsum().to_numpy()
        group, names = pd.MultiIndex.from_frame(part[["lang", "source"]]).factorize()
        here, absent = part["rate"].to_numpy(), part["absent"].to_numpy()
        pairs, changes = [], []
        for gap in range(1, len(part)):
            a = np.flatnonzero(term[gap:] == term[:-gap])
            if not len(a):
                break
            b = a + gap
            change = (abs(here[a] - here[b]) - abs(here[a] - absent[b]) - abs(here[b] - absent[a]) + abs(absent[a] - absent[b]))
            pair, place = np.unique(group[a] * len(names) + group[b], return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, place, change)
            pairs.append(pair)
            changes.append(total)
        pair = np.concatenate(pairs) if pairs else np.zeros(0, np.int64)
        a, b = names.take(pair // len(names)), names.take(pair % len(names))
        return pd.DataFrame({"lang": a.get_level_values(0), "source": a.get_level_values(1), "other": b.get_level_values(1),
                             "change": np.concatenate(changes) if changes else pair})

    rest = None
    for batch in rows:
        part = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(part):
            continue
        last = (part["lang"] == part["lang"].iat[-1]) & (part["term"] == part["term"].iat[-1])
        rest = part[last]
        yield sums(part[~last])
    if rest is not None:
        yield sums(rest)


def source_divergence(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Rank, for each language and source, the other sources by distance and its own most typical terms.

    Only terms in at least ``least_docs`` documents of a language count there.
    Returns (lang, source, part, item, value, rank).  In part ``pair`` the item
    is another source of the language and the value the sum, over all terms,
    of the difference of both sources' rates, in billionths.  In part ``term``
    the item is a term that the source uses more than its language does, and
    the value by how much; only the ``top`` first are listed.  Equal values
    rank by item.

    Null text, lang and source count as empty.  Sources without any term take
    part.  Repeated rows count as often as they occur.  Other columns are
    ignored, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    of_term, of_source = Window.partitionBy("lang", "term"), Window.partitionBy("lang", "source")
    kept = staged(term_frequencies(docs)
                  .withColumn("holders", F.sum("docs").over(of_term))
                  .withColumn("lang_count", F.sum("count").over(of_term))
                  .withColumn("leads", F.min("source").over(of_term) == F.col("source"))
                  .where(F.col("holders") >= least_docs)
                  .select("lang", "term", "source", "count", "lang_count", "leads"), "term-frequencies")
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("leads").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .na.fill(0, ["total", "lang_total", "terms"]))
    sources = staged(sources.withColumn("absent", rate(F.lit(0), F.col("total"), F.col("terms"), smoothing)), "source-totals")
    rated = kept.join(sources, ["lang", "source"]).withColumn("rate", rate(F.col("count"), F.col("total"), F.col("terms"), smoothing))

    excess = F.col("rate") - rate(F.col("lang_count"), F.col("lang_total"), F.col("terms"), smoothing)
    typical = rated.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    # Terms of equal count in a source have equal rates there.
    levels = (rated.groupBy("lang", "source", "rate").agg(F.count("*").alias("n"))
              .groupBy("lang", "source").agg(F.collect_list(F.struct("rate", "n")).alias("levels")))
    sides = sources.join(levels, ["lang", "source"], "left").select("lang", "source", "terms", "absent", "levels")
    others = sides.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"), F.col("levels").alias("other_levels"))
    apart = F.abs(F.col("absent") - F.col("other_absent"))

    def own_terms(levels: str, absent: str) -> Column:
        return F.aggregate(F.coalesce(F.col(levels), F.array().cast("array<struct<rate:bigint,n:bigint>>")), F.lit(0).cast("long"),
                           lambda total, level: total + level["n"] * (F.abs(level["rate"] - F.col(absent)) - apart))
    changes = (rated.select("lang", "term", "source", "rate", "absent").repartition("lang", "term")
               .sortWithinPartitions("lang", "term", "source")
               .mapInPandas(shared_term_corrections, "lang string, source string, other string, change bigint")
               .groupBy("lang", "source", "other").agg(F.sum("change").alias("change")))
    value = F.col("terms") * apart + own_terms("levels", "other_absent") + own_terms("other_levels", "absent")
    pairs = (sides.join(others, "lang").where(F.col("source") < F.col("other")).select("lang", "source", "other", value.alias("value"))
             .join(changes, ["lang", "source", "other"], "left")
             .withColumn("value", F.col("value") + F.coalesce("change", F.lit(0))))
    one_way = lambda a, b: F.struct(F.col(a).alias("source"), F.lit("pair").alias("part"), F.col(b).alias("item"), F.col("value"))
    pairs = pairs.select("lang", F.inline(F.array(one_way("source", "other"), one_way("other", "source"))))

    place = F.row_number().over(of_source.orderBy(F.desc("value"), "item"))
    return (typical.withColumn("rank", place).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", place)))
