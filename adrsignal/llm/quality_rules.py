"""Rule-based quality verdicts for documents and for the hosts they come from.

A text fails a rule if it is too short, repeats itself or is full of signs.
A host's failure rate is shrunk towards the rate usual among all hosts with a
beta prior fitted to them, so a host with few documents is not condemned for
one bad page.  Documents of hosts with too high a rate are rejected with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrsignal.llm.common import let, words
from adrsignal.session import staged

WINDOW = 5
SIGNS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Limits:
    """A document fails beyond these values, a host beyond the last one."""

    least_words: int = 10
    repeated_words: float = 0.2
    signs_per_word: float = 0.1
    repeated_lines: float = 0.3
    host_failure_rate: float = 0.8


def repeated_words(found: Column) -> Column:
    """Words inside WINDOW-word passages that occur twice or more, the first one included."""
    def covered(hashes: Column) -> Column:
        places = let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                     lambda s: F.array_sort(F.transform(
                         F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)),
                         lambda x: x.i)))
        # Each passage adds the words up to the next one's start, the last adds all of its words.
        return let(places, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    hashes = let(found, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))
    return F.when(F.size(found) >= WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select("doc_id", "source", text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    length = lambda c: c.cast("long")
    return found.select(
        "doc_id", "source", length(F.size("words")).alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        length(F.length("text") - F.length(F.regexp_replace("text", SIGNS, ""))).alias("n_symbols"),
        length(F.size("lines")).alias("n_lines"),
        length(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        length(repeated_words(F.col("words"))).alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """(source, failure_rate) with each host's rate shrunk by a beta prior fitted to all hosts.

    The prior takes the mean and the variance between hosts by the method of
    moments.  If hosts differ no more than chance explains, all of them get
    the common rate.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    total = hosts.agg(F.sum("n").alias("docs"), F.sum("bad").alias("all_bad"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * F.col("n")).alias("squares"),
                      F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bad_squares"))
    mean = F.col("all_bad") / F.col("docs")
    noise = mean * (1 - mean)
    # Between-host variance from the weighted spread of the hosts' rates around the mean.
    spread = F.col("bad_squares") - F.col("docs") * mean * mean
    weight = F.col("docs") - F.col("squares") / F.col("docs")
    between = F.when(weight > 0, (spread - (F.col("hosts") - 1) * noise) / weight)
    prior = total.select(mean.alias("mean"), F.when(between > 0, F.greatest(noise / between - 1, F.lit(0.0))).alias("size"))
    # The prior is one row.
    return hosts.crossJoin(F.broadcast(prior)).select("source", F.when(
        F.col("size").isNotNull(), (F.col("bad") + F.col("mean") * F.col("size")) / (F.col("n") + F.col("size")))
        .otherwise(F.col("mean")).alias("failure_rate"))


def verdicts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``base_failed``: too few words, or too many of them in repeated passages.
    ``kept`` is false for these, for texts with too many signs or repeated
    lines, and for all documents of a host whose shrunk failure rate is too
    high.  Null and blank texts have no words and fail.  Documents without a
    source form one host.  Only doc_id, text and source are read.
    """
    n = F.col("n_words")
    base = (n < limits.least_words) | (F.col("n_repeat_words") > limits.repeated_words * n)
    failed = (base | (F.col("n_symbols") > limits.signs_per_word * n)
              | (F.col("n_dup_lines") > limits.repeated_lines * F.col("n_lines")))
    judged = staged(measured(docs).withColumns({"base_failed": base, "failed": failed}), "quality-measures")
    bad_hosts = (host_rates(judged).where(F.col("failure_rate") > limits.host_failure_rate)
                 .select(F.col("source").alias("host"), F.lit(True).alias("bad_host")))
    return (judged.join(bad_hosts, F.col("source").eqNullSafe(F.col("host")), "left")
            .withColumn("kept", ~F.col("failed") & F.col("bad_host").isNull())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass the rules, columns unchanged."""
    return docs.join(verdicts(docs, limits).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
