"""A text quality classifier: support vectors over naive Bayes features.

A text's features are the byte trigrams it holds, hashed, and the patterns in
which its words repeat.  Each feature is scaled by the log ratio of its
frequency in good and bad texts, counted over all labelled rows.  Dual
coordinate descent then fits a linear hinge-loss model to a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.llm.common import small_text_batches

FEATURE_BITS = 18
# The last features stand for patterns of equal neighbours among PATTERN + 1 words.
PATTERN = 3
FEATURES = 2 ** FEATURE_BITS + 2 ** PATTERN


@dataclass(frozen=True)
class Model:
    """``ratio`` scales features, ``weight`` is the fitted direction (about 4 MB together)."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text; none for null and very short texts."""
    text = text or ""
    body = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    trigrams = (body[:-2] << 16 | body[1:-1] << 8 | body[2:]) * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    words = text.split()
    equal = np.fromiter((a == b for a, b in zip(words, words[1:])), np.uint32, max(0, len(words) - 1))
    patterns = sum((equal[i:len(equal) - PATTERN + 1 + i] << i for i in range(PATTERN)), np.uint32(2 ** FEATURE_BITS)) \
        if len(equal) >= PATTERN else equal[:0]
    return np.append(np.unique(trigrams), np.unique(patterns)).astype(np.int32)


def feature_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many labelled texts of each class have each feature; rows are bad and good."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label, features(text)] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": at, "bad": counts[0, at], "good": counts[1, at]})
    rows = (labelled.mapInPandas(count, "feature long, bad long, good long")
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    counts = np.zeros((2, FEATURES))
    counts[:, rows["feature"]] = rows[["bad", "good"]].to_numpy().T
    return counts


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0,
                            rounds: int = 60, precision: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weight and bias of the hinge-loss model over rows of features, each scaled to length 1.

    One dual variable per row moves at a time, within [0, cost], until no
    row's projected gradient is larger than ``precision``.
    """
    scales = [1 / max(np.sqrt((ratio[row] ** 2).sum()), 1e-9) for row in rows]
    values = [ratio[row] * scale for row, scale in zip(rows, scales)]
    squares = [1 + (value ** 2).sum() for value in values]
    weight, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(1)
    for _ in range(rounds):
        largest = 0.0
        for i in random.permutation(len(rows)):
            gradient = labels[i] * (weight[rows[i]] @ values[i] + bias) - 1
            moved = min(max(dual[i] - gradient / squares[i], 0.0), cost)
            if moved != dual[i]:
                largest = max(largest, abs(moved - dual[i]) * squares[i])
                step = (moved - dual[i]) * labels[i]
                weight[rows[i]] += step * values[i]
                bias += step
                dual[i] = moved
        if largest < precision:
            break
    return weight, bias


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Model:
    """Learn from ``labels`` (doc_id, label 1 for good and 0 for bad) joined to ``docs`` (doc_id, text).

    Feature ratios count all labelled rows.  The descent runs on the driver
    over at most ``sample`` of them, half of each class, picked by a hash of
    doc_id, so that a rare class is learnt too.  Null labels
    are left out.  Without labels of both classes, all texts score alike.
    """
    small_text_batches(docs.sparkSession)
    labels = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", "text")
    # Labels grow with the corpus, so they are not sent to every task; hashing them spares sorting the texts.
    bad, good = feature_counts(texts.join(labels.hint("shuffle_hash"), "doc_id").select("text", "label"))
    share = lambda counts: (counts + 1) / (counts.sum() + FEATURES)
    ratio = np.log(share(good) / share(bad))
    # Features that no labelled text has say nothing.
    ratio[(good + bad) == 0] = 0

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": [features(t).tobytes() for t in batch["text"]]})
    of_class = lambda label: labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
    picked = of_class(0).union(of_class(1))
    rows = (texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id").select("label", "text")
            .mapInPandas(numbered, "label int, features binary").toPandas())
    classes = set(rows["label"])
    if len(classes) < 2:
        return Model(ratio * 0, ratio * 0, float(sum(2 * c - 1 for c in classes)))
    weight, bias = dual_coordinate_descent([np.frombuffer(x, np.int32) for x in rows["features"]],
                                           rows["label"].to_numpy() * 2 - 1, ratio)
    return Model(ratio.astype(np.float32), weight.astype(np.float32), bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text, from 0 (bad) to 1 (good); null and empty texts score by the bias alone."""
    scaled, squares = model.ratio * model.weight, model.ratio ** 2

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [features(text) for text in texts]
            margins = np.array([scaled[x].sum() / max(np.sqrt(squares[x].sum()), 1e-9) for x in found], float) + model.bias
            yield pd.Series(1 / (1 + np.exp(-2 * margins)))
    small_text_batches(docs.sparkSession)
    return docs.select("doc_id", scores("text").alias("score"))
