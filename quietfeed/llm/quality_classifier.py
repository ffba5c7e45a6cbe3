"""Text quality by logistic regression on hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates (FTRL-proximal), which keep
rare features at exactly zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.labelled import fold, training_texts
from quietfeed.llm.token_hash import mixed, text_blocks, word_hashes
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table


@dataclass(frozen=True)
class FtrlSettings:
    bits: int = 18
    updates: int = 20_000
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0


def features(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: (feature numbers, bounds of the texts among them).

    Each word gives two features, itself and its pair with the word before.  Runs of punctuation
    are words of their own.  All pairs of a word with itself are one feature, since stammering
    is the same fault whatever the word.
    """
    for _, data, bounds in text_blocks(texts):
        words, ends = word_hashes(data, bounds, fold_case=False, split_marks=True)
        before = np.concatenate([words[:1] * 0, words[:-1]])
        before[ends[:-1][ends[:-1] < len(words)]] = 1
        pairs = np.where(words == before, np.uint64(7), mixed(words + before * np.uint64(3)))
        both = np.empty(2 * len(words), np.int64)
        both[0::2], both[1::2] = words >> np.uint64(64 - bits), pairs >> np.uint64(64 - bits)
        yield both, 2 * ends


def fit(sample: pd.DataFrame, settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Weights of the hashed features; the last one is the intercept."""
    size = (1 << settings.bits) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = []
    for found, ends in features(pa.array(sample["text"], pa.string()), settings.bits):
        for a, b in zip(ends[:-1], ends[1:]):
            at, counts = np.unique(found[a:b], return_counts=True)
            rows.append((np.append(at, size - 1), np.append(counts / np.sqrt(max(b - a, 1)), 1.0)))
    labels = sample["label"].to_numpy()
    # Both classes weigh the same, however the labels are spread.
    weights = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    rng = np.random.default_rng(5)
    for _ in range(max(1, settings.updates // max(len(rows), 1))):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            strength = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
            w[at] = np.where(np.abs(z[at]) <= settings.l1, 0, -(z[at] - np.sign(z[at]) * settings.l1) / strength)
            gradient = (1 / (1 + np.exp(-np.clip(w[at] @ x, -30, 30))) - labels[i]) * x * weights[labels[i]]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha * w[at]
            n[at] += gradient**2
    strength = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    return np.where(np.abs(z) <= settings.l1, 0, -(z - np.sign(z) * settings.l1) / strength).astype(np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Probability of label 1 for each text; a text without words gets that of the intercept."""
    scores = [np.zeros(0)]
    for found, ends in features(texts, int(len(weights) - 1).bit_length() - 1):
        sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
        total = (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(np.maximum(np.diff(ends), 1)) + weights[-1]
        scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return pa.array(np.concatenate(scores))


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``score`` added (or replaced); null and empty texts are scored too."""
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return score_texts(texts, shared.value)

    return docs.withColumn("score", score(F.col(text)))


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = training_texts(docs, read_table(spark, folder, "labels"), "quality", fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit(sample))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
