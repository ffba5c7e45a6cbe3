"""Toxicity by a small bidirectional gated recurrent network with attention pooling.

Every word enters as three numbers: how much more often the word itself, and the character
sequences in it, stand in toxic documents than in others.  The network reads windows of words
in both directions, weighs the words by attention, and the most toxic window is the document's
score.  Everything is trained with numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.labelled import fold, training_texts
from quietfeed.llm.token_hash import mixed, text_blocks, word_hashes
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table

#: Words of a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 32, 24
HIDDEN = 8
INPUTS = 3
BITS = 18
#: Characters (bytes) of a sequence.
GRAM = 4

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word numbers, bounds of the texts, sequence number at each byte, first byte of each word).

    Sequences may begin or end with one space, so that beginnings and ends of words differ from
    their middles; those that reach into another word have the number -1.
    """
    words, ends = word_hashes(data, bounds, split_marks=True)
    padded = np.concatenate([[32], _FOLD[data], np.full(GRAM, 32)]).astype(np.uint64)
    n = len(data) + 1
    code = sum(padded[k : k + n] << np.uint64(8 * k) for k in range(GRAM))
    grams = (mixed(code) >> np.uint64(64 - BITS)).astype(np.int64)
    grams[(padded[1 : n + 1] == 32) | (padded[2 : n + 2] == 32)] = -1
    return (words >> np.uint64(64 - BITS)).astype(np.int64), ends, grams, _word_starts(data, bounds, len(words))


def _word_starts(data: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    marks = np.zeros(256, np.uint8)
    marks[33:127] = [1 if chr(c).isalnum() else 2 for c in range(33, 127)]
    marks[128:] = 1
    marks[[*range(0, 9), *range(14, 32), 127]] = 1
    kinds = marks[data]
    begins = kinds != np.concatenate([[0], kinds[:-1]])
    begins[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(begins & (kinds > 0))
    assert len(starts) == count
    return starts


@dataclass
class Odds:
    """Log-odds of words and character sequences between toxic and other documents."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS, np.float32))
    grams: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1, np.float32))

    @classmethod
    def of(cls, texts: list[str], labels: np.ndarray) -> Odds:
        counts = np.zeros((2, 2, (1 << BITS) + 1))
        for text, label in zip(texts, labels):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _, grams, _ = _keys(data, np.array([0, len(data)]))
            counts[0, label, np.unique(words)] += 1
            counts[1, label, np.unique(grams)] += 1
        sizes = np.bincount(labels, minlength=2)[:, None] + 2
        odds = np.log((counts[:, 1] + 1) / sizes[1]) - np.log((counts[:, 0] + 1) / sizes[0])
        odds[1, -1] = 0  # what -1 points at
        return cls(odds[0, :-1].astype(np.float32), odds[1].astype(np.float32))

    def inputs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(a row of INPUTS numbers for each word, bounds of the texts among the words)."""
        words, ends, grams, starts = _keys(data, bounds)
        if not len(words):
            return np.zeros((0, INPUTS), np.float32), ends
        values = self.grams[grams]
        lengths = np.diff(np.append(starts, len(values)))
        return np.stack([self.words[words], np.maximum.reduceat(values, starts), np.add.reduceat(values, starts) / lengths], 1), ends


def windows(inputs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs by place and window, which places hold a word, text of each window).

    The windows overlap and cover every word; a text without words has one empty window.
    """
    sizes = np.diff(ends)
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends[:-1][text] + number * STRIDE)[None, :] + np.arange(WINDOW)[:, None]
    real = at < ends[1:][text][None, :]
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[np.where(real, at, len(inputs))], real, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, under attention pooling."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"att": random(2 * HIDDEN), "out": random(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"W{side}": random(INPUTS, 3 * HIDDEN), f"U{side}": random(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, x: np.ndarray, side: str, cache: list | None) -> np.ndarray:
        """Hidden states at each place, for x in reading order."""
        W, U, c = self.p[f"W{side}"], self.p[f"U{side}"], self.p[f"c{side}"]
        h, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            given, own = x[t] @ W + c, h @ U
            gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if cache is not None:
                cache.append((h, z, r, new, own[:, 2 * HIDDEN :]))
            h = h + z * (new - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, caches: dict | None = None) -> np.ndarray:
        """Probability that each window is toxic."""
        kept = {"f": None, "b": None} if caches is None else caches
        states = np.concatenate([self._read(x, "f", kept["f"]), self._read(x[::-1], "b", kept["b"])[::-1]], 2)
        weight = np.where(real, np.exp(np.clip(states @ self.p["att"], -30, 30)), 1e-9)
        weight = weight / weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if caches is not None:
            caches |= {"states": states, "weight": weight, "pooled": pooled}
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"][0])

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by back-propagation through time."""
        caches: dict = {"f": [], "b": []}
        error = (self.forward(x, real, caches) - y) / len(y)
        states, weight, pooled = caches["states"], caches["weight"], caches["pooled"]
        g = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
        to_pooled = error[:, None] * self.p["out"]
        by_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_logit = weight * (by_weight - (weight * by_weight).sum(0)) * real
        g["att"] = np.einsum("tn,tnh->h", to_logit, states)
        to_states = weight[:, :, None] * to_pooled + to_logit[:, :, None] * self.p["att"]
        for side, seen, to in (("f", x, to_states[:, :, :HIDDEN]), ("b", x[::-1], to_states[::-1, :, HIDDEN:])):
            U = self.p[f"U{side}"]
            gW, gU, gc = np.zeros_like(self.p[f"W{side}"]), np.zeros_like(U), np.zeros(3 * HIDDEN, np.float32)
            later = np.zeros_like(to[0])
            for t in range(len(seen) - 1, -1, -1):
                h, z, r, new, own = caches[side][t]
                d = to[t] + later
                d_new = d * z * (1 - new**2)
                given = np.concatenate([d * (new - h) * z * (1 - z), d_new * own * r * (1 - r), d_new], 1)
                hidden = np.concatenate([given[:, : 2 * HIDDEN], d_new * r], 1)
                gW += seen[t].T @ given
                gU += h.T @ hidden
                gc += given.sum(0)
                later = d * (1 - z) + hidden @ U.T
            g |= {f"W{side}": gW, f"U{side}": gU, f"c{side}": gc}
        return g


@dataclass
class ToxicityModel:
    odds: Odds
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text: that of its most toxic window."""
        scores = [np.zeros(0)]
        for _, data, bounds in text_blocks(texts, 1 << 19):
            x, real, text = windows(*self.odds.inputs(data, bounds))
            best = np.zeros(len(bounds) - 1)
            for at in range(0, len(text), 4096):
                part = slice(at, at + 4096)
                np.maximum.at(best, text[part], self.network.forward(x[:, part], real[:, part]))
            scores.append(best)
        return np.concatenate(scores)


def fit(sample: pd.DataFrame, steps: int = 500, batch: int = 128, rate: float = 0.01) -> ToxicityModel:
    """Train on documents' labels.

    A toxic document's label holds for one of its windows at least, so in each pass the one that
    the network finds most toxic stands for it; other documents are represented by their two most
    suspicious windows.  The log-odds that a document is trained with come from the other half of
    the sample, else its own rare words would give its label away.
    """
    sample = sample[sample["text"].str.len() > 0]
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy(np.int64)
    half = sample.groupby("label").cumcount().to_numpy() % 2  # of each class
    xs, reals, owners = [], [], []
    for part in (0, 1):
        odds = Odds.of([t for t, h in zip(texts, half) if h != part], labels[half != part])
        for i in np.flatnonzero(half == part):
            data = np.frombuffer(texts[i].encode(), np.uint8)
            x, real, _ = windows(*odds.inputs(data, np.array([0, len(data)])))
            # The most suspicious windows by the sum of the words' inputs; the rest teach little.
            top = np.argsort(-x.max(0).sum(1), kind="stable")[:4]
            xs.append(x[:, top])
            reals.append(real[:, top])
            owners.append(np.full(len(top), i))
    network = Network()
    if not len(texts):
        return ToxicityModel(Odds(), network)
    x, real, owner = np.concatenate(xs, 1), np.concatenate(reals, 1), np.concatenate(owners)
    rng, step, epoch = np.random.default_rng(11), 0, 0
    first, second = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    while step < steps:
        rank = -network.forward(x, real) if epoch else -x.max(0).sum(1)
        order = np.lexsort((rank, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = rng.permutation(order[place <= np.where(labels[owner[order]] == 1, 0, 1)])
        for at in range(0, len(chosen), batch):
            rows, step = chosen[at : at + batch], step + 1
            for name, g in network.gradients(x[:, rows], real[:, rows], labels[owner[rows]]).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g**2
                change = rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                network.p[name] = (network.p[name] - change).astype(np.float32)
        epoch += 1
    return ToxicityModel(Odds.of(texts, labels), network)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``score`` added (or replaced); null and empty texts are scored too."""
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast((vars(model.odds), model.network.p))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds, weights = shared.value
        network = Network()
        network.p = weights
        return pa.array(ToxicityModel(Odds(**odds), network).score(texts))

    return docs.withColumn("score", score(F.col(text)))


def classified_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labelled ones is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = training_texts(docs, read_table(spark, folder, "labels"), "toxic", fold("doc_id", 3) != 1)
    scored = score_toxicity(docs, fit(sample))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
