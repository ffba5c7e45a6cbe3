"""Quality rules with a verdict on each host.

Every document is measured, the share of failing documents is estimated for its
host, and the host's standing sets the limits that the document is held to.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.llm.words import SPACES, bind, word_array
from quietfeed.sources.tables import read_table

#: Words of a window whose repetition counts.
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """min_words and max_repeat_percent reject a document on any host.  Symbols a
    word and the share of repeated lines have a wide limit, and a strict one for
    hosts that fail unusually often: their estimated share of failing documents is
    above ``max_host_rate``, or above the mean by more than ``host_spreads`` times the
    standard deviation among hosts and of the estimate itself."""

    min_words: int = 10
    max_repeat_percent: int = 20
    symbols_per_word: float = 1.0
    strict_symbols_per_word: float = 0.1
    repeated_lines: float = 0.9
    strict_repeated_lines: float = 0.3
    max_host_rate: float = 0.5
    host_spreads: float = 3.0


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found at least twice."""

    def covered(starts: Column) -> Column:
        # A window adds its five words, less those that the window before it has covered.
        added = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), s - F.get(starts, i - 1)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(bind(ordered, starts), covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(windows, count))


def text_facts(text: Column) -> Column:
    """Struct of the counts that the rules use; all 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(word_array(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeat_words(words).cast("long").alias("n_repeat_words")))
    line_counts = bind(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    return F.struct(
        counts.alias("words"),
        line_counts.alias("lines"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )


def _breaks(symbols: float, lines: float) -> Column:
    return (F.col("n_symbols") > symbols * F.col("n_words")) | (F.col("n_dup_lines") > lines * F.col("n_lines"))


def _host_rates(measured: DataFrame, limits: QualityLimits) -> DataFrame:
    """Per host the share of failing documents, drawn towards the share usual among hosts, and whether it stands out.

    The beta prior is fitted to the hosts' own rates by their mean and variance, so a
    host with few documents is judged mostly by what is usual.
    """
    hosts = stored(measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")),
                   "host-failures")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts")).first()
    if not total["n"]:
        return hosts.select("host", F.lit(0.0).alias("host_rate"), F.lit(False).alias("unreliable"))
    mean = total["bad"] / total["n"]
    spread = hosts.agg((F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2)) / total["n"]).alias("v")).first()["v"]
    # What chance alone would spread the rates by is not a difference between hosts.
    between = max(spread - mean * (1 - mean) * total["hosts"] / total["n"], 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    rated = hosts.select("host", "n", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    rate = F.col("host_rate")
    unsure = F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    unusual = rate - mean > limits.host_spreads * F.greatest(unsure, F.lit(math.sqrt(between)))
    return rated.select("host", "host_rate", ((rate > limits.max_host_rate) | unusual).alias("unreliable"))


def judge_documents(docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text", host: str = "source",
                    limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Measure and judge every document; nothing is left out.

    Returns the columns ``row`` (struct of the input columns named by ``carry``, all by
    default, so that no name can clash) and ``quality`` (struct of n_words, word_chars,
    n_symbols, n_lines, n_dup_lines, n_repeat_words, base_failed, host_rate, kept).

    A null or empty text has no words and fails.  Documents without a host form one host
    of their own.  Repeated rows are judged alike.  An empty table gives an empty one.
    """
    measured = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row"),
                           F.col(host).cast("string").alias("host"), text_facts(F.col(text)).alias("f"))
    measured = measured.select("row", "host", "f.words.*", "f.lines.*", "f.word_chars", "f.n_symbols")
    measured = measured.withColumn("base_failed", (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    measured = measured.withColumn(
        "failed", F.col("base_failed") | _breaks(limits.strict_symbols_per_word, limits.strict_repeated_lines))
    measured = stored(measured, "document-facts")
    rates = stored(_host_rates(measured, limits), "host-rates")
    strict = F.col("unreliable") & F.col("failed")
    wide = _breaks(limits.symbols_per_word, limits.repeated_lines)
    judged = measured.join(rates.withColumnRenamed("host", "rated"), F.col("host").eqNullSafe(F.col("rated")), "left")
    return judged.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate",
        (~(F.col("base_failed") | strict | wide)).alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and verdict of every document of the ``documents`` table."""
    judged = judge_documents(read_table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")])
