"""What each of several filters removes, alone, in every order and on average.

A set of filters removes the documents that fail any of them.  The removals of all sets say what
each filter does at any place of any order, and give its Shapley value: its mean share over all orders.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.llm.words import word_array
from quietfeed.sources.tables import read_table


def _solved(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solutions of linear equations; each row holds its coefficients, then its right-hand sides."""
    size = len(rows)
    for k in range(size):
        pivot = next(r for r in range(k, size) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(size):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[size:] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, how the removals of all 2^n sets add up to n! times its Shapley value.

    Shapley values are the additive shares that fit the removals of all sets best, by least squares
    with the Shapley kernel's weights, among those that add up to the removals of all filters.
    The normal equations, with that condition as their last row, are solved in fractions, once for
    all right-hand sides: a column for each set.
    """
    everything = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + (1 << n)) for _ in range(n + 1)]
    for chosen in range(1, everything):
        size = chosen.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if chosen >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][n + 1 + chosen] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everything] = Fraction(1)
    return [[int(x * factorial(n)) for x in row] for row in _solved(rows)[:n]]


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` maps one-letter names to conditions that a failing row meets, null counting as not
    met.  ``lost`` maps names of result columns to conditions; each such column counts the rows
    removed in that step that meet it.  The other columns are ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail the step's filter, but were removed earlier), ``unique_fails`` (fail
    that filter only) and ``shapley`` (what the filter removes, summed over all orders).  A null
    part is the empty one.  At most seven filters, since the orders grow with the factorial.
    """
    names = list(filters)
    if len(names) > 7:
        raise ValueError("at most seven filters can be audited")
    everything = (1 << len(names)) - 1
    fails = sum((F.when(met, 1 << k).otherwise(0) for k, met in enumerate(filters.values())), F.lit(0))
    counts = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), fails.alias("fails"),
                         *[F.when(met, 1).otherwise(0).alias(name) for name, met in lost.items()])
    counts = counts.groupBy("part", "fails").agg(F.count("*").alias("removed"), *[F.sum(name).alias(name) for name in lost])

    # For each part an array with the removals of every set of filters; a set's bits are its place.
    measures = ["removed", *lost]
    sets = counts.withColumn("chosen", F.explode(F.sequence(F.lit(0), F.lit(everything))))
    hit = F.col("fails").bitwiseAND(F.col("chosen")) != 0
    sets = sets.groupBy("part", "chosen").agg(F.sum("removed").alias("rows"), *[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in measures])
    tables = sets.groupBy("part").agg(F.max("rows").alias("rows"), F.sort_array(F.collect_list(F.struct("chosen", *measures))).alias("sets"))

    def total(weights: list[int]) -> Column:
        return sum((F.col("sets")[s]["removed"] * w for s, w in enumerate(weights) if w), F.lit(0).cast("long"))

    shares = tables.withColumn("shares", F.array(*map(total, shapley_weights(len(names)))))
    orders = shares.withColumn("filter_order", F.explode(F.lit(["".join(order) for order in permutations(names)])))
    steps = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    places = F.transform(F.split("filter_order", ""), lambda name: F.array_position(F.lit(names), name).cast("int") - 1)
    steps = steps.withColumn("places", places).withColumn("own", F.col("places")[F.col("step") - 1])
    earlier = F.aggregate(F.slice("places", 1, F.col("step") - 1), F.lit(0), lambda bits, k: bits + F.call_function("shiftleft", F.lit(1), k))
    steps = steps.withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("own"))).withColumn("earlier", earlier)
    before, after = F.col("sets")[F.col("earlier")], F.col("sets")[F.col("earlier") + F.col("bit")]
    alone, others = F.col("sets")[F.col("bit")], F.col("sets")[F.lit(everything) - F.col("bit")]
    removed = after["removed"] - before["removed"]
    return steps.select(
        "part", "filter_order", "step", (F.col("rows") - after["removed"]).alias("kept"), removed.alias("removed"),
        (alone["removed"] - removed).alias("redundant"), (F.col("sets")[everything]["removed"] - others["removed"]).alias("unique_fails"),
        *[(after[name] - before[name]).alias(name) for name in lost], F.col("shares")[F.col("own")].alias("shapley"))


def text_failures(text: Column) -> dict[str, Column]:
    """Four conditions on a text: few words, much repetition, many capitals, marks of code or tables."""
    text = F.coalesce(text, F.lit(""))
    words = word_array(text)
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters on the ``documents`` table interact, for each source.

    Beside the four conditions on texts, E is an exact copy of a document with a smaller id.  Rows
    without an id are no copies.  ``good_lost`` and ``toxic_lost`` count removed documents that
    ``labels`` marks.
    """
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                       *[met.alias(name) for name, met in text_failures(F.col("text")).items()])
    rows = stored(rows, "failed-filters")
    # Joined by id as well, so that thousands of copies of one text don't meet in one task.
    firsts = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(firsts, ["digest", "doc_id"], "left").join(labels, "doc_id", "left")
    filters = {name: F.col(name) for name in "ABCD"} | {"E": F.col("doc_id").isNotNull() & F.col("first").isNull()}
    return audit_filters(rows, filters, F.col("source"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
