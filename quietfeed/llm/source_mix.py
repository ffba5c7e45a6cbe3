"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quietfeed.llm.storage import stored
from quietfeed.llm.words import word_count
from quietfeed.sources.tables import read_table

#: Bits of the draw below those that name its bucket; there are 1,024 buckets.
BUCKET_SHIFT = 54


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    All sizes together are shared out by weight; no source gets more than
    ``max_epochs`` times its size, and what it can't take is shared among the others
    by weight until none is above.  All free sources stand at one level (words for a
    weight of 1), so each round needs two sums, whatever the number of sources.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        capped = cap <= level * F.col("weight")
        sums = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(capped, cap).otherwise(0.0)).alias("full"),
                           F.sum(F.when(capped, 0).otherwise(F.col("weight"))).alias("free")).first()
        if not sums["total"] or not sums["free"]:
            break
        raised = (sums["total"] - sums["full"]) / sums["free"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, level * F.col("weight")).cast("double"))


def _same_source(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of whole repetitions and the draw up to which documents
    are taken once more.

    Documents are taken in the order of their seeded draw until the fraction is
    reached.  The order is walked by bucket totals first, and then inside the one
    bucket per source in which the fraction ends.
    """
    plan = targets.where("source_size > 0").select(
        F.col("source").alias("of"), F.floor(F.col("target") / F.col("source_size")).alias("whole"),
        (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).alias("rest"))
    bucket = F.shiftright("draw", BUCKET_SHIFT).alias("bucket")
    totals = sized.groupBy("source", bucket).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ends = totals.join(plan, _same_source("source", "of")).where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    ends = stored(ends.select("of", "bucket", "before", "rest"), "mix-buckets")
    inside = sized.withColumn("part", bucket).join(ends, _same_source("source", "of") & (F.col("part") == F.col("bucket")))
    inside = inside.groupBy("of", "bucket", "before", "rest", "draw").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("of", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("words").over(upto), F.lit(0)) + F.col("words") / 2
    last = inside.withColumn("taken", middle <= F.col("rest")).groupBy("of", "bucket").agg(
        F.max(F.when(F.col("taken"), F.col("draw"))).alias("last_draw"))
    last = last.withColumnRenamed("of", "cut_source")
    return plan.join(last, _same_source("of", "cut_source"), "left").select("of", "whole", "bucket", "last_draw")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, carry: Sequence[str] | None = None,
                ident: str = "doc_id", text: str = "text", source: str = "source", max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``weights`` has the columns source and weight; a source without a weight gets none
    of the mix.  Without ``weights`` the sources, ordered by code point with null last,
    weigh 1, 2, 3, repeating.  A document's size is its number of words.

    Returns ``row`` (struct of the columns named by ``carry``, all by default) and
    ``mix`` (struct of size, source_size, target, copies).  Each source's words come
    within half a document of its target, and reruns agree.  Null and empty texts have
    size 0 and their copies add no words; a null source is a source of its own; repeated
    rows are drawn together.
    """
    names = docs.columns if carry is None else carry
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"), F.xxhash64(F.lit(seed), F.col(ident), F.col(text)).alias("draw"))
    sized = stored(sized, "mix-sizes")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-source-sizes")
    if weights is None:
        weights = ranked(sizes.select("source"), "source").select("source", (F.col("rank") % 3 + 1).alias("weight"))
    weights = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.join(weights, _same_source("source", "weighed"), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    targets = stored(fill_targets(stored(sources, "mix-weights"), max_epochs), "mix-targets")
    cuts = stored(_cuts(sized, targets), "mix-cuts")
    plan = stored(targets.join(cuts, _same_source("source", "of"), "left").drop("weight", "of")
                  .withColumnRenamed("source", "planned"), "mix-plan")
    part = F.shiftright("draw", BUCKET_SHIFT)
    once_more = (part < F.col("bucket")) | ((part == F.col("bucket")) & (F.col("draw") <= F.col("last_draw")))
    copies = F.coalesce("whole", F.lit(0)) + F.coalesce(once_more, F.lit(False)).cast("int")
    return sized.join(plan, _same_source("source", "planned"), "left").select("row", F.struct(
        "size", "source_size", "target", copies.cast("int").alias("copies")).alias("mix"))


def ranked(df: DataFrame, by: str) -> DataFrame:
    """Add ``rank``, counted from 0, in the order of the column ``by``, null last.

    The sort deals ranges to tasks; only the row count of each range meets in one place.
    """
    placed = stored(df.orderBy(F.col(by).asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()), "ranks")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    counts = placed.groupBy("range").count()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("range"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "range").withColumn("rank", rank).drop("place", "range", "start")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    mixed = mix_sources(read_table(spark, folder, "documents"), carry=["doc_id"])
    return mixed.select("row.doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")
