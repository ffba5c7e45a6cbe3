"""Benchmark items that turn up in documents, found by spaced seeds.

A spaced seed is a mask over neighbouring words of which only the marked ones are
hashed, so a changed word under an unmarked place does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.llm.words import bind
from quietfeed.sources.tables import read_table

#: Marked places of each mask; all masks start and end with a marked place.
MASKS = ("11101001", "11010011", "10110101")
#: Up to this many seeds (about 100 MB) the benchmark's seeds are copied to every task.
BROADCAST_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, ident: str, text: str) -> DataFrame:
    """(ident, at, seed): for each word position and mask, the hash of the marked words."""
    span = len(MASKS[0])
    # The text's words side by side with those 1, 2, ... places on: the masks then are plain columns.
    shifted = bind(F.transform(plain_words(F.col(text)), lambda w: F.xxhash64(w)), lambda h: F.arrays_zip(
        *[(F.slice(h, k + 1, F.size(h)) if k else h).alias(f"w{k}") for k in range(span)]))
    placed = df.select(F.col(ident), F.posexplode(shifted).alias("at", "w"))
    placed = placed.where(F.col("w").getField(f"w{span - 1}").isNotNull())
    seeds = [F.xxhash64(F.lit(n), *[F.col("w").getField(f"w{k}") for k, c in enumerate(mask) if c == "1"]) for n, mask in enumerate(MASKS)]
    return placed.select(ident, "at", F.explode(F.array(*seeds)).alias("seed"))


def _overlap(beside: Column) -> Column:
    """The most by which equal words (not null) outnumber the others in any stretch."""
    def step(done: Column, place: Column) -> Column:
        here = F.greatest(done["here"] + F.when(place.isNull(), -1).otherwise(1), F.lit(0))
        return F.struct(here.alias("here"), F.greatest(done["best"], here).alias("best"))

    return F.aggregate(beside, F.struct(F.lit(0).alias("here"), F.lit(0).alias("best")), step, lambda done: done["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, ident: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", min_share: float = 0.6, min_overlap: int = 13) -> DataFrame:
    """(ident, item, n_words, n_matched, share): the benchmark items that documents contain or quote.

    Equal seeds line a document up with an item; then all words of the item are compared
    with those of the document beside them.  An item counts as leaked when at least
    ``min_share`` of its words are found, over all alignments of the two.  Substituted words
    lower the share only by themselves.  However long the item, a quotation of a part of it
    is a leak too: a stretch of one alignment with at least ``min_overlap`` more equal words
    than substituted ones.

    Letter case and punctuation don't matter.  Items shorter than eight words can't be told
    from chance and are never found; null and empty texts contain nothing.  Repeated rows of
    either table give the same pair once.
    """
    pairs = docs.select(F.col(ident).alias("doc"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    index = stored(_seeds(items, "item", "text").withColumnsRenamed({"at": "item_at", "seed": "item_seed"}).distinct(), "benchmark-seeds")
    if index.count() <= BROADCAST_SEEDS:
        index = F.broadcast(index)
    hits = _seeds(pairs, "doc", "text").join(index, F.col("seed") == F.col("item_seed"))
    hits = stored(hits.select("doc", "item", (F.col("at") - F.col("item_at")).alias("offset")).distinct(), "seed-hits")

    hit_docs = stored(hits.select(F.col("doc").alias("hit")).distinct(), "hit-documents")
    texts = pairs.join(hit_docs, F.col("doc").eqNullSafe(F.col("hit")), "left_semi").select("doc", plain_words(F.col("text")).alias("words"))
    item_words = stored(items.select(F.col("item").alias("of"), plain_words(F.col("text")).alias("item_words")).distinct(), "benchmark-words")
    aligned = hits.join(item_words, F.col("item").eqNullSafe(F.col("of"))).join(
        texts.withColumnRenamed("doc", "read"), F.col("doc").eqNullSafe(F.col("read")))
    # Places of the item whose word stands at the same place of the document.
    beside = F.transform("item_words", lambda w, i: F.when(
        (F.col("offset") + i >= 0) & (F.get("words", F.col("offset") + i) == w), i))
    found = aligned.select("doc", "item", F.size("item_words").alias("n_words"), bind(beside, lambda b: F.struct(
        F.filter(b, lambda i: i.isNotNull()).alias("places"), _overlap(b).alias("overlap"))).alias("m"))
    found = found.select("doc", "item", "n_words", "m.overlap", F.explode("m.places").alias("place"))
    matched = found.groupBy("doc", "item", "n_words").agg(F.count_distinct("place").alias("n_matched"), F.max("overlap").alias("overlap"))
    share = F.col("n_matched") / F.col("n_words")
    return matched.where((share >= min_share) | (F.col("overlap") >= min_overlap)).select(F.col("doc").alias(ident), F.col("item").alias(item), "n_words", "n_matched", share.alias("share"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
