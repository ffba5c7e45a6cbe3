"""Documents whose SimHash fingerprints differ in at most two bits.

A fingerprint is cut into four blocks of 16 bits.  Two differing bits touch at most two blocks, so
close fingerprints agree in at least two others.  Fingerprints are joined on every pair of blocks,
and the pairs found are verified by their Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quietfeed.llm.components import connected
from quietfeed.llm.storage import stored
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table

#: Words of a shingle.
SHINGLE = 3
#: Seed of the shingles' XXH64 hashes.
SEED = 42
#: Fingerprints that differ in no more bits are linked.
DISTANCE = 2
#: Blocks that more different fingerprints share are searched by neighbours instead of pairs.
CROWDED = 200

BLOCKS = [0xFFFF << shift for shift in range(0, 64, 16)]


def _signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: bytes) -> int:
    """SimHash of a text, as a signed 64-bit number.

    Every run of three words (A-Z in lower case) votes with the bits of its hash, repeated runs
    repeatedly; a bit is set when more than half of the votes are.  A text with fewer words is one
    run, and one without any gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    total = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        part = words[at : at + (1 << 16) + size - 1]
        runs = map(b" ".join, zip(*[part[k:] for k in range(size)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()], pa.int64())


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_fingerprints(known: DataFrame) -> DataFrame:
    """(a, b) links over the distinct longs of column ``fingerprint``.

    Fingerprints at most two bits apart are connected, directly or through links between others.

    Blocks that many fingerprints share, as those of a text with thousands of versions do, would
    need a comparison of every pair.  Their members are linked through their neighbours instead:
    two fingerprints are at most two bits apart exactly if some number is at most one bit away
    from both.  No more than 65 numbers are that close to another, so these groups stay small.
    """
    pairs = [_signed(x | y) for x, y in combinations(BLOCKS, 2)]
    blocks = known.select("fingerprint", F.explode(F.lit(pairs)).alias("mask"))
    blocks = blocks.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = ["mask", "block"]
    crowded = stored(blocks.groupBy(*shared).count().where(F.col("count") > CROWDED).select(*shared), "crowded-blocks")

    few = blocks.join(crowded, shared, "left_anti")
    links = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), shared)
    links = links.where((F.col("a") < F.col("b")) & (_distance("a", "b") <= DISTANCE)).select("a", "b")

    many = blocks.join(crowded, shared, "left_semi").select("fingerprint").distinct()
    flips = [0, *(_signed(1 << bit) for bit in range(64))]
    near = many.select("fingerprint", F.explode(F.lit(flips)).alias("flip"))
    near = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("around"))
    around = near.where(F.size("around") > 1).select(F.get("around", F.lit(0)).alias("a"), F.explode("around").alias("b"))
    return links.union(around.where("a != b")).distinct()


def simhash_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """(ident, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is a long.  Documents are linked when their fingerprints differ in at most
    two bits, and ``component_id`` is the smallest id that links lead to.  Texts without words,
    null or not, have fingerprint 0 and are linked like any other.  Repeated rows stay, each with
    its own fingerprint.  Ids are integers; a row without one gets a component only from linked
    rows that have an id.
    """
    ship_code()
    rows = docs.select(F.col(ident).cast("long").alias("doc"), _fingerprints(F.col(text)).alias("fingerprint"))
    rows = stored(rows, "fingerprints")
    known = stored(rows.groupBy("fingerprint").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    components = connected(close_fingerprints(known.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = known.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(named, "fingerprint-components")
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return rows.join(named, "fingerprint").select(F.col("doc").alias(ident), "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by fingerprint, which is shown as 16 hex digits."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
