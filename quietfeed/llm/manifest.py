"""Merkle manifest of a table: one hash for the whole of it, and a proof for every row.

The rows of each source form a tree.  Every 16 neighbours are hashed into one node, level by level,
and the sources' own hashes form a tree in the same way.  A level is one aggregate that spreads each
node's children over 16 slots; the slots together give the node's hash, and all but a child's own
slot are what proves that child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.sources.tables import read_table

#: Children of a node.
FANOUT = 16

_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: each as its byte count, a colon and its text, a null as ``-``."""
    def encoded(value: Column) -> Column:
        shown = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, values)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def siblings(path: Column) -> Column:
    """Digests along a path, from left to right and from the row to the root, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, a node's place in its ``tree`` from 0 on, and ``size``, the tree's number of nodes.

    A large tree is spread over many partitions, whose counts give each its first number.
    """
    nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of the id number the partitions.
    nodes = stored(nodes.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "sorted-nodes")
    tree = Window.partitionBy("tree")
    parts = nodes.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")), "tree-parts")
    return nodes.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, at, size, digest and more), and the trees' tops (tree, height, digest)."""
    place = ["tree", "at", "size"]
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")
    left = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while left > 1:
        node = F.struct(*[c for c in nodes.columns if c not in place])
        slots = [F.first(F.when(F.col("at") % FANOUT == k, node), ignorenulls=True).alias(s) for k, s in enumerate(_SLOTS)]
        level = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
        digest = F.sha2(F.concat_ws("", *[F.col(s)["digest"] for s in _SLOTS]), 256)
        levels.append(stored(level.withColumn("digest", digest), "tree-level"))
        nodes = levels[-1].select(*place, "digest")
        tops = tops.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "digest"))
        left = -(-left // FANOUT)
    return levels, tops


def _with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes below all ``levels``, each with the columns of its tree's top (tree, height, path and more).

    Paths grow from the top down, so only the last step handles as many rows as the table has.
    """
    carried = [c for c in tops.columns if c not in ("tree", "height", "path")]
    own = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    above = None
    for height in range(len(levels), 0, -1):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "path", *carried)
        above = here if above is None else above.union(here)
        digests = F.filter(F.array(*[F.col(s)["digest"] for s in _SLOTS]), lambda d: d.isNotNull())
        below = levels[height - 1].drop("digest").join(above, ["tree", "at"]).withColumn("digests", digests)
        below = below.select("tree", "at", "path", *carried, "digests", F.posexplode(F.array(*_SLOTS)).alias("slot", "node")).where("node is not null")
        step = F.struct(F.array_join(F.slice("digests", 1, F.col("slot")), "").alias("before"),
                        F.array_join(F.slice("digests", F.col("slot") + 2, FANOUT), "").alias("after"))
        above = below.select("tree", (F.col("at") * FANOUT + F.col("slot")).alias("at"), F.concat(F.array(step), "path").alias("path"),
                             *carried, *([F.col("node")[c].alias(c) for c in own] if height == 1 else []))
    lone = nodes.where("size = 1").join(tops.where("height = 0"), "tree").select(*own, "path", *carried)
    return lone if above is None else above.select(*own, "path", *carried).union(lone)


def build_manifest(rows: DataFrame) -> DataFrame:
    """(digest, item, path, subroot, root) for every row of ``rows`` (source, digest, item).

    ``item`` is a struct that goes with the row; its first field orders the rows of a source, and
    equal ones are ordered by digest.  ``subroot`` is the source's hash, and ``root`` that of the
    table, over the sources in byte order with null first.  ``path`` holds for each level
    the digests before and after the row's own branch.  Repeated rows are leaves of their own.
    """
    order = rows.schema["item"].dataType.fieldNames()[0]
    # A mark before the name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), "digest", "item", F.col("item")[order].alias("order")), "row-digests")
    leaves = stored(_numbered(leaves, ["order", "digest"]).drop("order"), "leaves")
    levels, tops = _grown(leaves)
    tops = stored(_numbered(tops.select(F.lit("").alias("tree"), F.struct("tree", "height").alias("top"), "digest"), ["top"]), "source-tops")
    top_levels, root = _grown(tops)
    root = root.select("tree", "height", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    sources = stored(_with_paths(tops, top_levels, root).select("top.*", "path", F.col("digest").alias("subroot"), "root"), "source-paths")
    return _with_paths(leaves, levels, sources)


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the ``documents`` table, and a test that it notices changes.

    A fifth of the documents, chosen by a checksum of their ids, are presented with A-Z in lower case.  Each
    presented document is hashed again and led along its path: ``verified`` tells whether it still
    reaches the root.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_digest(*map(F.col, COLUMNS))
    presented = F.when(changed, row_digest(*map(F.col, COLUMNS[:-1]), lowered))
    rows = build_manifest(docs.select("source", leaf.alias("digest"), F.struct("doc_id", presented.alias("presented")).alias("item")))
    rows = rows.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                       folded(F.coalesce("item.presented", "digest"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
