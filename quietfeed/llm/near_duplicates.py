"""Documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Candidates come from a partition of the shingle universe.  Two sets that similar differ in
at most a ninth of their joint size, d shingles.  Where the universe is dealt into m segments by hash, at least m - d of them hold the
same shingles of both.  Each document writes signatures of segments or sets of segments, and
documents with an equal signature are compared: first by a small sketch that can only rule pairs
out, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.components import connected
from quietfeed.llm.storage import stored
from quietfeed.llm.token_hash import joined_hashes, mixed, text_blocks, word_hashes
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table

#: Words of a shingle.
SHINGLE = 5
#: Similarity, as a fraction.
NUMERATOR, DENOMINATOR = 8, 10
#: Sets with a size in one band, or in neighbouring ones, can be similar; each band starts 1.25 times higher.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(-(-BANDS[-1] * 5 // 4))


#: Up to seven differences, the number of segments for each; the signatures are those of all
#: segments but as many as there are differences, so at most 126.
SMALL = {1: 4, 2: 6, 3: 7, 4: 8, 5: 9, 6: 9, 7: 10}


@dataclass(frozen=True)
class Allocation:
    """How a size band spends its signatures.

    ``segments`` parts of the universe, of which the first ``indexed`` are written, and at least
    ``needed`` must be compared.  ``left_out`` is 0 for a signature per segment; else each
    signature covers all segments but so many.
    """

    segments: int
    indexed: int
    needed: int
    left_out: int


def allocation(band: int) -> Allocation:
    """The cheapest way to cover the differences that a band allows.

    Small sets get neighbourhoods: signatures of nearly the whole set, with the segments that may
    differ deleted.  Their number grows too fast for larger sets, which get one signature for each
    segment; a quarter more than needed leaves room to pass over common ones.  Differences fall on
    segments at random, so each segment of a similar pair is equal with a probability over 1/e.  Of
    64 segments none is equal in 1 of 10^12 such pairs, which is no more than chance equality of
    hashes, so no more than 80 are written.
    """
    differences = 2 * (BANDS[band + 1] - 1) // 9
    if differences in SMALL:
        return Allocation(SMALL[differences], SMALL[differences], SMALL[differences], differences)
    segments = (differences + 1) * 5 // 4
    return Allocation(segments, min(segments, 80), min(differences + 1, 64), 0)


def _subsets(segments: int, left_out: int) -> np.ndarray:
    """A row for each choice of segments, 1 for those that stay."""
    chosen = np.ones((comb(segments, left_out), segments), np.uint64)
    for row, gone in enumerate(combinations(range(segments), left_out)):
        chosen[row, list(gone)] = 0
    return chosen


SUBSETS = {left_out: _subsets(segments, left_out) for left_out, segments in SMALL.items()}


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles."""
    for _, data, bounds in text_blocks(texts):
        words, ends = word_hashes(data, bounds)
        shingles = joined_hashes(words, SHINGLE)
        for a, b in zip(ends[:-1], ends[1:]):
            size = min(SHINGLE, b - a)
            yield np.unique(shingles[a : b - SHINGLE + 1]) if size == SHINGLE else joined_hashes(words[a:b], size) if size else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64))[0].astype(np.int64))


def signatures(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """(signatures, 2 * number of signatures to spare + number of the scheme), for the set's own band and the next."""
    own = int(np.searchsorted(BANDS, len(shingles), "right")) - 1
    for scheme, band in enumerate((own, own + 1)):
        plan = allocation(band)
        if BANDS[band + 1] <= 5:
            continue  # so small that only equal sets are similar
        salt = np.uint64(band * 0x1000193 + 1)
        segment = (mixed(shingles + salt) >> np.uint64(32)).astype(np.int64) % plan.segments
        inside = segment < plan.indexed
        members, segment = mixed(shingles[inside] ^ salt), segment[inside]
        totals = np.zeros(plan.indexed, np.uint64)
        np.add.at(totals, segment, members)
        names = mixed(np.arange(plan.indexed, dtype=np.uint64) + (salt << np.uint64(32)))
        if plan.left_out:
            chosen = SUBSETS[plan.left_out]
            yield mixed(chosen @ totals + mixed(np.arange(len(chosen), dtype=np.uint64) + (salt << np.uint64(32)))), scheme
            continue
        filled = np.bincount(segment, minlength=plan.indexed) > 0
        # Empty segments say little; they are passed over where enough others are left.
        kept = filled if filled.sum() >= plan.needed else np.ones(plan.indexed, bool)
        yield mixed(totals + names)[kept], 2 * int(kept.sum() - plan.needed) + scheme


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                                          pa.array([k for _, k in found], pa.int64())], ["doc", "n_shingles", "set_key"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, set_key, spare) of every distinct set of a batch."""
    def rows(parts: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        sizes = [len(p[0]) for p in parts]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)), pa.array(np.repeat(np.array([p[1] for p in parts], np.int64), sizes)),
            pa.array(np.repeat(np.array([p[2] for p in parts], np.int32), sizes))], ["signature", "set_key", "spare"])

    for batch in batches:
        seen, parts = set(), []
        for shingles in shingle_sets(batch.column(0)):
            if len(shingles) and (key := set_key(shingles)) not in seen:
                seen.add(key)
                parts += [(s, key, spare) for s, spare in signatures(shingles)]
            if len(parts) > 2000:
                yield rows(parts)
                parts = []
        if parts:
            yield rows(parts)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and set, one for each set whose signature another set has too.

    Only the last row of a batch is held back, however many rows share a signature.
    """
    held, held_shared = None, False
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        signature, key = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        same = signature[1:] == signature[:-1]
        changed = key[1:] != key[:-1]
        run = np.concatenate([[0], np.cumsum(~same)])
        shared = np.bincount(run[1:][same & changed], minlength=run[-1] + 1) > 0
        shared[0] |= held_shared
        # The last row of each set stands for it; that of the batch waits for what follows.
        final = np.append(~same | changed, False)
        yield batch.filter(pa.array(final & shared[run]))
        held, held_shared = batch.slice(batch.num_rows - 1), bool(shared[-1])
    if held_shared:
        yield held


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 256 bins, at most 255.

    The bins' differences add up to no more than the sets' own difference.
    """
    return np.minimum(np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = list(shingle_sets(part.column(1)))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.binary(256)).cast(pa.binary()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc", "size", "sketch", "shingles"])


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)


def _candidates(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """(a, b) pairs of different components in a signature's group that the sketches allow.

    ``every`` gives all of them, else each member is paired with the nearest one only.
    Rows are (signature, doc, component, size, sketch), sorted by signature.
    """
    def pairs(group: pa.Table) -> Iterator[pa.RecordBatch]:
        signature, doc, component, size = (group.column(k).to_numpy() for k in range(4))
        bins = _bins(group.column(4))
        best, partner = np.full(len(doc), 1 << 30), np.arange(len(doc))
        step, first = 1, np.arange(len(doc) - 1)
        while len(first := first[first + step < len(doc)]) and len(first := first[signature[first] == signature[first + step]]):
            apart = first[component[first] != component[first + step]]
            for at in range(0, len(apart), 4096):
                i = apart[at : at + 4096]
                j = i + step
                distance = np.abs(bins[i] - bins[j]).sum(1)
                near = 9 * distance <= size[i] + size[j]
                i, j, distance = i[near], j[near], distance[near]
                if every and len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(doc[i], doc[j])), pa.array(np.maximum(doc[i], doc[j]))], ["a", "b"])
                for x, y in ((i, j), (j, i)):
                    closer = distance < best[x]
                    best[x[closer]], partner[x[closer]] = distance[closer], y[closer]
            step += 1
        found = np.flatnonzero(partner != np.arange(len(doc)))
        if not every and len(found):
            a, b = doc[found], doc[partner[found]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        signature = rows.column(0).to_numpy()
        open_from = int(np.searchsorted(signature, signature[-1]))
        if open_from:
            yield from pairs(rows.slice(0, open_from))
        held = rows.slice(open_from)
    if held is not None:
        yield from pairs(held)


#: A signature that more sets have is passed over by those that have enough others.
COMMON = 64
#: Up to this many ids (about 100 MB) are copied to every task to pick texts by.
BROADCAST_IDS = 4_000_000


def _groups(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(signature, doc): sets, named by their smallest document, that share a signature."""
    index = docs.select("text").mapInArrow(_index, "signature long, set_key long, spare int")
    index = index.repartition("signature").sortWithinPartitions("signature", "set_key")
    shared = stored(index.mapInArrow(_shared, "signature long, set_key long, spare int"), "shared-signatures")
    common = shared.groupBy("signature").count().where(F.col("count") > COMMON).select(F.col("signature").alias("common"))
    common = stored(common, "common-signatures")
    marked = stored(shared.join(common, F.col("signature") == F.col("common"), "left"), "marked-signatures")
    # Dropping a common signature is safe for a set that keeps as many others as its band needs:
    # the other set of a similar pair has those signatures as well.
    spared = marked.where("common is not null").groupBy("set_key", "spare").count().where(F.col("count") <= F.shiftright("spare", 1))
    spared = stored(spared.select(F.col("set_key").alias("k"), F.col("spare").alias("s"), F.lit(True).alias("drops")), "spared-signatures")
    kept = marked.join(spared, (F.col("set_key") == F.col("k")) & (F.col("spare") == F.col("s")), "left").where(
        "common is null or drops is null")
    return kept.join(classes.select(F.col("set_key").alias("k2"), "doc"), F.col("set_key") == F.col("k2")).select("signature", "doc")


def _components(links: DataFrame) -> DataFrame:
    """(doc, component) for the documents of (a, b) links."""
    return stored(connected(links).withColumnRenamed("node", "doc"), "components")


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The (a, b) pairs that links don't connect yet."""
    for end in "ab":
        known = components.select(F.col("doc").alias(end), F.col("component").alias(f"component_{end}"))
        pairs = pairs.join(known, end, "left").withColumn(f"component_{end}", F.coalesce(f"component_{end}", end))
    return pairs.where("component_a != component_b").select("a", "b")


def _of_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets of the documents in (a, b) pairs."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct(), "documents-in-pairs")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    return sets.join(wanted, F.col("doc") == F.col("wanted"), "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of (a, b) pairs those whose sets are similar."""
    @F.arrow_udf("long")
    def distance(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [np.abs(_bins(a[k : k + 4096]) - _bins(b[k : k + 4096])).sum(1) for k in range(0, len(a), 4096)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))

    def side(doc: str, *columns: str) -> DataFrame:
        return sets.select(F.col("doc").alias(f"doc_{doc}"), *[F.col(c).alias(f"{c}_{doc}") for c in columns])

    for columns in (("size", "sketch"), ("shingles",)):
        for doc in "ab":
            pairs = pairs.join(side(doc, *columns), F.col(doc) == F.col(f"doc_{doc}"))
        if "sketch" in columns:
            pairs = pairs.where(9 * distance("sketch_a", "sketch_b") <= F.col("size_a") + F.col("size_b"))
            pairs = stored(pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes")), "candidate-pairs")
            # Shingles are most of the data, so only those to compare are moved.
            sets = _of_pairs(sets, pairs)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.select("a", "b", "sizes", common.alias("common")).where(
        DENOMINATOR * F.col("common") >= NUMERATOR * (F.col("sizes") - F.col("common"))).select("a", "b")


def _link(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(doc, component) of the similarity graph over all pairs that share a signature.

    First every document is compared with the first of the group whose signature it shares most
    often, which connects copies at the cost of one comparison each, then with the first of every
    other group, unless links connect them by then.  Only members of different components are left
    to compare: each with its nearest one by sketch, as long as that connects any, and at last all
    that the sketches allow.
    """
    firsts = groups.groupBy(F.col("signature").alias("at")).agg(F.min("doc").alias("a"))
    pairs = groups.join(firsts, F.col("signature") == F.col("at")).where("doc != a").groupBy("a", F.col("doc").alias("b")).count()
    pairs = stored(pairs, "pairs-with-firsts")
    likely = pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")
    links = stored(_similar(likely, sets), "similar-pairs")
    links = links.union(stored(_similar(_apart(pairs, _components(links)), sets), "similar-pairs"))
    sketches = sets.select(F.col("doc").alias("member"), "size", "sketch")
    every = False
    while True:
        components = _components(links)
        if every:
            return components
        labelled = groups.join(components.withColumnRenamed("doc", "labelled"), F.col("doc") == F.col("labelled"), "left").select(
            "signature", "doc", F.coalesce("component", "doc").alias("component"))
        labelled = stored(labelled, "signature-groups")
        open_groups = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        rows = labelled.join(open_groups.select("signature"), "signature", "left_semi").join(sketches, F.col("doc") == F.col("member"))
        rows = rows.select("signature", "doc", "component", "size", "sketch").repartition("signature").sortWithinPartitions("signature")

        def compared(every: bool) -> DataFrame:
            found = rows.mapInArrow(lambda batches: _candidates(batches, every), "a long, b long").distinct()
            return stored(_similar(found, sets), "similar-pairs")

        found = compared(False)
        if found.isEmpty():
            every, found = True, compared(True)
            if found.isEmpty():
                return components
        links = links.union(found)


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """(ident, n_shingles, component_id) for every row of ``docs``.

    A document's set holds its distinct runs of five words, A-Z in lower case; a shorter text is
    one run.  Documents are linked when their sets' similarity is at least 0.8, and
    ``component_id`` is the smallest id that links lead to.  Null and empty texts have no set and
    are linked with nothing.  Equal texts are linked; rows that share an id are one document if
    their texts are equal, and else connect what each of them is linked with.  Ids are integers;
    rows without an id get a component only from linked documents with one.
    """
    ship_code()
    texts = docs.select(F.col(ident).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = stored(texts.mapInArrow(_profiles, "doc long, n_shingles long, set_key long"), "shingle-profiles")
    classes = profiles.where("set_key is not null and doc is not null").groupBy("set_key").agg(F.min("doc").alias("doc"))
    classes = stored(classes, "equal-sets")
    groups = stored(_groups(texts, classes), "signature-groups")
    wanted = stored(groups.select(F.col("doc").alias("wanted")).distinct(), "documents-to-compare")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = texts.join(wanted, F.col("doc") == F.col("wanted"), "left_semi").mapInArrow(
        _sets, "doc long, size long, sketch binary, shingles array<long>")
    if not profiles.where("doc is not null").groupBy("doc").count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc"])
    components = _link(groups, stored(sets, "shingle-sets"))
    smallest = components.groupBy("component").agg(F.min("doc").alias("smallest"))
    components = components.join(smallest, "component").select("doc", F.col("smallest").alias("component"))
    named = classes.select(F.col("set_key").alias("k"), F.col("doc").alias("first"))
    named = named.join(components, F.col("first") == F.col("doc"), "left").select("k", F.coalesce("component", "first").alias("first"))
    named = stored(named, "set-components")
    return profiles.join(named, F.col("set_key") == F.col("k"), "left").select(
        F.col("doc").alias(ident), "n_shingles", F.coalesce("first", "doc").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
