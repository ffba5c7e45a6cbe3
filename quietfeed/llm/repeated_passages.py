"""Passages that repeat across a corpus, found by hashing the sentences of its lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table

UNITS = "ident {ident}, at int, start int, end int, words int, before int, after int, digest long"
BESIDE = "ident {ident}, at int, before boolean, digest long, need int, words array<string>"
#: A unit ends at a line feed, or at a full stop, exclamation or question mark before white space.
UNIT_END = re.compile(r"\n|[.!?]\s")


def _units_of(text: str) -> list[tuple[int, int, list[str]]]:
    """(start, end, lower-case words) of each line or sentence with a word."""
    ends = [m.end() for m in UNIT_END.finditer(text)]
    places = zip([0, *ends], [*(e - 1 for e in ends), len(text)])
    return [(start, end, words) for start, end in places if (words := text[start:end].lower().split())]


def _digest(words: list[str]) -> int:
    """A 64-bit hash of a sentence's words."""
    body = " ".join(words).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(body, digest_size=8).digest(), "little", signed=True)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per unit: its number, place, number of words, those of its neighbours, and a digest."""
    kinds = (*[pa.int32()] * 6, pa.int64())
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            part = batch.slice(first, 64)
            rows, source = [], []
            for n, text in enumerate(part.column(1).to_pylist()):
                units = _units_of(text or "")
                counts = [0, *(len(words) for _, _, words in units), 0]
                for at, (start, end, words) in enumerate(units):
                    rows.append((at, start, end, *(counts[at + k] for k in (1, 0, 2)), _digest(words)))
                    source.append(n)
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(source, pa.int32())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["ident", "at", "start", "end", "words", "before", "after", "digest"])


def _words_beside(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that reads the first ``min_words`` words next to each wanted place, going away from it."""
    kinds = (pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.list_(pa.string()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                rows, source = [], []
                for n, (text, places) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    units = _units_of(text or "")
                    for place in places:
                        at, before = place["at"], place["before"]
                        beside = at - 1 if before else at + 1
                        # Where rows share an id, a place may be another row's.
                        if max(at, beside) < len(units) and beside >= 0 and _digest(units[at][2]) == place["digest"]:
                            words = units[beside][2]
                            words = words[:-min_words - 1:-1] if before else words[:min_words]
                            rows.append((at, before, place["digest"], place["need"], words))
                            source.append(n)
                columns = list(zip(*rows)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int32())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                    ["ident", "at", "before", "digest", "need", "words"])

    return read


def _edges(short: DataFrame, units: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """(ident, run, more): words by which a passage goes on into the sentences around it, as at some earlier place.

    All other places of a passage's outermost sentences count, not only the first: a short
    sentence may first stand in an unrelated text.  Hashes of the first 1, 2, ... words that
    follow a sentence (before it: of the last) find the longest match without comparing pairs.

    A side has to add what the other cannot supply (``need``), or the passage stays too short.
    Places with fewer words beside them, and hashes of fewer words, can't change the result.
    """
    def end(before: bool, at: str, digest: str, other: str) -> Column:
        need = F.greatest(F.lit(1), F.lit(min_words) - F.col("n_words") - F.col(other)).cast("int")
        return F.struct(F.lit(before).alias("before"), F.col(at).alias("at"), F.col(digest).alias("digest"), need.alias("need"))

    ends = short.select("ident", "run", F.explode(F.array(
        end(True, "from", "first_digest", "after"), end(False, "to", "last_digest", "before"))).alias("e")).select("ident", "run", "e.*")
    ends = stored(ends, "passage-ends")
    wanted = stored(ends.groupBy("before", "digest").agg(F.min("need").alias("need")), "sentences-at-passage-ends")
    places = units.select("ident", "at", "digest", F.col("before").alias("n_before"), F.col("after").alias("n_after")).join(wanted, "digest")
    places = places.where(F.when(F.col("before"), F.col("n_before")).otherwise(F.col("n_after")) >= F.col("need"))
    places = places.groupBy(F.col("ident").alias("of")).agg(F.collect_set(F.struct("at", "before", "digest", "need")).alias("places"))
    kind = units.schema["ident"].dataType.simpleString()
    beside = texts.join(stored(places, "places-of-passage-ends"), F.col("ident") == F.col("of")).select("ident", "text", "places")
    beside = stored(beside.mapInArrow(_words_beside(min_words), BESIDE.format(ident=kind)), "words-beside-passage-ends")
    hashes = F.aggregate("words", F.array(F.xxhash64("before", "digest")), lambda done, w: F.array_append(
        done, F.xxhash64(F.element_at(done, -1), w)))
    # The seed stands at the front, so the hash of k words is at index k.
    enough = F.slice(hashes, F.col("need") + 1, min_words)
    first = beside.select("ident", "at", F.explode(enough).alias("known")).groupBy("known").agg(
        F.min(F.struct("ident", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select("known", "first")
    mine = beside.drop("need", "digest").join(ends, ["ident", "at", "before"]).select(
        "ident", "run", "before", "at", "need", F.posexplode(enough).alias("k", "hash"))
    shared = mine.join(stored(first, "shared-beginnings"), F.col("hash") == F.col("known")).where(
        (F.col("ident") != F.col("first.ident")) | (F.col("at") != F.col("first.at")))
    longest = shared.groupBy("ident", "run", "before").agg(F.max(F.col("k") + F.col("need")).alias("more"))
    return longest.groupBy("ident", "run").agg(F.sum("more").alias("more"))


def find_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Passages to remove: (ident, start, end, n_words, first_ident, first_start).

    Lines are cut into sentences, which are compared by 64-bit hashes of their lower-case words.  The first
    occurrence of a sentence, by document id and then by place, stays.  Neighbours that have all
    occurred before form one passage, which may go on into a part of the sentences around it
    (``n_words`` counts at most ``min_words`` words of either).
    Passages of at least ``min_words`` words, those parts included, are returned, with the place
    of their whole sentences in the original text (code points, end exclusive) and the place
    where their first sentence first stood.

    Null and empty texts have no sentences.  Rows that share an id count as one document: where
    two of them hold a sentence at the same place, both keep it.
    """
    ship_code()
    kind = docs.schema[ident].dataType.simpleString()
    texts = docs.select(F.col(ident).alias("ident"), F.col(text).alias("text")).where(F.col("ident").isNotNull())
    units = stored(texts.mapInArrow(_units, UNITS.format(ident=kind)), "sentences")
    # Combined where it is read, so a sentence that a third of all documents share is one row a task.
    firsts = units.groupBy(F.col("digest").alias("known")).agg(F.min(F.struct("ident", "at", "start")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("known", *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("ident", "start")])
    firsts = stored(firsts, "repeated-sentences")
    again = units.join(firsts, F.col("digest") == F.col("known")).where(
        (F.col("ident") != F.col("first_ident")) | (F.col("start") != F.col("first_start")))
    # Dealt by document once, for dropping repeated rows as well as for the order of the sentences.
    again = again.drop("known").repartition("ident").dropDuplicates(["ident", "at", "start"])
    order = Window.partitionBy("ident").orderBy("at", "start")
    passages = again.withColumn("run", F.col("at") - F.row_number().over(order)).groupBy("ident", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.min("at").alias("from"), F.max("at").alias("to"), F.min_by("before", "at").alias("before"), F.max_by("after", "at").alias("after"),
        *[F.min_by(c, "at").alias(c) for c in ("first_ident", "first_start")],
        F.min_by("digest", "at").alias("first_digest"), F.max_by("digest", "at").alias("last_digest"))
    passages = stored(passages.where(F.col("before") + F.col("n_words") + F.col("after") >= min_words), "passages")
    edges = stored(_edges(passages.where(F.col("n_words") < min_words), units, texts, min_words), "passage-edges")
    whole = passages.join(edges, ["ident", "run"], "left").withColumn("n_words", F.col("n_words") + F.coalesce("more", F.lit(0)))
    return whole.where(F.col("n_words") >= min_words).select(
        F.col("ident").alias(ident), "start", "end", "n_words", F.col("first_ident").alias(f"first_{ident}"), "first_start")


def remove_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """The documents without the passages of :func:`find_repeats`.

    Returns all input columns; the white space character after a removed passage goes with it.
    """
    cuts = find_repeats(docs, ident, text, min_words).groupBy(F.col(ident).alias("cut")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    packed = docs.select(F.struct("*").alias("row"), F.col(ident).alias("ident"))
    joined = packed.join(stored(cuts, "passages-to-remove"), F.col("ident") == F.col("cut"), "left")
    body = F.col("row")[text]
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["end"] + 1))
    ends = F.concat(F.transform("cuts", lambda c: c["start"]), F.array(F.length(body)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(body, a + 1, F.greatest(b - a, F.lit(0))))
    return joined.select(F.col("row").withField(text, F.when(F.col("cuts").isNull(), body).otherwise(
        F.concat_ws("", kept))).alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``documents`` table that have stood in an earlier document or place."""
    return find_repeats(read_table(spark, folder, "documents"))
