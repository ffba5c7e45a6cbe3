"""Web archives (WARC): writing captures, and assembling them again from their records."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.session import scratch_path, ship_code
from quietfeed.sources.tables import read_table

LINE = "\r\n"
#: Ends every record.
GAP = LINE + LINE
#: The archives' one date: captures carry no time of their own, and reruns must agree.
DATE = "1970-01-01T00:00:00Z"
#: Captures in one archive file; bounds what one task holds when it reads a file.
CAPTURES_PER_FILE = 1000
RECORDS = ("transaction string, kind string, record_id string, uri string, refers_to string, digest string, "
           "bytes long, capture string, payload binary")


def _urn(*parts: Column | str) -> Column:
    """A record id that depends on the parts alone."""
    name = F.md5(F.concat_ws("|", *[F.lit(p) if isinstance(p, str) else p for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the gap that ends it; headers whose value is null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fixed = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(DATE)), *headers,
             ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in fixed]
    return F.concat(F.lit("WARC/1.1" + LINE), F.concat_ws("", *lines), F.lit(LINE), block)


def _numbered(page: DataFrame) -> DataFrame:
    """The pages with ``copy``, which counts rows that repeat: 1 for the first.

    Copies are combined where they are read and then dealt again, so no task holds all of a
    page that repeats often.
    """
    key = ("id", "place", "digest")
    repeated = page.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = stored(repeated.select(*[F.col(c).alias(f"same_{c}") for c in key], "copies"), "repeated-pages")
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in key]
    once = page.join(repeated, same, "left_anti").withColumn("copy", F.lit(1))
    often = page.join(repeated, same).dropDuplicates(key).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return once.unionByName(often.select(*once.columns).repartition("id", "copy"))


def write_captures(pages: DataFrame, path: str, ident: str = "page_id", url: str = "url", html: str = "html",
                   revisit_from: int = 1000) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with the greatest
    id holds the payload; the others are revisits that refer to it.  A null payload is an
    empty one; a null address is left out.  Repeated rows are captures of their own.
    """
    page = pages.select(F.col(ident).cast("string").alias("id"), F.col(ident).alias("order"),
                        F.regexp_replace(F.col(url), r"[\x00-\x20]", "").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    page = page.select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    page = _numbered(page.withColumn("place", F.coalesce("url", F.lit(" "))))
    holders = page.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(
        F.max(F.struct("order", "place")).alias("last"), F.count("*").alias("n"))
    holders = stored(holders.where("n > 1").select(
        F.col("digest").alias("shared"), F.col("last.order").alias("holder"), F.col("last.place").alias("holder_place")), "shared-payloads")
    page = page.join(holders, F.col("digest") == F.col("shared"), "left")
    again = F.coalesce(F.col("order") != F.col("holder"), F.col("holder").isNotNull())

    own = _urn("response", F.coalesce("id", F.lit("")), F.col("place"), F.col("digest"), F.col("copy").cast("string"))
    digest = F.concat(F.lit("sha1:"), "digest")
    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE + "Content-Type: text/html; charset=utf-8" + GAP),
                    F.when(again, "").otherwise(F.col("html")))
    refers = F.when(again, _urn("response", F.col("holder").cast("string"), F.col("holder_place"), F.col("digest"), "1"))
    target = ("WARC-Target-URI", F.col("url"))
    get = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + GAP))
    facts = F.concat(F.lit("capture: "), F.coalesce("id", F.lit("")), F.lit(LINE))
    records = [
        _record("request", _urn("request", own), [("WARC-Concurrent-To", own), target], get),
        _record(F.when(again, "revisit").otherwise("response"), own,
                [target, ("WARC-Payload-Digest", digest), ("WARC-Refers-To", refers)], http),
        _record("metadata", _urn("metadata", own), [("WARC-Concurrent-To", own), target], facts),
    ]
    page.select(F.concat_ws(GAP, *records).alias("value")).write.option("lineSep", GAP).option(
        "maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def _parse(content: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one archive, each measured by its own stated length."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in content[at:end].decode().split(LINE)[1:])
        block = memoryview(content)[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 4 + len(block) + len(GAP)
        kind, size, digest, payload, capture = head["WARC-Type"], None, None, None, None
        if kind == "response":
            body = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4 :]
            size, digest, payload = len(body), hashlib.sha1(body).hexdigest(), bytes(body) if payloads else None
            if digest != head["WARC-Payload-Digest"].removeprefix("sha1:"):
                raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        elif kind == "revisit":
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        elif kind == "metadata":
            capture = bytes(block).decode().removeprefix("capture: ").rstrip(LINE)
        yield (head.get("WARC-Concurrent-To", head["WARC-Record-ID"]), kind, head["WARC-Record-ID"], head.get("WARC-Target-URI"),
               head.get("WARC-Refers-To"), digest, size, capture, payload)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, one row each."""
    ship_code()

    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(_parse(content.as_py(), payloads))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: request, response (or revisit) and metadata.

    Records belong together when they name the same response in WARC-Concurrent-To.  A part
    that the archives lack is null.  A record written twice counts once.
    """
    def part(kinds: tuple[str, ...], *fields: str) -> Column:
        return F.first(F.when(F.col("kind").isin(*kinds), F.struct(*fields)), ignorenulls=True)

    return records.groupBy("transaction").agg(
        part(("request",), "record_id", "uri").alias("request"),
        part(("response", "revisit"), "kind", "record_id", "uri", "refers_to", "digest", "bytes", "payload").alias("response"),
        part(("metadata",), "record_id", "capture").alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table as web archives, read them back and say how each page was kept."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """One row for each row of ``pages``, as its capture reads after a round trip through archive files."""
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_captures(pages, path)
    captures = assemble_captures(read_records(spark, path, payloads=False))
    captures = captures.select(F.col("metadata.capture").try_cast(pages.schema["page_id"].dataType).alias("page_id"), F.col("request.uri").alias("url"),
                               "response.record_id", "response.kind", "response.refers_to", "response.digest", "response.bytes")
    captures = stored(captures, "captures")
    referred = captures.select("refers_to").distinct()
    holders = captures.join(referred.withColumnRenamed("refers_to", "wanted"), F.col("record_id") == F.col("wanted"), "left_semi")
    holders = stored(holders.select(F.col("record_id").alias("holder"), F.col("page_id").alias("holder_id"), F.col("bytes").alias("holder_bytes")), "payload-holders")
    return captures.join(holders, F.col("refers_to") == F.col("holder"), "left").select(
        "page_id", F.coalesce("bytes", "holder_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.col("holder_id").alias("refers_to"), "url")
