"""Streaming ingest of export files into the run table.

The input is a stream of arriving files as ``(file_name, body)`` rows, such as
``text`` files read with ``wholetext``, or a table of files landing in a folder.
Each micro-batch is normalised exactly like the batch ingest and written to its
own ``batch=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; Spark's checkpoint records
which files each batch held, so a restart resumes with the next file and never
reads one twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietfeed.operators.normalize import normalize_runs
from quietfeed.sources.exports import EXPORT_FOLDER, SCAN_COLUMNS, parse_exports
from quietfeed.sources.schemas import RUN_COLUMNS

INGEST_COLUMNS = RUN_COLUMNS + ["source_file"]


def export_file_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Arriving files of an export folder tree as a stream of ``(file_name,
    body)`` rows, ``file_name`` relative to ``path``.  Spark's file listing
    skips names starting with ``_`` or ``.``."""
    root = path.rstrip("/") + "/"
    tail = re.escape(root.split(":", 1)[-1].lstrip("/"))
    files = (
        spark.readStream.format("text").option("wholetext", True).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True).load(root)
    )
    rel = F.regexp_extract(F.col("_metadata.file_path"), tail + "(.*)$", 1)
    return files.select(rel.alias("file_name"), F.col("value").alias("body"))


def ingest_batch(batch: DataFrame, batch_id: int, out: str, folder: str = EXPORT_FOLDER) -> None:
    """Normalise one micro-batch of files into ``out/runs/batch=N`` and list
    its malformed files in ``out/quarantine/batch=N``."""
    parsed = parse_exports(batch, folder).where("selected").persist()
    try:
        bad = parsed.where(F.col("records").isNull()).select("file_name", F.lit("malformed_json").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        recs = parsed.select(F.col("file_name").alias("source_file"), F.explode("records").alias("r"))
        raw = recs.select("source_file", *[F.col("r").getField(c).alias(c) for c in SCAN_COLUMNS[1:]])
        normalize_runs(raw, keep=["source_file"]).write.mode("overwrite").parquet(f"{out}/runs/batch={batch_id}")
    finally:
        parsed.unpersist()


def start_ingest(files: DataFrame, out: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start the ingest of a stream of ``(file_name, body)`` rows."""
    writer = files.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, out)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_runs(spark: SparkSession, out: str) -> DataFrame:
    """The run table written so far."""
    return spark.read.parquet(f"{out}/runs").select(*INGEST_COLUMNS)


def quarantined_files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("file_name", "reason")
