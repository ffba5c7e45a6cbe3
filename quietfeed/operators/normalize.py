"""Raw run records to the seven-column run table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietfeed.functions.stats import stat_count, stat_text
from quietfeed.functions.time import parse_run_time
from quietfeed.sources.schemas import RUN_COLUMNS


def normalize_runs(raw: DataFrame, keep: list[str] | None = None, time_formats: Sequence[str] = ()) -> DataFrame:
    """Flatten the nested count and finish reason and parse the run time.

    One output row per input row; repeats stay.  ``updated_at`` becomes a UTC
    ``TIMESTAMP_NTZ`` (null when unparseable), ``item_scraped_count`` defaults
    to 0 and ``finish_reason`` to ``'0'`` when the statistic is absent, while a
    statistic present as null stays null.  Columns named in ``keep`` (such as a
    source file name) are carried after the seven run columns.  ``time_formats``
    are the exporter's own time formats, for text that is not ISO 8601.
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.select(
        parse_run_time("updated_at", time_formats).alias("updated_at"),
        F.col("website"),
        F.col("territory_uid"),
        F.col("id").cast("bigint").alias("id"),
        stat_count("infos", "item_scraped_count").alias("item_scraped_count"),
        stat_text("infos", "finish_reason").alias("finish_reason"),
        F.col("status"),
        *extra,
    )


def run_columns(df: DataFrame) -> DataFrame:
    """Project to the run table's columns, in order."""
    return df.select(*RUN_COLUMNS)
