"""Declared schemas.  Declaring them up front saves an inference pass, keeps
the leading zeros of territory codes and lets ``infos.stats`` be a map."""

from __future__ import annotations

from pyspark.sql import types as T

STATS_TYPE = T.MapType(T.StringType(), T.StringType(), True)
INFOS_TYPE = T.StructType([T.StructField("stats", STATS_TYPE, True)])

# One raw run record as exported by the scrapers.
RAW_RUN = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("territory_uid", T.StringType(), True),
        T.StructField("updated_at", T.StringType(), True),
        T.StructField("website", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("infos", INFOS_TYPE, True),
    ]
)

# The normalised run table, in its fixed column order.
RUN_COLUMNS = [
    "updated_at",
    "website",
    "territory_uid",
    "id",
    "item_scraped_count",
    "finish_reason",
    "status",
]

RUN_TABLE = T.StructType(
    [
        T.StructField("updated_at", T.TimestampNTZType(), True),
        T.StructField("website", T.StringType(), True),
        T.StructField("territory_uid", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("item_scraped_count", T.LongType(), True),
        T.StructField("finish_reason", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

PAIRED_COLUMNS = RUN_COLUMNS + ["updated_at_last", "item_scraped_count_last"]
FLAGGED_COLUMNS = PAIRED_COLUMNS + ["interval_us", "is_stopped", "was_active"]
STOPPED_COLUMNS = FLAGGED_COLUMNS + ["sum_scrapped"]
SPREADSHEET_COLUMNS = PAIRED_COLUMNS + ["interval_days", "is_stopped_text", "was_active_text"]
