"""The silence detector over the raw run table, stage by stage.

Each function reads ``collect_runs`` from a data folder, normalises it and returns
one stage of the detector (or a view derived from the stages).  The matching
``*_SQL`` constants state the same results in plain SQL; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietfeed.operators.history import (
    DEFAULT_RULES,
    SilenceRules,
    detect_silences,
    latest_per_key,
    min_run_filter as _min_run_filter,
)
from quietfeed.operators.normalize import normalize_runs as _normalize
from quietfeed.operators.summaries import find_alerts
from quietfeed.plans.snapshots import STAGE_NAMES, stage_manifest, write_detector_stages
from quietfeed.plans.sql_common import detector_ctes, with_runs
from quietfeed.session import ensure_utc, scratch_path
from quietfeed.sources.schemas import RAW_RUN
from quietfeed.sources.tables import read_table

RAW_RUNS_TABLE = "collect_runs"


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``collect_runs`` of ``folder`` as the normalised run table."""
    ensure_utc(spark)
    return _normalize(read_table(spark, folder, RAW_RUNS_TABLE))


def read_raw_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw run records read with the declared nested schema (plus their file)."""
    schema = T.StructType([*RAW_RUN.fields, T.StructField("export_file", T.StringType(), True)])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{RAW_RUNS_TABLE}.parquet")


def silent_territory_detection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole job: normalise the raw records, write every detector stage and the
    candidate table, and return the candidates as written."""
    ensure_utc(spark)
    out = out or scratch_path(spark, "detection")
    paths = write_detector_stages(_normalize(read_raw_runs(spark, folder)), out)
    return spark.read.parquet(paths["candidates"])


def stage_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each detector stage as a dataset; return each stage's row count."""
    ensure_utc(spark)
    out = out or scratch_path(spark, "stages")
    return stage_manifest(spark, write_detector_stages(load_runs(spark, folder), out))


def stages(spark: SparkSession, folder: str, rules: SilenceRules = DEFAULT_RULES):
    return detect_silences(load_runs(spark, folder), rules)


def normalize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw run records as the seven-column run table."""
    return load_runs(spark, folder)


NORMALIZE_RUNS_SQL = with_runs("SELECT updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status FROM runs")


def min_run_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whole history of territories with at least two runs."""
    return _min_run_filter(load_runs(spark, folder))


MIN_RUN_FILTER_SQL = with_runs("SELECT * FROM sufficient", detector_ctes())


def latest_run_per_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Each territory's most recent timed run, no minimum run count."""
    return latest_per_key(load_runs(spark, folder))


LATEST_RUN_PER_TERRITORY_SQL = with_runs(
    """SELECT * EXCLUDE (_rn) FROM (
  SELECT updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status,
    row_number() OVER (PARTITION BY territory_uid ORDER BY updated_at DESC, id ASC NULLS LAST,
                       item_scraped_count ASC NULLS LAST) AS _rn
  FROM runs WHERE territory_uid IS NOT NULL AND updated_at IS NOT NULL) WHERE _rn = 1"""
)


def pair_with_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of a sufficiently observed territory with its latest run's time and count."""
    return stages(spark, folder).paired


PAIR_WITH_LATEST_SQL = with_runs("SELECT * FROM paired", detector_ctes())


def run_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time to the latest run, the stopped flag and the active flag."""
    return stages(spark, folder).flagged


RUN_FLAGS_SQL = with_runs("SELECT * FROM flagged", detector_ctes())


def spreadsheet_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The flags as a spreadsheet computes them: fractional days, TRUE/FALSE text."""
    return stages(spark, folder).flagged_text


SPREADSHEET_FLAGS_SQL = with_runs("SELECT * FROM flagged_text", detector_ctes())


def reverse_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Stopped territories' histories with the newest-first running item sum."""
    return stages(spark, folder).stopped


REVERSE_RUNNING_SUM_SQL = with_runs("SELECT * FROM stopped", detector_ctes())


def ever_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stopped territories that had at least one run above nine items."""
    return stages(spark, folder).ever_active_keys


EVER_ACTIVE_KEYS_SQL = with_runs("SELECT * FROM ever_active_keys", detector_ctes())


def ever_active_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full histories of the stopped territories that were ever active."""
    return stages(spark, folder).ever_active_rows


EVER_ACTIVE_ROWS_SQL = with_runs("SELECT * FROM ever_active_rows", detector_ctes())


def qualifying_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run inside a trailing zero streak at least twelve days before the latest run."""
    return stages(spark, folder).qualifying


QUALIFYING_RUNS_SQL = with_runs("SELECT * FROM qualifying", detector_ctes())


def candidates(spark: SparkSession, folder: str, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """One row per silent territory: the run where its silence began."""
    return find_alerts(load_runs(spark, folder), rules)


CANDIDATES_SQL = with_runs("SELECT * FROM candidates", detector_ctes())
SILENT_TERRITORY_DETECTION_SQL = CANDIDATES_SQL

STAGE_SNAPSHOTS_SQL = with_runs(
    " UNION ALL ".join(f"SELECT '{n}' AS stage, count(*) AS rows FROM {n}" for n in STAGE_NAMES),
    detector_ctes(),
)


def website_silence_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The detector keyed by website instead of territory."""
    return find_alerts(load_runs(spark, folder), SilenceRules(key="website"))


WEBSITE_SILENCE_DETECTION_SQL = with_runs("SELECT * FROM candidates", detector_ctes(key="website"))


def currently_stopped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Territories whose latest run yielded nothing, productive before or not."""
    flagged = stages(spark, folder).flagged
    latest = F.struct(
        F.col("updated_at"), (-F.col("id")).alias("nid"), (-F.col("item_scraped_count")).alias("nc"),
        F.col("id").alias("id"),
    )
    return (
        flagged.where("is_stopped")
        .groupBy("territory_uid")
        .agg(
            F.max(F.when(F.col("updated_at").isNotNull(), latest)).alias("l"),
            F.count(F.lit(1)).alias("runs"),
            F.max("was_active").alias("ever_active"),
        )
        .select(
            "territory_uid",
            F.col("l.id").alias("latest_id"),
            F.col("l.updated_at").alias("latest_at"),
            "runs",
            "ever_active",
        )
    )


CURRENTLY_STOPPED_KEYS_SQL = with_runs(
    f"""SELECT territory_uid,
  arg_max(id, struct_pack(t := updated_at, nid := -id, nc := -item_scraped_count)) FILTER (WHERE updated_at IS NOT NULL) AS latest_id,
  max(updated_at) AS latest_at, count(*) AS runs, bool_or(was_active) AS ever_active
FROM flagged WHERE is_stopped GROUP BY territory_uid""",
    detector_ctes(),
)


def never_active_stopped(spark: SparkSession, folder: str) -> DataFrame:
    """Stopped territories that never had a run above nine items."""
    stopped = stages(spark, folder).stopped
    return (
        stopped.groupBy("territory_uid")
        .agg(
            F.max("was_active").alias("_a"),
            F.count(F.lit(1)).alias("runs"),
            F.max("item_scraped_count").alias("max_count"),
            F.min("updated_at").alias("first_at"),
        )
        .where(~F.col("_a"))
        .select("territory_uid", "runs", "max_count", "first_at")
    )


NEVER_ACTIVE_STOPPED_SQL = with_runs(
    """SELECT territory_uid, count(*) AS runs, max(item_scraped_count) AS max_count, min(updated_at) AS first_at
FROM stopped GROUP BY territory_uid HAVING NOT bool_or(was_active)""",
    detector_ctes(),
)


def insufficient_history_keys(spark: SparkSession, folder: str, min_runs: int = 2) -> DataFrame:
    """Territories left out of detection for having fewer than ``min_runs`` runs."""
    runs = load_runs(spark, folder)
    return (
        runs.where(F.col("territory_uid").isNotNull())
        .groupBy("territory_uid")
        .agg(F.count("id").alias("runs"), F.max("updated_at").alias("last_at"))
        .where(F.col("runs") < min_runs)
    )


INSUFFICIENT_HISTORY_KEYS_SQL = with_runs(
    """SELECT territory_uid, count(id) AS runs, max(updated_at) AS last_at FROM runs
WHERE territory_uid IS NOT NULL GROUP BY territory_uid HAVING count(id) < 2"""
)
