"""Moving old runs out of the run history while alerts stay the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.operators.history import DEFAULT_RULES, SilenceRules
from quietfeed.operators.summaries import SPARE, combine, summarize, summary_alerts
from quietfeed.plans.detection import load_runs
from quietfeed.plans.sql_common import detector_ctes, with_runs
from quietfeed.session import scratch_path, written_copy

KEEP_DAYS = 30


def archive_runs(runs: DataFrame, out: str, keep_days: float = KEEP_DAYS, rules: SilenceRules = DEFAULT_RULES, spare: int = SPARE) -> None:
    """Split a run table into ``out/archive`` and ``out/history``, with notes on the archived runs in ``out/notes``.

    Runs more than ``keep_days`` days of 24 hours older than the latest run are archived; runs
    without a time stay.  The notes are one summary per source and let :func:`alerts_beside_archive`
    leave the archive unread.
    """
    latest = runs.agg(F.max("updated_at")).first()[0]
    old = F.coalesce(F.timestamp_diff("MICROSECOND", "updated_at", F.lit(latest).cast("timestamp_ntz")) > keep_days * 86_400_000_000, F.lit(False))
    runs.where(old).write.parquet(f"{out}/archive")
    runs.where(~old).write.parquet(f"{out}/history")
    archived = runs.sparkSession.read.parquet(f"{out}/archive")
    combine(summarize(archived, rules, spare), rules, spare).write.parquet(f"{out}/notes")


def alerts_beside_archive(history: DataFrame, notes: DataFrame, rules: SilenceRules = DEFAULT_RULES, spare: int = SPARE) -> DataFrame:
    """The alerts over a shortened history and the archived runs before it, from the notes on these.

    Fails if some source's negative counts add up to more than ``spare``, for which the notes must
    have been taken; then the archive needs new notes with more room.
    """
    whole = written_copy(combine(summarize(history, rules, spare).unionByName(notes), rules, spare), "history-summaries")
    most = whole.agg(F.max("debt")).first()[0]
    if most is not None and most > spare:
        raise ValueError(f"negative counts add up to {most}: take new notes on the archive with spare={most}")
    return summary_alerts(whole, rules)


def run_history_archive(spark: SparkSession, folder: str, out: str | None = None, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Archive old runs, detect silences on what stays, and tell for each territory where its runs and its alert's run are."""
    out = out or scratch_path(spark, "archive")
    runs = load_runs(spark, folder)
    owed = runs.where("item_scraped_count < 0 and territory_uid is not null").groupBy("territory_uid").agg(F.sum("item_scraped_count").alias("owed"))
    spare = max(SPARE, -(owed.agg(F.min("owed")).first()[0] or 0))
    archive_runs(runs, out, keep_days, spare=spare)
    archive, history, notes = (spark.read.parquet(f"{out}/{part}") for part in ("archive", "history", "notes"))
    alerts = alerts_beside_archive(history, notes, spare=spare).select(
        "territory_uid", F.col("id").alias("alert_id"), F.col("updated_at").alias("alert_start"))
    parts = archive.select("territory_uid", F.lit(1).alias("old")).union(history.select("territory_uid", F.lit(0)))
    counts = parts.where("territory_uid is not null").groupBy("territory_uid").agg(
        F.sum("old").alias("archived_runs"), F.sum(1 - F.col("old")).alias("kept_runs"))
    # Kept runs start where the archive ends, so the alert's time tells where its run is.
    last = archive.agg(F.max("updated_at").alias("last")).first()["last"]
    return counts.join(alerts, "territory_uid", "left").select(
        "territory_uid", "archived_runs", "kept_runs", "alert_id", "alert_start",
        F.when(F.col("alert_start").isNotNull(), F.coalesce(F.col("alert_start") <= F.lit(last).cast("timestamp_ntz"), F.lit(False))).alias("start_archived"))


RUN_HISTORY_ARCHIVE_SQL = with_runs(f"""SELECT territory_uid, count(*) FILTER (old) AS archived_runs, count(*) FILTER (NOT old) AS kept_runs,
  any_value(alert_id) AS alert_id, any_value(alert_start) AS alert_start, any_value(alert_old) AS start_archived
FROM (SELECT territory_uid, coalesce(updated_at < latest - INTERVAL {KEEP_DAYS} DAY, false) AS old FROM runs, newest)
LEFT JOIN (SELECT territory_uid, id AS alert_id, updated_at AS alert_start, updated_at < latest - INTERVAL {KEEP_DAYS} DAY AS alert_old
  FROM candidates, newest) USING (territory_uid)
WHERE territory_uid IS NOT NULL GROUP BY territory_uid""", detector_ctes() + ",\nnewest AS (SELECT max(updated_at) AS latest FROM runs)")
