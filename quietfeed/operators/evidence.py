"""What the scrapers' own statistics say about silent sources and failed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietfeed.functions.time import parse_run_time
from quietfeed.session import written_copy

PAGES = "downloader/response_status_count/200"
NOT_FOUND = "downloader/response_status_count/404"
_BLANKS = " \t\r\n"


def _counted(stat: str) -> Column:
    """A statistic as a number; null when it isn't made of digits alone."""
    value = F.col("infos.stats")[stat]
    return F.when(value.rlike(r"\A[0-9]+\z"), value.cast("double"))


def silence_evidence(raw: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per alert, how the source answered before and during the silence.

    Pages fetched and pages not found are means over the runs that have any statistics, null
    where none has.  ``new_website`` tells whether a silent run used a website that no earlier
    one had.  Runs without a readable time are left out.  The runs are first added up by website,
    so that no source's history meets in one task.
    """
    began = written_copy(alerts.select("territory_uid", F.col("id").alias("alert_id"), F.col("updated_at").alias("began")), "silence-starts")
    runs = raw.select("territory_uid", "website", parse_run_time("updated_at").alias("at"), _counted(PAGES).alias("pages"),
                      _counted(NOT_FOUND).alias("not_found"), F.coalesce(F.size(F.map_keys("infos.stats")) > 0, F.lit(False)).alias("told"))
    runs = runs.where("at is not null").join(began, "territory_uid").withColumn("silent", F.col("at") >= F.col("began"))
    sides = {"before": ~F.col("silent"), "silent": F.col("silent")}
    sums = {}
    for side, here in sides.items():
        sums[f"runs_{side}"] = F.count_if(here)
        sums[f"told_{side}"] = F.count_if(here & F.col("told"))
        sums[f"pages_{side}"] = F.sum(F.when(here, F.coalesce("pages", F.lit(0.0))))
        sums[f"not_found_{side}"] = F.sum(F.when(here, F.coalesce("not_found", F.lit(0.0))))
    by_site = runs.groupBy("territory_uid", "alert_id", "website").agg(*[c.alias(name) for name, c in sums.items()])
    moved = F.col("website").isNotNull() & (F.col("runs_before") == 0) & (F.col("runs_silent") > 0)
    whole = by_site.groupBy("territory_uid", "alert_id").agg(*[F.sum(name).alias(name) for name in sums], F.max(moved).alias("new_website"))

    def mean(stat: str, side: str) -> Column:
        told = F.col(f"told_{side}")
        return F.when(told > 0, F.col(f"{stat}_{side}") / told).alias(f"{stat}_{side}")

    return whole.select("territory_uid", F.col("alert_id").alias("id"), "runs_before", "runs_silent", mean("pages", "before"),
                        mean("pages", "silent"), mean("not_found", "before"), mean("not_found", "silent"), "new_website")


def error_type(traceback: Column) -> Column:
    """The kind of error a traceback ends with: its last line with any text, up to the first colon."""
    last_line = F.substring_index(F.rtrim(traceback, F.lit(_BLANKS)), "\n", -1)
    return F.btrim(F.substring_index(last_line, ":", 1), F.lit(_BLANKS))


def error_groups(raw: DataFrame, alerts: DataFrame) -> DataFrame:
    """Failed runs by the error that ended them, with the territories it touched and how many of those are silent now."""
    trace = F.col("infos.stats")["last_error"]
    failed = raw.where(F.rtrim(trace, F.lit(_BLANKS)) != "").select(error_type(trace).alias("error_type"), "territory_uid", parse_run_time("updated_at").alias("at"))
    touched = failed.groupBy("error_type", "territory_uid").agg(F.count("*").alias("runs"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    silent = alerts.select(F.col("territory_uid").alias("silent"))
    return touched.join(silent, F.col("territory_uid") == F.col("silent"), "left").groupBy("error_type").agg(
        F.sum("runs").alias("runs"), F.count("territory_uid").alias("territories"), F.count("silent").alias("silent_territories"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
