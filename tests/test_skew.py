"""The detector on a run table where one territory holds over a third of the
rows as large groups of exact copies, against the SQL statements of each stage
over the same table."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quietfeed.operators import scan
from quietfeed.operators.history import detect_silences, key_set_filter, key_summary, newest_bucket, reverse_running_sum, stopped_runs
from quietfeed.operators.normalize import normalize_runs
from quietfeed.plans import detection
from quietfeed.sources.tables import read_table
from tests.compare import duck, rows_of_duck, rows_of_spark, _key

HOT = "FRCOMM130000"
COPIES = 6


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    raw = read_table(spark, sf001, "collect_runs")
    hot = raw.where(F.col("territory_uid") == HOT)
    repeats = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES - 1)))).drop("_copy")
    return raw.unionByName(repeats)


def _duck_skewed(sf001):
    con = duck(sf001)
    path = os.path.join(sf001, "collect_runs.parquet")
    con.execute("DROP VIEW collect_runs")
    con.execute(
        f"CREATE VIEW collect_runs AS SELECT * FROM read_parquet('{path}') UNION ALL "
        f"SELECT * EXCLUDE (_copy) FROM (SELECT *, unnest(range({COPIES - 1})) AS _copy "
        f"FROM read_parquet('{path}') WHERE territory_uid = '{HOT}')"
    )
    return con


@pytest.mark.parametrize("stage", ["stopped", "qualifying", "candidates", "ever_active_rows"])
def test_hot_key_with_copies(spark, sf001, skewed, stage):
    hot_share = skewed.where(F.col("territory_uid") == HOT).count() / skewed.count()
    assert hot_share > 1 / 3
    got = getattr(detect_silences(normalize_runs(skewed)), stage)
    sql = getattr(detection, {"stopped": "REVERSE_RUNNING_SUM_SQL", "qualifying": "QUALIFYING_RUNS_SQL",
                              "candidates": "CANDIDATES_SQL", "ever_active_rows": "EVER_ACTIVE_ROWS_SQL"}[stage])
    s_cols, s_rows = rows_of_spark(got)
    d_cols, d_rows = rows_of_duck(_duck_skewed(sf001), sql)
    assert s_cols == d_cols
    assert sorted(s_rows, key=_key) == sorted(d_rows, key=_key)


def test_more_stopped_runs_take_more_tasks(spark, skewed, monkeypatch):
    runs = normalize_runs(skewed)
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 1000)
    wanted = -(-stopped_runs(key_summary(runs).where("runs_with_id >= 2")) // 1000)
    assert f", {wanted}\n" in detect_silences(runs).stopped._jdf.queryExecution().optimizedPlan().toString()


def _one_source(spark):
    """Runs of one territory, a minute apart, the last half of them empty."""
    return spark.range(600).select(
        (F.lit(datetime(2024, 3, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("updated_at"),
        F.lit("https://a.example").alias("website"), F.concat(F.lit("FRCOMM"), F.floor(F.col("id") / 1000)).alias("territory_uid"), "id",
        F.when(F.col("id") < 300, 20).otherwise(0).cast("long").alias("item_scraped_count"), F.lit("finished").alias("finish_reason"), F.lit("success").alias("status"))


def test_busy_source_has_shorter_buckets(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 5)
    runs = _one_source(spark)
    busy = scan.busy_keys(key_summary(runs), "territory_uid", "runs_with_id")
    parts = scan.with_parts(runs, "territory_uid", busy).groupBy(newest_bucket(scan.bucket_width(7 * 86_400))).count()
    assert parts.agg(F.max("count")).first()[0] < 100
    sums = reverse_running_sum(runs, rows=600, busy=busy).select("id", "sum_scrapped").collect()
    assert sorted(map(tuple, sums)) == [(i, 20 * max(0, 300 - i)) for i in range(600)]


def test_rows_of_a_busy_source_are_not_sorted_to_filter_them(spark):
    runs = _one_source(spark)
    plan = key_set_filter(runs, runs.select("territory_uid").distinct())._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
