"""Physical plans: the detector stays in the JVM, filters and columns reach
the parquet scan, and no single-partition window touches the run rows."""

import os
import re

from quietfeed.plans.detection import stages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_has_no_python_and_prunes_columns(spark, sf0001):
    plan = _plan(stages(spark, sf0001).candidates)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema" in plan
    assert "export_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filter_pushdown_into_scan(spark, sf0001):
    from quietfeed.plans.detection import load_runs

    plan = _plan(load_runs(spark, sf0001).where("territory_uid = 'FRCOMM130000'"))
    assert "PushedFilters: [IsNotNull(territory_uid), EqualTo(territory_uid,FRCOMM130000)]" in plan


def test_row_windows_are_partitioned(spark, sf0001):
    plan = _plan(stages(spark, sf0001).candidates)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_scan_b" in line or "territory_uid" in line, line
    assert os.path.isdir(sf0001)


def test_scan_rows_cross_one_exchange(spark, sf0001):
    stopped = stages(spark, sf0001).stopped
    stopped.collect()
    plan = re.sub(r"#\d+L?", "", stopped._jdf.queryExecution().executedPlan().toString())
    final = plan.split("== Initial Plan ==")[0]
    row_exchanges = [
        line for line in final.splitlines()
        if "Exchange hashpartitioning(_scan_kc0, _scan_kn0, _scan_b0" in line and "ReusedExchange" not in line
    ]
    assert len(row_exchanges) == 1, row_exchanges
    assert "ReusedExchange" in final
    assert "UnboundedFollowing" not in final


def test_busy_key_is_split_in_the_join_with_its_summary(spark, tmp_path):
    from pyspark.sql import functions as F
    from quietfeed.operators.history import attach_summary

    runs = spark.range(0, 60_000, 1, 16).select(
        "id", F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("t"), F.col("id") % 500)).alias("territory_uid"),
        F.lit("2024-03-01 00:00:00").cast("timestamp_ntz").alias("updated_at"), F.lit(1).cast("bigint").alias("item_scraped_count"),
        F.sha2(F.col("id").cast("string"), 256).alias("website"), F.lit("s").alias("status"), F.lit("f").alias("finish_reason"))
    runs.write.parquet(str(tmp_path / "runs"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = attach_summary(spark.read.parquet(str(tmp_path / "runs")))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
