"""Delivery of alerts to reviewers, on the sample tables and on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from quietfeed.operators.evidence import error_type
from quietfeed.operators.reviews import unsent_alerts
from quietfeed.plans.delivery import DELIVERED_COLUMNS, daily_alert_delivery, deliver_alerts
from quietfeed.sources.tables import read_table


def test_an_alert_is_unsent_until_a_workbook_from_after_its_start_lists_it(spark):
    day = datetime(2024, 5, 10)
    alerts = spark.createDataFrame([(t, 1, day) for t in ("old", "same", "later", "other", "never", "Later")], "territory_uid string, id long, updated_at timestamp_ntz")
    books = spark.createDataFrame([("a", datetime(2024, 5, 9)), ("b", day), ("c", datetime(2024, 6, 1))], "path string, modified_at timestamp_ntz")
    listed = [("a", "candidates", "old"), ("a", "candidates", "later"), ("b", "candidates", "same"), ("c", "candidates", "later"), ("c", "stopped", "other"), ("c", "candidates", None)]
    records = spark.createDataFrame([(p, s, 2, {"territory_uid": t}) for p, s, t in listed], "path string, sheet string, row int, values map<string,string>")
    assert sorted(r[0] for r in unsent_alerts(alerts, records, books).collect()) == ["Later", "never", "old", "other"]


def test_delivered_alerts_are_not_delivered_again(spark, sf0001, tmp_path):
    out = str(tmp_path / "first")
    first = daily_alert_delivery(spark, sf0001, out)
    assert first.columns == DELIVERED_COLUMNS and first.count() > 0
    written = spark.read.format("binaryFile").load(f"{out}/workbooks/*.xlsx").select("path", "content", F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz").alias("modified_at"))
    before = read_table(spark, sf0001, "review_workbooks").select("path", "content", "modified_at")
    alerts = spark.read.parquet(f"{out}/refresh/alerts")
    again = deliver_alerts(alerts, before.union(written), read_table(spark, sf0001, "territories"), read_table(spark, sf0001, "departments"), str(tmp_path / "again"))
    assert again.count() == 0


def test_error_type(spark):
    texts = {"Traceback:\n  x\nValueError: a: b\n \r\n": "ValueError", "KeyError": "KeyError", "a\n : b": "", "\t Odd error \t": "Odd error", "x\r\nIOError\r\n": "IOError"}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", error_type(F.col("t"))).collect()
    assert dict(map(tuple, got)) == texts
