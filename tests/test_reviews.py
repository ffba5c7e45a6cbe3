"""Review sheets read back, on small made-up sheets."""

from datetime import datetime

from quietfeed.operators.reviews import alert_followup, disagreeing_cells

RECORDS = "path string, sheet string, row int, values map<string,string>"


def test_alert_followup(spark):
    records = spark.createDataFrame(
        [("a", "candidates", 2, {"territory_uid": "T1"}), ("a", "candidates", 3, {"territory_uid": "T1"}),
         ("b", "candidates", 2, {"territory_uid": "T1"}), ("b", "candidates", 3, {"territory_uid": "T2"}),
         ("b", "stopped", 2, {"territory_uid": "T3"}), ("b", "candidates", 4, {"territory_uid": None})], RECORDS)
    books = spark.createDataFrame([("a", datetime(2024, 5, 1)), ("b", datetime(2024, 5, 2))], "path string, modified_at timestamp_ntz")
    alerts = spark.createDataFrame([("T1", 7), ("T3", 8)], "territory_uid string, id long")
    got = sorted(map(tuple, alert_followup(alerts, records, books).collect()))
    assert got == [("T1", "open", 7, 2, datetime(2024, 5, 2)), ("T2", "closed", None, 1, datetime(2024, 5, 2)), ("T3", "new", 8, 0, None)]


def test_disagreeing_cells(spark):
    def row(n, interval, stopped, active, last="12.5", count="10", latest="0"):
        return ("a", "s", n, {"updated_at": "2.5", "updated_at_last": last, "item_scraped_count": count, "item_scraped_count_last": latest,
                              "interval": interval, "is_stopped": stopped, "was_active": active})

    rows = [row(2, "10.000001", "TRUE", "true"), row(3, "9", "FALSE", "1"), row(4, "9", None, "", last=""), row(5, None, "TRUE", "FALSE", count="x", latest=None)]
    records = spark.createDataFrame(rows + [("b", "s", 2, rows[1][3])], RECORDS)
    headers = [("a", "s", f"{c}1", name) for c, name in zip("ABC", ("interval", "is_stopped", "was_active"))] + [("b", "s", "A1", "interval")]
    values = spark.createDataFrame(headers, "path string, sheet string, address string, value string")
    got = sorted(map(tuple, disagreeing_cells(records, values).collect()))
    assert got == [("a", "s", 3, "interval", "9", 10.0), ("a", "s", 3, "is_stopped", "FALSE", 1.0), ("a", "s", 3, "was_active", "1", 1.0),
                   ("a", "s", 5, "is_stopped", "TRUE", 0.0)]
