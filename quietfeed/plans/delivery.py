"""The daily hand-over of new alerts to the reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietfeed.operators.report import with_department, with_territory_name
from quietfeed.operators.reviews import unsent_alerts
from quietfeed.operators.workbooks import resolve_values, sheet_records
from quietfeed.plans.ingest import refreshed_detection
from quietfeed.plans.workbooks import decode_workbook_files, export_review_workbooks
from quietfeed.session import scratch_path
from quietfeed.sources.tables import read_table

DELIVERED_COLUMNS = ["territory_uid", "id", "updated_at", "website", "finish_reason", "nom_commune", "dept_name"]


def deliver_alerts(alerts: DataFrame, sent_workbooks: DataFrame, territories: DataFrame, departments: DataFrame, out: str) -> DataFrame:
    """Write the alerts that reviewers haven't been sent as one workbook per department.

    Returns the delivered rows, which also lie at ``out/delivered``; the workbooks are in
    ``out/workbooks``, each with a sheet 'candidates'.  Once these are among ``sent_workbooks``,
    the same alerts are not delivered again.  Alerts of territories without a name wait until the
    lookup has one.
    """
    spark = alerts.sparkSession
    cells = spark.read.parquet(decode_workbook_files(sent_workbooks, f"{out}/sent")["cells"]).where("sheet = 'candidates'")
    new = unsent_alerts(alerts, sheet_records(resolve_values(cells), cells), sent_workbooks)
    named = with_department(with_territory_name(new, territories), departments)
    named.select(*DELIVERED_COLUMNS).write.mode("overwrite").parquet(f"{out}/delivered")
    delivered = spark.read.parquet(f"{out}/delivered")
    export_review_workbooks({"candidates": delivered}, f"{out}/workbooks")
    return delivered


def daily_alert_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole daily job: merge the new exports, detect silences and deliver the alerts not sent yet."""
    out = out or scratch_path(spark, "delivery")
    alerts = refreshed_detection(spark, folder, f"{out}/refresh")
    tables = [read_table(spark, folder, name) for name in ("review_workbooks", "territories", "departments")]
    return deliver_alerts(alerts, *tables, out=out)
