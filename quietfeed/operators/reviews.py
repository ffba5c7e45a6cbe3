"""Review sheets read back: what reviewers were sent, and whether the saved values hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKED = ("interval", "is_stopped", "was_active")
ACTIVE_ABOVE = 9
#: An interval in days agrees within this, about a second.
INTERVAL_TOLERANCE = 1e-5
_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _sent_territories(records: DataFrame, workbooks: DataFrame, sheet: str) -> DataFrame:
    """(sent, workbooks, last_sent_at) for every territory that a sheet of that name lists."""
    listed = records.where(F.col("sheet") == sheet).select("path", F.col("values")["territory_uid"].alias("sent")).where("sent is not null")
    return listed.distinct().join(workbooks.select("path", "modified_at"), "path", "left").groupBy("sent").agg(
        F.count("*").alias("workbooks"), F.max("modified_at").alias("last_sent_at"))


def unsent_alerts(alerts: DataFrame, records: DataFrame, workbooks: DataFrame, sheet: str = "candidates") -> DataFrame:
    """The alerts that no workbook lists since their silence began.

    A workbook from before that told of an earlier silence.
    """
    sent = _sent_territories(records, workbooks, sheet)
    told = (F.col("territory_uid") == F.col("sent")) & (F.col("last_sent_at") >= F.col("updated_at"))
    return alerts.join(sent, told, "left_anti")


def alert_followup(alerts: DataFrame, records: DataFrame, workbooks: DataFrame, sheet: str = "candidates") -> DataFrame:
    """Territories alerted now or listed in a sent workbook, with status 'open', 'closed' or 'new'.

    ``records`` are sheet rows as maps; ``workbooks`` holds path and modified_at.
    """
    sent = _sent_territories(records, workbooks, sheet)
    now = alerts.select("territory_uid", F.col("id").alias("alert_id"))
    status = F.when(F.col("sent").isNull(), "new").when(F.col("territory_uid").isNull(), "closed").otherwise("open")
    return now.join(sent, F.col("territory_uid") == F.col("sent"), "full").select(
        F.coalesce("territory_uid", "sent").alias("territory_uid"), status.alias("status"), "alert_id",
        F.coalesce("workbooks", F.lit(0)).cast("bigint").alias("workbooks"), "last_sent_at")


def _number(value: Column) -> Column:
    return F.when(value.rlike(_NUMBER), value.try_cast("double"))


def disagreeing_cells(records: DataFrame, values: DataFrame) -> DataFrame:
    """Saved intervals and flags that the run cells of the same row contradict.

    ``records`` are sheet rows as maps and ``values`` the cells they come from, whose first row
    tells which sheets have all the checked columns.  Empty cells are not checked, nor is an
    interval without both of its times.
    """
    headers = values.where(F.col("address").rlike("^[A-Z]+1$") & F.col("value").isin(*CHECKED))
    sheets = headers.groupBy("path", "sheet").agg(F.count_distinct("value").alias("n")).where(F.col("n") == len(CHECKED))

    def cell(name: str) -> Column:
        return F.col("values")[name]

    expected = {
        "interval": _number(cell("updated_at_last")) - _number(cell("updated_at")),
        "is_stopped": F.coalesce(_number(cell("item_scraped_count_last")) == 0, F.lit(False)).cast("double"),
        "was_active": F.coalesce(_number(cell("item_scraped_count")) > ACTIVE_ABOVE, F.lit(False)).cast("double"),
    }
    rows = records.join(sheets, ["path", "sheet"], "left_semi").select("path", "sheet", "row", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), cell(name).alias("stored"), value.alias("expected"))
        for name, value in expected.items()])).alias("c")).select("path", "sheet", "row", "c.*")
    flag = F.when(F.upper("stored") == "TRUE", 1.0).when(F.upper("stored") == "FALSE", 0.0)
    agrees = F.when(F.col("column_name") == "interval", F.abs(_number(F.col("stored")) - F.col("expected")) <= INTERVAL_TOLERANCE).otherwise(
        flag == F.col("expected"))
    return rows.where((F.col("stored") != "") & F.col("expected").isNotNull() & ~F.coalesce(agrees, F.lit(False)))
