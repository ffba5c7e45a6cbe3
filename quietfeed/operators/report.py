"""Report enrichment: territory names and departments for runs and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietfeed.functions.codes import department_code, territory_code

# Column labels of the reviewer's alert report, by source column.
REPORT_LABELS = {
    "departement": "Nom département",
    "territory_uid": "Code",
    "nom commune": "Nom",
    "website": "URL",
    "finish_reason": "Statut de la collecte",
}
ALERT_ID_LABEL = "Id de l'alerte"
UPDATED_LABEL = "Date de mise à jour"


def with_territory_name(rows: DataFrame, territories: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Inner join of rows to the territory table on the code taken from the id.

    Unmatched rows drop and a code listed n times gives n rows.  The join is
    left to adaptive execution: the territory table is broadcast when it is
    measured small, otherwise both sides are shuffled and skewed codes split.
    """
    lookup = territories.select(
        F.col("code_commune").alias("_code"), F.col("nom_commune"), *[F.col(c) for c in (keep or [])]
    )
    coded = rows.where(F.col("territory_uid").isNotNull()).withColumn("_code", territory_code("territory_uid"))
    return coded.join(lookup, "_code", "inner").withColumnRenamed("_code", "code_commune")


def with_department(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Left join of rows to the fixed-size department table by the 2-character
    code; groupings of communes and unknown codes get null."""
    lookup = departments.select(F.col("dept_code").alias("_dc"), "dept_name")
    coded = rows.withColumn("dept_code", department_code("territory_uid"))
    return coded.join(lookup, coded["dept_code"] == lookup["_dc"], "left").drop("_dc")


def alert_report(
    alerts: DataFrame,
    territories: DataFrame,
    departments: DataFrame,
    as_of: date | None = None,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Reviewer's table: alerts with territory and department names, an empty
    alert-id column and the report date, with the reviewer's labels."""
    labels = {**REPORT_LABELS, **(labels or {})}
    named = with_territory_name(alerts, territories)
    dep = with_department(named, departments)
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    cols = alerts.columns
    out = dep.select(
        *cols,
        F.col("code_commune").alias("code commune"),
        F.col("nom_commune").alias("nom commune"),
        F.col("dept_name").alias("departement"),
        F.lit("").alias(ALERT_ID_LABEL),
        F.date_format(day, "yyyy-MM-dd").alias(UPDATED_LABEL),
    )
    return out.withColumnsRenamed({k: v for k, v in labels.items() if k in out.columns})
