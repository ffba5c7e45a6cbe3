"""Lookup-based views: names and departments of territories and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.functions.codes import territory_code
from quietfeed.operators import report as R
from quietfeed.operators.history import latest_per_key
from quietfeed.plans.detection import candidates, load_runs
from quietfeed.plans.sql_common import detector_ctes, with_runs
from quietfeed.session import scratch_path
from quietfeed.sources.dimensions import read_departments_json, write_departments_json
from quietfeed.sources.tables import read_table


def territory_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with the territory name found by the code in its id."""
    named = R.with_territory_name(load_runs(spark, folder), read_table(spark, folder, "territories"))
    return named.select("id", "territory_uid", "code_commune", "nom_commune")


TERRITORY_NAME_JOIN_SQL = with_runs(
    """SELECT r.id, r.territory_uid, t.code_commune, t.nom_commune
FROM runs r JOIN territories t ON substr(r.territory_uid, 7) = t.code_commune
WHERE r.territory_uid IS NOT NULL"""
)


def department_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each territory's department code and name; groupings get none."""
    keys = read_table(spark, folder, "collect_runs").where(F.col("territory_uid").isNotNull()).select("territory_uid").distinct()
    return R.with_department(keys, read_table(spark, folder, "departments")).select("territory_uid", "dept_code", "dept_name")


DEPT_OF_CODE = "CASE WHEN substr(territory_uid, 1, 6) <> 'FREPCI' THEN substr(territory_uid, 7, 2) END"

DEPARTMENT_LOOKUP_SQL = f"""SELECT k.territory_uid, k.dept_code, d.dept_name FROM (
  SELECT DISTINCT territory_uid, {DEPT_OF_CODE} AS dept_code FROM collect_runs WHERE territory_uid IS NOT NULL) k
LEFT JOIN departments d ON k.dept_code = d.dept_code"""


def departments_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the department table as one JSON object file and read it back."""
    path = scratch_path(spark, "departments-json")
    write_departments_json(read_table(spark, folder, "departments"), path)
    return read_departments_json(spark, path)


DEPARTMENTS_JSON_SCAN_SQL = "SELECT dept_code, dept_name FROM departments"


def unmatched_alert_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts the report drops because their code has no territory name."""
    alerts = candidates(spark, folder)
    territories = read_table(spark, folder, "territories")
    coded = alerts.select("territory_uid", "id", F.substring("territory_uid", 7, 1 << 30).alias("code_commune"))
    return coded.join(territories.select("code_commune"), "code_commune", "left_anti").select(
        "territory_uid", "id", "code_commune"
    )


UNMATCHED_ALERT_TERRITORIES_SQL = with_runs(
    """SELECT territory_uid, id, substr(territory_uid, 7) AS code_commune FROM candidates
WHERE substr(territory_uid, 7) NOT IN (SELECT code_commune FROM territories WHERE code_commune IS NOT NULL)""",
    detector_ctes(),
)


def territory_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Territory codes listed more than once in the lookup."""
    t = read_table(spark, folder, "territories")
    return (
        t.groupBy("code_commune")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("nom_commune").alias("names"),
            F.countDistinct("code_epci").alias("groupings"),
        )
        .where(F.col("rows") > 1)
    )


TERRITORY_CODE_CONFLICTS_SQL = """SELECT code_commune, count(*) AS rows, count(DISTINCT nom_commune) AS names,
  count(DISTINCT code_epci) AS groupings FROM territories GROUP BY code_commune HAVING count(*) > 1"""


def silence_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Current silence alerts per department, with the earliest start of silence."""
    alerts = R.with_department(candidates(spark, folder), read_table(spark, folder, "departments"))
    return alerts.groupBy("dept_code").agg(
        F.max("dept_name").alias("dept_name"),
        F.count(F.lit(1)).alias("silent_territories"),
        F.min("updated_at").alias("earliest_start"),
        F.max("interval_us").alias("longest_interval_us"),
    )


SILENCE_BY_DEPARTMENT_SQL = with_runs(
    f"""SELECT c.dept_code, max(d.dept_name) AS dept_name, count(*) AS silent_territories,
  min(c.updated_at) AS earliest_start, max(c.interval_us) AS longest_interval_us
FROM (SELECT *, {DEPT_OF_CODE} AS dept_code FROM candidates) c LEFT JOIN departments d ON c.dept_code = d.dept_code
GROUP BY c.dept_code""",
    detector_ctes(),
)


def latest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status board: each territory's latest run with its name and department."""
    latest = latest_per_key(load_runs(spark, folder))
    named = R.with_territory_name(latest, read_table(spark, folder, "territories"))
    dep = R.with_department(named, read_table(spark, folder, "departments"))
    return dep.select(
        "territory_uid", "id", "updated_at", "item_scraped_count", "finish_reason", "status", "nom_commune", "dept_name"
    )


LATEST_RUN_REPORT_SQL = with_runs(
    f"""SELECT l.territory_uid, l.id, l.updated_at, l.item_scraped_count, l.finish_reason, l.status, t.nom_commune, d.dept_name
FROM latest l JOIN territories t ON substr(l.territory_uid, 7) = t.code_commune
LEFT JOIN departments d ON (CASE WHEN substr(l.territory_uid, 1, 6) <> 'FREPCI' THEN substr(l.territory_uid, 7, 2) END) = d.dept_code""",
    """latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY territory_uid
  ORDER BY updated_at DESC, id ASC NULLS LAST, item_scraped_count ASC NULLS LAST) AS _rn
  FROM runs WHERE territory_uid IS NOT NULL AND updated_at IS NOT NULL) WHERE _rn = 1)""",
)


def alert_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """The reviewer's alert table: alerts with names, department and report date."""
    return R.alert_report(
        candidates(spark, folder),
        read_table(spark, folder, "territories"),
        read_table(spark, folder, "departments"),
        as_of=as_of,
    )


ALERT_REPORT_SQL = with_runs(
    f"""SELECT c.updated_at, c.website AS "URL", c.territory_uid AS "Code", c.id, c.item_scraped_count,
  c.finish_reason AS "Statut de la collecte", c.status, c.updated_at_last, c.item_scraped_count_last,
  c.interval_us, c.is_stopped, c.was_active, c.sum_scrapped, t.code_commune AS "code commune",
  t.nom_commune AS "Nom", d.dept_name AS "Nom département", '' AS "Id de l'alerte",
  strftime(current_date, '%Y-%m-%d') AS "Date de mise à jour"
FROM candidates c JOIN territories t ON substr(c.territory_uid, 7) = t.code_commune
LEFT JOIN departments d ON (CASE WHEN substr(c.territory_uid, 1, 6) <> 'FREPCI' THEN substr(c.territory_uid, 7, 2) END) = d.dept_code""",
    detector_ctes(),
)


def unscraped_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Territories of the lookup that no run has ever reached, with their population."""
    reached = read_table(spark, folder, "collect_runs").select(territory_code("territory_uid").alias("reached")).distinct()
    listed = read_table(spark, folder, "territories").groupBy("code_commune").agg(F.max("population").alias("population"))
    return listed.join(reached, F.col("code_commune") == F.col("reached"), "left_anti")


UNSCRAPED_TERRITORIES_SQL = """SELECT code_commune, max(population) AS population FROM territories
WHERE code_commune NOT IN (SELECT substr(territory_uid, 7) FROM collect_runs WHERE territory_uid IS NOT NULL)
GROUP BY code_commune"""
