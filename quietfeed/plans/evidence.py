"""Why sources may be silent: what their scrapers reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietfeed.operators import evidence as E
from quietfeed.plans.detection import RAW_RUNS_TABLE, candidates
from quietfeed.plans.sql_common import detector_ctes, with_runs
from quietfeed.sources.tables import read_table


def silence_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For each alert, whether the source still answers: pages, missing pages and new websites."""
    return E.silence_evidence(read_table(spark, folder, RAW_RUNS_TABLE), candidates(spark, folder))


def _mean_sql(stat: str, side: str) -> str:
    value = f"raw_infos.stats['{stat}']"
    return (f"sum(CASE WHEN regexp_full_match({value}, '[0-9]+') THEN CAST({value} AS DOUBLE) ELSE 0 END) FILTER (WHERE {side})"
            f" / nullif(count(*) FILTER (WHERE {side} AND cardinality(raw_infos.stats) > 0), 0)")


SILENCE_EVIDENCE_SQL = with_runs(
    f"""SELECT territory_uid, alert_id AS id, count(*) FILTER (WHERE NOT silent) AS runs_before, count(*) FILTER (WHERE silent) AS runs_silent,
  {_mean_sql(E.PAGES, "NOT silent")} AS pages_before, {_mean_sql(E.PAGES, "silent")} AS pages_silent,
  {_mean_sql(E.NOT_FOUND, "NOT silent")} AS not_found_before, {_mean_sql(E.NOT_FOUND, "silent")} AS not_found_silent,
  len(list_filter(coalesce(list(DISTINCT website) FILTER (WHERE silent AND website IS NOT NULL), []),
    lambda x: NOT list_contains(coalesce(list(DISTINCT website) FILTER (WHERE NOT silent AND website IS NOT NULL), []), x))) > 0 AS new_website
FROM (SELECT r.*, c.id AS alert_id, r.updated_at >= c.updated_at AS silent FROM runs r JOIN candidates c ON r.territory_uid = c.territory_uid
  WHERE r.updated_at IS NOT NULL)
GROUP BY territory_uid, alert_id""",
    detector_ctes(),
)


def scraper_error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Scraper failures by the error that ended them, and how many of the territories touched are silent now."""
    return E.error_groups(read_table(spark, folder, RAW_RUNS_TABLE), candidates(spark, folder))


SCRAPER_ERROR_GROUPS_SQL = with_runs(
    r"""SELECT regexp_extract(trace, '([^\n:]*)(:[^\n]*)?$', 1).trim(E' \t\r\n') AS error_type, count(*) AS runs,
  count(DISTINCT territory_uid) AS territories,
  count(DISTINCT territory_uid) FILTER (WHERE territory_uid IN (SELECT territory_uid FROM candidates)) AS silent_territories,
  min(updated_at) AS first_at, max(updated_at) AS last_at
FROM (SELECT *, rtrim(raw_infos.stats['last_error'], E' \t\r\n') AS trace FROM runs) WHERE trace <> '' GROUP BY 1""",
    detector_ctes(),
)
