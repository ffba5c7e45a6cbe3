"""Shared pieces of the SQL statements (DuckDB dialect) that state what each
job returns; the tests compare the jobs with them.

Each statement is complete and reads the raw tables, registered as views under
their own names.
"""


def normalized_cte(name: str, source: str, extra: str) -> str:
    """CTEs ``{name}_zoned`` and ``{name}``: ``source`` normalised into the run
    table, followed by the columns in ``extra``."""
    return rf"""
{name}_zoned AS (
  SELECT *,
    regexp_full_match(updated_at, '(\d{{4}}-\d{{2}}-\d{{2}})[T ](\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)(Z|[+-]\d{{2}}:\d{{2}})?') AS _ok,
    regexp_extract(updated_at, '([+-]\d{{2}}:\d{{2}})$', 1) AS _zone
  FROM {source}
),
{name} AS (
  SELECT
    CASE WHEN _ok THEN
      try_cast(substr(updated_at, 1, 10) || ' ' || substr(updated_at, 12, length(updated_at) - 11 - CASE WHEN _zone <> '' THEN 6 WHEN updated_at LIKE '%Z' THEN 1 ELSE 0 END) AS TIMESTAMP)
      - to_minutes(CASE WHEN _zone = '' THEN 0 ELSE (CASE WHEN substr(_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(_zone, 2, 2) AS INTEGER) * 60 + CAST(substr(_zone, 5, 2) AS INTEGER)) END)
    END AS updated_at,
    website,
    territory_uid,
    id,
    CASE WHEN coalesce(map_contains(infos.stats, 'item_scraped_count'), false)
         THEN try_cast(infos.stats['item_scraped_count'] AS BIGINT) ELSE 0 END AS item_scraped_count,
    CASE WHEN coalesce(map_contains(infos.stats, 'finish_reason'), false)
         THEN infos.stats['finish_reason'] ELSE '0' END AS finish_reason,
    status,
    {extra}
  FROM {name}_zoned
)"""


# collect_runs normalised into the seven-column run table: ISO 8601 text to UTC
# (offset subtracted, none meaning UTC, anything else null), the nested count
# with default 0 and the finish reason with default '0'.
RUNS_CTE = normalized_cte("runs", "collect_runs", "export_file, infos AS raw_infos")

NEWEST_FIRST = (
    "updated_at DESC NULLS LAST, id ASC NULLS LAST, item_scraped_count ASC NULLS LAST, "
    "website ASC NULLS LAST, finish_reason ASC NULLS LAST, status ASC NULLS LAST"
)


RUN_COLS = "updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status"


def detector_ctes(key: str = "territory_uid", threshold_days: int = 12, source: str = "runs", within: str = "") -> str:
    """The detector's stages as CTEs over a run table named ``source``.

    ``within`` names extra leading columns that split the input into separate
    histories (such as an as-of day), each detected on its own.
    """
    thr = threshold_days * 86_400_000_000
    part = f"{within}, {key}" if within else key
    lead = f"{within}, " if within else ""
    return f"""
sufficient AS (
  SELECT {lead}{RUN_COLS} FROM (
    SELECT *, count(id) OVER (PARTITION BY {part}) AS _n FROM {source} WHERE {key} IS NOT NULL) WHERE _n >= 2
),
paired AS (
  SELECT * FROM (
    SELECT *, first_value(updated_at) OVER _w AS updated_at_last, first_value(item_scraped_count) OVER _w AS item_scraped_count_last
    FROM sufficient WINDOW _w AS (PARTITION BY {part} ORDER BY {NEWEST_FIRST}))
  WHERE updated_at_last IS NOT NULL
),
flagged AS (
  SELECT *, epoch_us(updated_at_last) - epoch_us(updated_at) AS interval_us,
    coalesce(item_scraped_count_last = 0, false) AS is_stopped,
    coalesce(item_scraped_count > 9, false) AS was_active
  FROM paired
),
flagged_text AS (
  SELECT {lead}{RUN_COLS}, updated_at_last, item_scraped_count_last,
    (epoch_us(updated_at_last) - epoch_us(updated_at)) / 86400000000.0 AS interval_days,
    CASE WHEN item_scraped_count_last = 0 THEN 'TRUE' ELSE 'FALSE' END AS is_stopped_text,
    CASE WHEN item_scraped_count > 9 THEN 'TRUE' ELSE 'FALSE' END AS was_active_text
  FROM paired
),
stopped AS (
  SELECT *, CASE WHEN item_scraped_count IS NOT NULL THEN CAST(sum(item_scraped_count) OVER (
      PARTITION BY {part} ORDER BY {NEWEST_FIRST}
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS sum_scrapped
  FROM flagged WHERE is_stopped
),
ever_active_keys AS (
  SELECT {part} FROM stopped GROUP BY {part} HAVING bool_or(was_active)
),
ever_active_rows AS (
  SELECT * EXCLUDE (_ea) FROM (SELECT *, bool_or(was_active) OVER (PARTITION BY {part}) AS _ea FROM stopped) WHERE _ea
),
qualifying AS (
  SELECT * FROM ever_active_rows WHERE sum_scrapped = 0 AND interval_us >= {thr}
),
candidates AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY interval_us DESC, id ASC NULLS LAST) AS _rn
    FROM qualifying) WHERE _rn = 1
)"""


def with_runs(body: str, extra_ctes: str = "") -> str:
    """A full statement: the run CTE, optional more CTEs, then ``body``."""
    ctes = RUNS_CTE + ("," + extra_ctes if extra_ctes else "")
    return f"WITH {ctes}\n{body}"
