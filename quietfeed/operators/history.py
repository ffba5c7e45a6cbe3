"""Operators over a keyed run history: the stages of the silence detector.

Every per-key fact (run count, latest run, whether the key was ever active) is an
aggregate, computed with map-side partial aggregation and joined back to the
rows.  Spark's adaptive execution broadcasts that one-row-per-key table when its
measured size is small and otherwise uses a shuffle join whose skewed partitions
it splits, so neither path sends a hot key's history to a single task.  The only
ordered computation, the newest-first running sum, goes through
``ordered_scan``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietfeed.functions.time import DAY_US, days_us, epoch_micros, micros_between
from quietfeed.operators.scan import Key, Scan, bucket_width, busy_keys, ordered_scan, with_parts
from quietfeed.session import lookup_side, written_copy
from quietfeed.sources.schemas import FLAGGED_COLUMNS, PAIRED_COLUMNS, RUN_COLUMNS, STOPPED_COLUMNS

LONG_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class SilenceRules:
    """Parameters of the detector.

    ``key`` is the column that identifies a source (a territory by default, a
    website for the per-site variant).  A key needs ``min_runs`` non-null ids;
    a run is active when its count is above ``active_above``; a silence must
    last ``threshold_days`` 24-hour days.  ``bucket_seconds`` is the width of
    the time buckets that split a key's history for the running sum.
    """

    key: str = "territory_uid"
    min_runs: int = 2
    active_above: int = 9
    threshold_days: float = 12.0
    bucket_seconds: int = 7 * 86_400

    def with_threshold(self, days: float) -> "SilenceRules":
        return replace(self, threshold_days=days)

    @property
    def threshold_us(self) -> int:
        return days_us(self.threshold_days)


DEFAULT_RULES = SilenceRules()


def newest_first() -> list[Key]:
    """Newest run first: time descending (untimed runs last), then lowest id,
    then lowest count; the remaining columns only order exact ties."""
    return [
        Key("updated_at", "desc_nulls_last"),
        Key("id"),
        Key("item_scraped_count"),
        Key("territory_uid"),
        Key("website"),
        Key("finish_reason"),
        Key("status"),
    ]


def newest_bucket(width: int | Column) -> Column:
    """Time bucket of ``width`` microseconds, ascending in newest-first order; untimed runs come last."""
    return F.coalesce(-F.floor(epoch_micros("updated_at") / width), F.lit(LONG_MAX))


def latest_struct() -> Column:
    """Orderable summary of a run so that ``max`` picks the latest one:
    greatest time, then lowest id, then lowest count (nulls lose each time)."""
    return F.when(
        F.col("updated_at").isNotNull(),
        F.struct(
            F.col("updated_at").alias("t"),
            (-F.col("id")).alias("nid"),
            (-F.col("item_scraped_count")).alias("ncount"),
        ),
    )


def key_summary(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """One row per non-null key: ``runs_with_id``, ``latest`` and ``ever_active``."""
    key = rules.key
    return (
        runs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("id").alias("runs_with_id"),
            F.max(latest_struct()).alias("latest"),
            F.max(F.coalesce(F.col("item_scraped_count") > rules.active_above, F.lit(False))).alias("ever_active"),
        )
    )


def attach_summary(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Rows of sufficiently observed keys, each with its key's summary."""
    key = rules.key
    summary = written_copy(key_summary(runs, rules).where(F.col("runs_with_id") >= rules.min_runs), "key-summary")
    return runs.join(lookup_side(summary), key, "inner").select(*runs.columns, "latest", "ever_active")


def min_run_filter(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Whole history of every key with at least ``min_runs`` non-null ids."""
    return attach_summary(runs, rules).select(*runs.columns)


def latest_per_key(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Each key's latest timed run (greatest time, then lowest id, then lowest
    count), as one aggregate per key."""
    key = rules.key
    row = F.struct(*[F.col(c) for c in runs.columns])
    ordered = F.struct(
        F.col("updated_at"),
        (-F.col("id")).alias("nid"),
        (-F.col("item_scraped_count")).alias("ncount"),
        row.alias("row"),
    )
    best = (
        runs.where(F.col(key).isNotNull() & F.col("updated_at").isNotNull())
        .groupBy(key)
        .agg(F.max(ordered).alias("best"))
    )
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in runs.columns])


def _paired(attached: DataFrame, cols: list[str]) -> DataFrame:
    return attached.where(F.col("latest").isNotNull()).select(
        *cols,
        F.col("latest.t").alias("updated_at_last"),
        (-F.col("latest.ncount")).alias("item_scraped_count_last"),
        F.col("ever_active"),
    )


def pair_with_latest(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Every run of a sufficiently observed key with its key's latest time and count."""
    return _paired(attach_summary(runs, rules), runs.columns).select(*runs.columns, *PAIRED_COLUMNS[-2:])


def add_flags(paired: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """``interval_us`` to the latest run, ``is_stopped`` and ``was_active``."""
    return paired.withColumns(
        {
            "interval_us": micros_between("updated_at", "updated_at_last"),
            "is_stopped": F.coalesce(F.col("item_scraped_count_last") == 0, F.lit(False)),
            "was_active": F.coalesce(F.col("item_scraped_count") > rules.active_above, F.lit(False)),
        }
    )


def _true_false(c: Column) -> Column:
    return F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def spreadsheet_flags(paired: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """The flags as a spreadsheet shows them: fractional days and TRUE/FALSE text."""
    return paired.withColumns(
        {
            "interval_days": micros_between("updated_at", "updated_at_last") / F.lit(float(DAY_US)),
            "is_stopped_text": _true_false(F.coalesce(F.col("item_scraped_count_last") == 0, F.lit(False))),
            "was_active_text": _true_false(F.coalesce(F.col("item_scraped_count") > rules.active_above, F.lit(False))),
        }
    )


def stopped_runs(summary: DataFrame) -> int:
    """The number of runs with an id of all keys whose latest run yielded nothing."""
    return summary.where(F.col("latest.ncount") == 0).agg(F.sum("runs_with_id")).first()[0] or 0


def reverse_running_sum(stopped: DataFrame, rules: SilenceRules = DEFAULT_RULES, rows: int | None = None,
                        busy: DataFrame | None = None) -> DataFrame:
    """``sum_scrapped``: counts summed from the newest run back to each run,
    row by row; null counts add nothing and give null on their own row.
    ``rows`` is about the number of rows, and ``busy`` the :func:`busy_keys`, if known."""
    summed = ordered_scan(
        with_parts(stopped, rules.key, busy),
        keys=[rules.key],
        order=newest_first(),
        bucket=newest_bucket(bucket_width(rules.bucket_seconds)),
        scans=[Scan("_sum", F.col("item_scraped_count"), "sum", "before", True)],
        rows=rows,
    )
    return summed.withColumn(
        "sum_scrapped", F.when(F.col("item_scraped_count").isNotNull(), F.col("_sum"))
    ).drop("_sum", "_parts")


def qualifying(rows: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Runs inside the trailing zero streak, at least the threshold before the latest run."""
    return rows.where((F.col("sum_scrapped") == 0) & (F.col("interval_us") >= F.lit(rules.threshold_us)))


def furthest_per_key(rows: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DataFrame:
    """Per key, the row with the largest ``interval_us``, ties to the lowest id."""
    cols = rows.columns
    ordered = F.struct(
        F.col("interval_us"),
        (-F.col("id")).alias("nid"),
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    best = rows.groupBy(rules.key).agg(F.max(ordered).alias("best"))
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in cols])


def key_set_filter(rows: DataFrame, keys: DataFrame, key: str = "territory_uid") -> DataFrame:
    """Rows whose key is in ``keys`` (a left semi join)."""
    # The keys are hashed, so that no task sorts all rows of a busy key.
    return rows.join(keys.select(key).hint("shuffle_hash"), key, "left_semi").select(*rows.columns)


def ever_active_keys_from(stopped: DataFrame, key: str = "territory_uid") -> DataFrame:
    """Keys of ``stopped`` rows with at least one active run."""
    return stopped.groupBy(key).agg(F.max("was_active").alias("_a")).where("_a").select(key)


@dataclass
class DetectorStages:
    """The lazy DataFrames of one detector run, in stage order."""

    runs: DataFrame
    sufficient: DataFrame
    paired: DataFrame
    flagged: DataFrame
    flagged_text: DataFrame
    stopped: DataFrame
    ever_active_rows: DataFrame
    ever_active_keys: DataFrame
    qualifying: DataFrame
    candidates: DataFrame

    NAMES = (
        "runs",
        "sufficient",
        "paired",
        "flagged",
        "flagged_text",
        "stopped",
        "ever_active_rows",
        "ever_active_keys",
        "qualifying",
        "candidates",
    )

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, getattr(self, n)) for n in self.NAMES]


def detect_silences(runs: DataFrame, rules: SilenceRules = DEFAULT_RULES) -> DetectorStages:
    """All stages of the detector over a run table.

    The one-row-per-key summary is written at once, under the checkpoint folder.
    ``runs`` must have the seven run columns.  The result is lazy; the stages
    share one plan, so writing several of them should start from a persisted or
    written copy of ``runs``.
    """
    runs = runs.select(*RUN_COLUMNS)
    key = rules.key
    summary = written_copy(key_summary(runs, rules).where(F.col("runs_with_id") >= rules.min_runs), "key-summary")
    attached = runs.join(lookup_side(summary), key, "inner")
    sufficient = attached.select(*RUN_COLUMNS)
    paired_x = _paired(attached, RUN_COLUMNS)
    paired = paired_x.select(*PAIRED_COLUMNS)
    flagged_x = add_flags(paired_x, rules)
    flagged = flagged_x.select(*FLAGGED_COLUMNS)
    flagged_text = spreadsheet_flags(paired, rules)
    rows, busy = stopped_runs(summary), busy_keys(summary, key, "runs_with_id")
    stopped_x = reverse_running_sum(flagged_x.where("is_stopped"), rules, rows, busy)
    stopped = stopped_x.select(*STOPPED_COLUMNS)
    # The sum runs per key, so keys that were never active can go before it.
    ever_active_rows = reverse_running_sum(flagged_x.where("is_stopped and ever_active"), rules, rows, busy).select(*STOPPED_COLUMNS)
    ever_active_keys = summary.where(
        F.col("latest").isNotNull() & (F.col("latest.ncount") == 0) & F.col("ever_active")
    ).select(key)
    qual = qualifying(ever_active_rows, rules)
    candidates = furthest_per_key(qual, rules)
    return DetectorStages(
        runs=runs,
        sufficient=sufficient,
        paired=paired,
        flagged=flagged,
        flagged_text=flagged_text,
        stopped=stopped,
        ever_active_rows=ever_active_rows,
        ever_active_keys=ever_active_keys,
        qualifying=qual,
        candidates=candidates,
    )
