"""A silence-alert table kept current while run records stream in.

Between batches every source's runs are kept by day, and for each day a few numbers that tell whether a
silence can start there.  Sources are dealt into a fixed number of groups, whose states are read and written
day by day.  A batch updates the sources it touches, however late their runs arrive.  Their new alerts
replace the old ones in the next version of the alert table.  Each batch writes its own version, so a batch that is replayed after
a failure replaces its own output.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor, StatefulProcessorHandle

from quietfeed.functions.time import DAY_US, epoch_micros
from quietfeed.operators.history import DEFAULT_RULES, SilenceRules
from quietfeed.operators.normalize import normalize_runs
from quietfeed.session import ship_code
from quietfeed.sources.schemas import RUN_COLUMNS, STOPPED_COLUMNS
from quietfeed.streaming import store

EPOCH = datetime(1970, 1, 1)
TIME, IDENT, COUNT = (RUN_COLUMNS.index(c) for c in ("updated_at", "id", "item_scraped_count"))
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

#: Groups of sources with a common state. Checkpoints depend on the number.
GROUPS = 128

#: A run's columns in order, its time in microseconds.
Run = tuple[Any, ...]


def _newest_first(run: Run) -> tuple:
    return -run[TIME], run[IDENT] is None, run[IDENT] or 0, run[COUNT] is None, run[COUNT] or 0


def _distance(run: Run) -> tuple:
    """Greatest for the run furthest back, then for the lowest id."""
    return -run[TIME], run[IDENT] is not None, -(run[IDENT] or 0), [(v is not None, v) for v in run]


def _counted(runs: Counter[Run]) -> Iterator[tuple[Run, int, int]]:
    """(run, copies, sum of the newer runs' counts) of the runs with a count, newest first."""
    total = 0
    for run in sorted(runs, key=_newest_first):
        if run[COUNT] is not None:
            yield run, runs[run], total
            total += run[COUNT] * runs[run]


def day_summary(runs: Counter[Run]) -> tuple:
    """(total, lowest and highest running sum, time, id and count of the latest run) of a day."""
    sums = [newer + run[COUNT] * n for run, copies, newer in _counted(runs) for n in (1, copies)]
    latest = min(runs, key=_newest_first)
    return sums[-1] if sums else 0, min(sums, default=None), max(sums, default=None), latest[TIME], latest[IDENT], latest[COUNT]


def furthest_at(runs: Counter[Run], wanted: int) -> Run | None:
    """The run furthest back at which the day's running sum is ``wanted``."""
    def reached(count: int, copies: int, newer: int) -> bool:
        return wanted == newer if count == 0 else (wanted - newer) % count == 0 and 1 <= (wanted - newer) // count <= copies

    return max((run for run, copies, newer in _counted(runs) if reached(run[COUNT], copies, newer)), key=_distance, default=None)


def _entries(text: str | None) -> dict[str, str]:
    """Stored values by source: a line for each, with a tab between the two, which are JSON and so hold neither."""
    return dict(line.split("\t", 1) for line in text.split("\n")) if text else {}


def _text(entries: dict[str, str]) -> str:
    return "\n".join(f"{source}\t{value}" for source, value in entries.items())


def _runs(text: str | None) -> Counter[Run]:
    return Counter({tuple(run): copies for run, copies in json.loads(text or "[]")})


class SourceHistories(StatefulProcessor):
    """The runs of a group of sources; gives the current alert, or nulls, of each source that a batch touches.

    A day's runs of the whole group are one state value, since a call to the state store costs more than reading them.
    """

    def __init__(self, rules: SilenceRules):
        self.rules = rules

    def init(self, handle: StatefulProcessorHandle) -> None:
        #: By source: the number of runs with an id, and whether it was ever active.
        self.facts = handle.getValueState("facts", "facts string")
        self.runs = handle.getMapState("runs", "day long", "runs string")
        self.days = handle.getMapState("days", "day long", "summaries string")

    def close(self) -> None:
        pass

    def _stored(self, state: MapState, day: int) -> dict[str, str]:
        value = state.getValue((day,))
        return _entries(value[0] if value else None)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        source_at, above = RUN_COLUMNS.index(self.rules.key), self.rules.active_above
        with_id: Counter[str] = Counter()
        active: set[str] = set()
        new: dict[int, dict[str, Counter[Run]]] = defaultdict(lambda: defaultdict(Counter))
        for row in rows:
            run = tuple(json.loads(row.run).values())
            source = run[source_at]
            with_id[source] += run[IDENT] is not None
            if (run[COUNT] or 0) > above:
                active.add(source)
            # Untimed runs are older than all others, so no silence depends on their counts.
            if run[TIME] is not None:
                new[run[TIME] // DAY_US][source][run] += 1
        names = {source: json.dumps(source) for source in with_id}
        known, eligible = _entries(self.facts.get()[0] if self.facts.exists() else None), set()
        for source, name in names.items():
            before, was_active = json.loads(known.get(name, "[0, false]"))
            facts = before + with_id[source], was_active or source in active
            known[name] = json.dumps(facts)
            if facts[0] >= self.rules.min_runs and facts[1]:
                eligible.add(name)
        self.facts.update((_text(known),))
        for day, added in new.items():
            stored, summaries = self._stored(self.runs, day), self._stored(self.days, day)
            for source, more in added.items():
                name = names[source]
                runs = _runs(stored[name]) + more if name in stored else more
                stored[name], summaries[name] = json.dumps(list(runs.items())), json.dumps(day_summary(runs))
            self.runs.updateValue((day,), (_text(stored),))
            self.days.updateValue((day,), (_text(summaries),))
        alerts = self._alerts(eligible)
        for source, name in names.items():
            alert = alerts.get(name, {})
            yield Row(changed=source, **{c: alert.get(c) for c in STOPPED_COLUMNS})

    def _alerts(self, sources: set[str]) -> dict[str, dict[str, Any]]:
        """The alerts of those of ``sources`` that are silent."""
        latest: dict[str, int] = {}
        newer: Counter[str] = Counter()
        possible: dict[int, dict[str, int]] = defaultdict(dict)
        for day, text in sorted(((day[0], value[0]) for day, value in self.days.iterator()), reverse=True):
            for source, summary in _entries(text).items():
                if source not in sources:
                    continue
                total, low, high, latest_t, _, latest_count = json.loads(summary)
                if source not in latest:
                    if latest_count != 0:
                        sources.remove(source)
                        continue
                    latest[source] = latest_t
                # A silence that starts on a later day than this is too short.
                if latest[source] - day * DAY_US >= self.rules.threshold_us and low is not None and low <= -newer[source] <= high:
                    possible[day][source] = -newer[source]
                newer[source] += total
        alerts = {}
        for day in sorted(possible):
            wanted = {source: reached for source, reached in possible[day].items() if source in latest}
            stored = self._stored(self.runs, day) if wanted else {}
            for source, reached in wanted.items():
                run = furthest_at(_runs(stored[source]), reached)
                if run:
                    last = latest.pop(source)
                    if last - run[TIME] >= self.rules.threshold_us:
                        alerts[source] = self._alert(run, last)
        return alerts

    def _alert(self, run: Run, latest: int) -> dict[str, Any]:
        return dict(zip(RUN_COLUMNS, run)) | {
            "updated_at": EPOCH + timedelta(microseconds=run[TIME]), "updated_at_last": EPOCH + timedelta(microseconds=latest),
            "item_scraped_count_last": 0, "interval_us": latest - run[TIME], "is_stopped": True,
            "was_active": run[COUNT] > self.rules.active_above, "sum_scrapped": 0}


ALERT = ("updated_at timestamp_ntz, website string, territory_uid string, id long, item_scraped_count long, finish_reason string, status string, "
         "updated_at_last timestamp_ntz, item_scraped_count_last long, interval_us long, is_stopped boolean, was_active boolean, sum_scrapped long")


def publish_alerts(changes: DataFrame, batch_id: int, state: str, rules: SilenceRules = DEFAULT_RULES) -> None:
    """Write ``state/alerts/version=N``: the version before it, with the alerts of the changed sources replaced."""
    alerts = changes.where("updated_at is not null").select(*STOPPED_COLUMNS)
    if batch_id > 0:
        previous = f"{state}/alerts/version={batch_id - 1}"
        if not store.exists(changes.sparkSession, f"{previous}/_SUCCESS"):
            raise FileNotFoundError(f"{previous} is missing, so the alerts of unchanged sources are unknown; start again with a new checkpoint")
        kept = changes.sparkSession.read.parquet(previous)
        alerts = alerts.union(kept.join(changes.select(F.col("changed").alias(rules.key)), rules.key, "left_anti").select(*STOPPED_COLUMNS))
    alerts.write.mode("overwrite").parquet(f"{state}/alerts/version={batch_id}")


def start_detection(raw_runs: DataFrame, state: str, checkpoint: str, rules: SilenceRules = DEFAULT_RULES,
                    available_now: bool = True) -> StreamingQuery:
    """Start keeping ``state/alerts`` current from a stream of raw run records.

    The sources' histories are kept in the checkpoint folder, in Spark's RocksDB state store.
    """
    spark = raw_runs.sparkSession
    ship_code()
    written: list[int] = []

    def publish(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        try:
            publish_alerts(changes, batch_id, state, rules)
        finally:
            changes.unpersist()
        # A replay needs the version before; older ones of this run can go.
        written.append(batch_id)
        while written[0] < batch_id - 1:
            store.remove(spark, f"{state}/alerts/version={written.pop(0)}")

    runs = normalize_runs(raw_runs).where(F.col(rules.key).isNotNull()).withColumn("updated_at", epoch_micros("updated_at"))
    # One text column crosses to Python faster than a run's seven.
    run = F.to_json(F.struct(*RUN_COLUMNS), {"ignoreNullFields": "false"}).alias("run")
    changes = runs.select(F.pmod(F.xxhash64(rules.key), F.lit(GROUPS)).alias("group"), run).groupBy("group").transformWithState(
        statefulProcessor=SourceHistories(rules), outputStructType=f"changed string, {ALERT}", outputMode="Update", timeMode="None")
    writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STORE_KEY)
    spark.conf.set(STORE_KEY, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE_KEY, before)


def current_alerts(spark: SparkSession, state: str) -> DataFrame:
    """The alert table of the last committed batch."""
    versions = store.list_versions(spark, f"{state}/alerts")
    if not versions:
        raise FileNotFoundError(f"no alert table under {state}")
    return spark.read.parquet(f"{state}/alerts/version={versions[-1]}").select(*STOPPED_COLUMNS)
