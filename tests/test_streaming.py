"""Streaming jobs survive stops, restarts and a failing batch; the records
are made up for the tests."""

import json
from collections import Counter

import pytest

from quietfeed.operators.history import detect_silences
from quietfeed.operators.normalize import normalize_runs
from quietfeed.session import scratch_path
from quietfeed.sources.schemas import RAW_RUN, STOPPED_COLUMNS
from quietfeed.streaming import detection, ingest


def _export(i, n):
    recs = [{"id": i * 100 + j, "territory_uid": "FRCOMM01001", "updated_at": f"2024-05-{10 + j:02d}T10:00:00",
             "infos": {"stats": {"item_scraped_count": j}}} for j in range(n)]
    return json.dumps(recs)


def _land(spark, files, folder):
    for name, body in files:
        spark.createDataFrame([(name, body)], "file_name string, body string").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema("file_name string, body string").option("maxFilesPerTrigger", 1).parquet(folder)


def test_ingest_resumes_without_loss_or_doubling(spark):
    work = scratch_path(spark, "t-ingest")
    first = [(f"exports/incoming/f{i}.json", _export(i, 3)) for i in range(3)] + [("exports/incoming/bad.json", "[{")]
    _land(spark, first, f"{work}/in")
    ingest.start_ingest(_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck").awaitTermination()
    _land(spark, [(f"exports/incoming/g{i}.json", _export(10 + i, 2)) for i in range(2)], f"{work}/in")
    ingest.start_ingest(_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck").awaitTermination()
    runs = ingest.ingested_runs(spark, f"{work}/out")
    assert runs.count() == 3 * 3 + 2 * 2
    assert runs.select("id").distinct().count() == 13
    assert [r.file_name for r in ingest.quarantined_files(spark, f"{work}/out").collect()] == ["exports/incoming/bad.json"]


def test_ingest_batch_replay_is_idempotent(spark):
    work = scratch_path(spark, "t-replay")
    batch = spark.createDataFrame([("exports/incoming/a.json", _export(1, 4))], "file_name string, body string")
    ingest.ingest_batch(batch, 0, f"{work}/out")
    ingest.ingest_batch(batch, 0, f"{work}/out")
    assert ingest.ingested_runs(spark, f"{work}/out").count() == 4


def _raw_rows(spark, rows):
    data = [(i, t, f"2024-03-{d:02d}T10:00:00", "w", "success", {"stats": {"item_scraped_count": str(c)}}) for i, t, d, c in rows]
    return spark.createDataFrame(data, RAW_RUN)


ARRIVALS = [
    [(1, "FRCOMM01001", 1, 50), (2, "FRCOMM01001", 2, 0), (3, "FRCOMM02002", 1, 20)],
    [(4, "FRCOMM01001", 20, 0), (5, "FRCOMM02002", 5, 0)],
    [(6, "FRCOMM02002", 25, 0), (7, "FRCOMM01001", 15, 4)],  # a late run that breaks the first silence
]


def _land_runs(spark, rows, folder):
    _raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _detect(spark, work):
    stream = spark.readStream.schema(RAW_RUN).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    detection.start_detection(stream, f"{work}/state", f"{work}/ck").awaitTermination()
    return sorted(tuple(r) for r in detection.current_alerts(spark, f"{work}/state").collect())


def _batch_alerts(spark, rows):
    runs = normalize_runs(_raw_rows(spark, rows))
    return sorted(tuple(r) for r in detect_silences(runs).candidates.select(*STOPPED_COLUMNS).collect())


def test_detection_stream_matches_batch_and_survives_failure(spark, monkeypatch):
    work = scratch_path(spark, "t-detect")
    calls = {"n": 0}
    publish = detection.publish_alerts

    def flaky(changes, batch_id, *rest):
        calls["n"] += 1
        if batch_id == 1 and calls["n"] == 2:
            publish(changes.limit(0), batch_id, *rest)
            raise RuntimeError("made-up executor loss")
        publish(changes, batch_id, *rest)

    monkeypatch.setattr(detection, "publish_alerts", flaky)
    for rows in ARRIVALS:
        _land_runs(spark, rows, f"{work}/in")
    with pytest.raises(Exception):
        _detect(spark, work)
    got = _detect(spark, work)
    assert got == _batch_alerts(spark, [r for batch in ARRIVALS for r in batch])
    assert [r[2] for r in got] == ["FRCOMM02002"]


def test_state_outlives_a_restart_and_missing_alerts_are_noticed(spark):
    work = scratch_path(spark, "t-restart")
    _land_runs(spark, ARRIVALS[0], f"{work}/in")
    assert _detect(spark, work) == []
    # Late runs before, inside and after the silence, copies, and a correction below zero.
    late = [(8, "FRCOMM02002", 25, 0), (9, "FRCOMM02002", 7, 0), (9, "FRCOMM02002", 7, 0), (10, "FRCOMM02002", 4, -20), (11, "FRCOMM03003", 1, 0)]
    _land_runs(spark, late, f"{work}/in")
    assert _detect(spark, work) == _batch_alerts(spark, ARRIVALS[0] + late) != []
    _land_runs(spark, ARRIVALS[1], f"{work}/in")
    stream = spark.readStream.schema(RAW_RUN).parquet(f"{work}/in")
    with pytest.raises(Exception, match="is missing"):
        detection.start_detection(stream, f"{work}/elsewhere", f"{work}/ck").awaitTermination()


def test_detection_accepts_a_first_batch_without_sources(spark):
    work = scratch_path(spark, "t-empty-batch")
    _land_runs(spark, [(1, None, 1, 0)], f"{work}/in")
    assert _detect(spark, work) == []
    rows = [r for batch in ARRIVALS for r in batch]
    _land_runs(spark, rows, f"{work}/in")
    assert [r[2] for r in _detect(spark, work)] == ["FRCOMM02002"]


def test_a_day_with_copies_and_corrections():
    # (microseconds, website, source, id, count, finish reason, status), made up; newest first the sums are 0, 0, 4, 8, 7, 6, 0.
    runs = Counter({(90, "w", "t", 1, 0, "f", "s"): 1, (80, "w", "t", 2, None, "f", "s"): 1, (70, "w", "t", 3, 0, "f", "s"): 2,
                    (60, "w", "t", 4, 4, "f", "s"): 2, (50, "w", "t", 5, -1, "f", "s"): 2, (40, "w", "t", 6, -6, "f", "s"): 1})
    assert detection.day_summary(runs) == (0, 0, 8, 90, 1, 0)
    found = {wanted: detection.furthest_at(runs, wanted) for wanted in (0, 4, 5, 6, 7, 8)}
    assert {wanted: run and run[3] for wanted, run in found.items()} == {0: 6, 4: 4, 5: None, 6: 5, 7: 5, 8: 4}


def test_sources_share_their_calls_to_the_state_store(spark, monkeypatch):
    # Each task adds its calls for a day's runs; the 600 sources and their runs are made up.
    calls = spark.sparkContext.accumulator(0)
    init = detection.SourceHistories.init

    def counting(self, handle):
        init(self, handle)
        update = self.runs.updateValue
        self.runs.updateValue = lambda *args: (calls.add(1), update(*args))

    monkeypatch.setattr(detection.SourceHistories, "init", counting)
    rows = [(i * 3 + j, f"FRCOMM{i:05d}", day, count) for i in range(600) for j, (day, count) in enumerate([(1, 50 if i % 2 else 0), (3, 0), (20, 0)])]
    work = scratch_path(spark, "t-calls")
    _land_runs(spark, rows, f"{work}/in")
    assert _detect(spark, work) == _batch_alerts(spark, rows) != []
    assert 0 < calls.value <= 3 * detection.GROUPS


def test_ingest_from_a_real_folder(spark):
    import os

    work = scratch_path(spark, "t-folder")
    root = f"{work}/in".removeprefix("file:")
    files = {"exports/incoming/a.json": _export(1, 2), "exports/incoming/b.json": _export(2, 3),
             "exports/incoming/notes.txt": "not an export", "exports/incoming/bad.json": "[{"}
    for name, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as fh:
            fh.write(body)
    q = ingest.start_ingest(ingest.export_file_stream(spark, f"{work}/in", 1), f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    runs = ingest.ingested_runs(spark, f"{work}/out")
    assert sorted(r.source_file for r in runs.collect()) == ["exports/incoming/a.json"] * 2 + ["exports/incoming/b.json"] * 3
    assert [r.file_name for r in ingest.quarantined_files(spark, f"{work}/out").collect()] == ["exports/incoming/bad.json"]
