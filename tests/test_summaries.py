"""Alerts from summaries equal the detector's; histories are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from quietfeed.operators.history import detect_silences
from quietfeed.plans import archive
from quietfeed.sources.schemas import RUN_TABLE
from tests.compare import assert_same
from tests.conftest import data_root


def histories(seed, sources=60):
    """Runs with silences, shared times, missing values, copies and corrections below zero."""
    rng = random.Random(seed)
    rows = []
    for source in range(sources):
        counts = rng.choice([[0, 0, 0, 12], [0, 0, 0, 0, -1, 1, 30], [0, None, -2, 2, 1, 15], [0, 0, -150, 150, 40]])
        for _ in range(rng.randrange(1, 25)):
            when = datetime(2024, 3, 1) + timedelta(days=rng.randrange(40), hours=rng.choice([0, 0, 7]))
            row = (None if rng.random() < 0.05 else when, rng.choice(["a", "b", None]), None if source == 0 else f"t{source}",
                   None if rng.random() < 0.05 else rng.randrange(1000), rng.choice(counts), "finished", "success")
            rows += [row] * rng.choice([1, 1, 1, 3])
        # Most sources end in silence.
        rows += [(datetime(2024, 4, 10) + timedelta(days=d), "a", f"t{source}", 2000 + d, 0, "finished", "success") for d in range(rng.randrange(20))]
    return rows


def as_text(df):
    return sorted(str(r) for r in df.collect())


def test_archiving_never_changes_alerts(spark, tmp_path):
    runs = spark.createDataFrame(histories(7), RUN_TABLE)
    want = as_text(detect_silences(runs).candidates)
    for days in (0, 9.5, 25, 1000):
        out = f"{tmp_path}/{days}"
        archive.archive_runs(runs, out, days, spare=5000)
        old, kept, notes = (spark.read.parquet(f"{out}/{part}") for part in ("archive", "history", "notes"))
        assert as_text(old.union(kept)) == as_text(runs)
        assert as_text(archive.alerts_beside_archive(kept, notes, spare=5000)) == want
    with pytest.raises(ValueError, match="take new notes"):
        archive.alerts_beside_archive(runs, notes, spare=10)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_archive_job(spark, table):
    folder = f"{data_root()}/{table}"
    assert_same(archive.run_history_archive(spark, folder), folder, archive.RUN_HISTORY_ARCHIVE_SQL)
