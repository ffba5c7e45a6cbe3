"""The detector on the 30-run hand fixture: every stage count and result."""

from pyspark.sql import functions as F

from quietfeed.operators.history import SilenceRules, detect_silences
from tests.fixtures import detector_runs

EXPECTED_COUNTS = {
    "runs": 30, "sufficient": 27, "paired": 27, "flagged": 27, "flagged_text": 27, "stopped": 25,
    "ever_active_keys": 6, "ever_active_rows": 22, "qualifying": 5, "candidates": 4,
}


def test_stage_counts(spark):
    stages = detect_silences(detector_runs(spark))
    assert {n: df.count() for n, df in stages.items()} == EXPECTED_COUNTS


def test_candidates_and_keys(spark):
    stages = detect_silences(detector_runs(spark))
    assert sorted((r.territory_uid, r.id) for r in stages.candidates.collect()) == [("A", 2), ("B", 6), ("G", 20), ("H", 23)]
    assert sorted(r.territory_uid for r in stages.ever_active_keys.collect()) == ["A", "B", "C", "G", "H", "I"]
    assert sorted(r.id for r in stages.qualifying.collect()) == [2, 3, 6, 20, 23]


def test_running_sums(spark):
    stopped = detect_silences(detector_runs(spark)).stopped
    sums = {r.id: r.sum_scrapped for r in stopped.collect()}
    nonzero = {1: 50, 5: 10, 8: 30, 11: 9, 17: 43, 18: 3, 19: 3, 22: 20, 24: None, 26: 22, 28: 7}
    for i, s in sums.items():
        assert s == nonzero.get(i, 0), (i, s)


def test_boundaries(spark):
    stages = detect_silences(detector_runs(spark))
    c = {r.territory_uid: r for r in stages.candidates.collect()}
    assert c["B"].interval_us == 12 * 86_400_000_000
    assert c["A"].interval_us == 15 * 86_400_000_000
    assert c["H"].interval_us == 19 * 86_400_000_000


def test_threshold_monotone(spark):
    runs = detector_runs(spark)
    counts = [detect_silences(runs, SilenceRules(threshold_days=t)).candidates.count() for t in (1, 12, 13, 16, 30)]
    assert counts == sorted(counts, reverse=True)


def test_recovery_removes_alert(spark):
    runs = detector_runs(spark)
    row = runs.where("id = 4").withColumn("id", F.lit(99).cast("bigint")).withColumn(
        "updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")
    ).withColumn("item_scraped_count", F.lit(5).cast("bigint"))
    after = detect_silences(runs.unionByName(row)).candidates
    assert "A" not in {r.territory_uid for r in after.collect()}


def test_bucket_width_does_not_matter(spark):
    runs = detector_runs(spark)
    base = sorted(detect_silences(runs).candidates.collect())
    for width in (60, 86_400, 30 * 86_400):
        assert sorted(detect_silences(runs, SilenceRules(bucket_seconds=width)).candidates.collect()) == base
