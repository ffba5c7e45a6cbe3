"""Edge cases: empty input, and scratch space under the session's setting."""

from quietfeed.operators.history import detect_silences
from quietfeed.operators.normalize import normalize_runs
from quietfeed.session import checkpoint_root, scratch_path
from quietfeed.sources.schemas import RAW_RUN


def test_empty_input_gives_empty_stages(spark):
    raw = spark.createDataFrame([], RAW_RUN)
    stages = detect_silences(normalize_runs(raw))
    assert {n: df.count() for n, df in stages.items()} == {n: 0 for n in stages.NAMES}
    assert stages.candidates.columns[-1] == "sum_scrapped"


def test_scratch_follows_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root)
