"""Laws of the detector on random histories (property-based)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quietfeed.operators.history import SilenceRules, detect_silences
from quietfeed.sources.schemas import RUN_TABLE

histories = st.lists(
    st.tuples(st.sampled_from(["FRCOMM01001", "FRCOMM02002", "FREPCI200000003"]), st.integers(0, 40), st.sampled_from([0, 0, 0, 3, 12, None])),
    min_size=2,
    max_size=40,
)


def _data(rows):
    base = datetime(2024, 3, 1)
    return [(base + timedelta(days=d), "w", k, i, c, "finished", "success") for i, (k, d, c) in enumerate(rows)]


def _runs(spark, rows):
    return spark.createDataFrame(_data(rows), RUN_TABLE)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=histories)
def test_order_and_partitioning_do_not_matter(spark, rows):
    data = _data(rows)
    a = sorted(detect_silences(spark.createDataFrame(data, RUN_TABLE)).candidates.collect())
    b = sorted(detect_silences(spark.createDataFrame(data[::-1], RUN_TABLE).repartition(3)).candidates.collect())
    assert a == b


@SETTINGS
@given(rows=histories, t=st.integers(1, 20))
def test_one_candidate_per_key_and_threshold_law(spark, rows, t):
    runs = _runs(spark, rows)
    low = detect_silences(runs, SilenceRules(threshold_days=t)).candidates.collect()
    high = detect_silences(runs, SilenceRules(threshold_days=t + 5)).candidates.collect()
    keys = [r.territory_uid for r in low]
    assert len(keys) == len(set(keys))
    assert {r.territory_uid for r in high} <= set(keys)
