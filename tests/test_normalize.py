"""Raw record normalisation: nested statistics and ISO 8601 times."""

from datetime import datetime

from pyspark.sql import functions as F

from quietfeed.functions.time import parse_iso_utc
from quietfeed.operators.normalize import normalize_runs
from quietfeed.sources.schemas import RAW_RUN


def _raw(spark, infos_list):
    rows = [(i, "FRCOMM01001", "2021-03-01T10:00:00", "w", "s", infos) for i, infos in enumerate(infos_list)]
    return spark.createDataFrame(rows, RAW_RUN)


def test_stat_defaults(spark):
    infos = [
        {"stats": {"item_scraped_count": "5", "finish_reason": "finished"}},
        {"stats": {}},
        {"stats": None},
        {"stats": {"item_scraped_count": None, "finish_reason": None}},
        None,
        {"stats": {"item_scraped_count": "-3"}},
    ]
    got = [(r.item_scraped_count, r.finish_reason) for r in normalize_runs(_raw(spark, infos)).orderBy("id").collect()]
    assert got == [(5, "finished"), (0, "0"), (0, "0"), (None, None), (0, "0"), (-3, "0")]


def test_timestamps(spark):
    texts = [
        "2024-03-05T10:02:33.123456", "2024-03-05T10:02:33", "2024-03-05T10:02:33+00:00", "2024-03-05T10:02:33Z",
        "2024-03-05T12:02:33+02:00", "2024-03-05 10:02:33", "2024-03-05T08:32:33-01:30",
        "2024-02-30T10:00:00", "", "unknown", "15/04/2024 08:00", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "u string").select(parse_iso_utc("u").alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == datetime(2024, 3, 5, 10, 2, 33, 123456)
    assert got[1:6] == [datetime(2024, 3, 5, 10, 2, 33)] * 5
    assert got[6] == datetime(2024, 3, 5, 10, 2, 33)
    assert got[7:] == [None] * 5


def test_timestamps_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        df = spark.createDataFrame([("2024-03-05T12:02:33+02:00",)], "u string")
        assert df.select(parse_iso_utc("u").alias("t")).first().t == datetime(2024, 3, 5, 10, 2, 33)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeats_kept(spark):
    raw = _raw(spark, [None, None])
    assert normalize_runs(raw.unionByName(raw)).count() == 4
    assert normalize_runs(raw).select(F.col("updated_at")).first()[0] == datetime(2021, 3, 1, 10)


def test_iso_8601_spellings(spark):
    from quietfeed.functions.time import parse_iso_utc

    cases = {
        "2024-03-05T10:02:33+0200": "2024-03-05 08:02:33", "2024-03-05T10:02:33-02": "2024-03-05 12:02:33",
        "2024-03-05T10:02": "2024-03-05 10:02:00", "2024-03-05": "2024-03-05 00:00:00", "20240305T100233Z": "2024-03-05 10:02:33",
        "2024-03-05T10:02:33.123456789": "2024-03-05 10:02:33.123456", "2024-03-05T10:02:33.5+00:00": "2024-03-05 10:02:33.5",
        "2024-0305": None, "2024-02-30": None, "unknown": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_iso_utc("t").cast("string").alias("at")).collect()
    assert {r.t: r["at"] for r in rows} == cases
