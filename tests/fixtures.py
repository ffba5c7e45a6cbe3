"""Small hand-made inputs; all values are made up for the tests."""

from datetime import datetime

from quietfeed.sources.schemas import RUN_TABLE

# (id, territory, month, day, hour, count) for the detector fixture; None is a
# missing count or territory.
DETECTOR_RUNS = [
    (1, "A", 3, 1, 10, 50), (2, "A", 3, 5, 10, 0), (3, "A", 3, 8, 10, 0), (4, "A", 3, 20, 10, 0),
    (5, "B", 3, 1, 10, 10), (6, "B", 3, 2, 10, 0), (7, "B", 3, 14, 10, 0),
    (8, "C", 2, 20, 10, 30), (9, "C", 3, 1, 10, 0), (10, "C", 3, 13, 9, 0),
    (11, "D", 3, 1, 10, 9), (12, "D", 3, 2, 10, 0), (13, "D", 3, 20, 10, 0),
    (14, "E", 3, 1, 10, 0), (15, "E", 3, 20, 10, 25),
    (16, "F", 3, 1, 10, 0),
    (17, "G", 2, 1, 10, 40), (18, "G", 2, 10, 10, 0), (19, "G", 3, 1, 10, 3), (20, "G", 3, 5, 10, 0), (21, "G", 3, 20, 10, 0),
    (22, "H", 2, 20, 10, 20), (23, "H", 3, 1, 10, 0), (24, "H", 3, 10, 10, None), (25, "H", 3, 20, 10, 0),
    (26, "I", 3, 1, 10, 15), (27, "I", 3, 20, 10, 0), (28, "I", 3, 20, 10, 7),
    (29, None, 3, 1, 10, 12), (30, None, 3, 20, 10, 0),
]


def detector_runs(spark):
    rows = [
        (datetime(2021, m, d, h), f"https://site-{t}.example", t, i, c, "finished", "success")
        for i, t, m, d, h, c in DETECTOR_RUNS
    ]
    return spark.createDataFrame(rows, RUN_TABLE)
