"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, folder: str, sql: str):
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(duck(folder), sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_only = [r for r in s_sorted if r not in set(d_sorted)][:5]
        d_only = [r for r in d_sorted if r not in set(s_sorted)][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {s_only}; sql only {d_only}")
