"""Running aggregates along each key's ordered history, safe under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends the whole history of a key
to one task.  When one key holds a large share of all rows that task becomes the
job.  ``ordered_scan`` computes the same running aggregates in three bounded
pieces, the classic parallel prefix scan:

1. Exact copies (rows equal in every column) are collapsed into one row with a
   weight before any window runs, so no window reads a group of repeats
   row by row.
2. Rows are split into ordered buckets (for run histories, one week of run time).
   A window computes the running aggregate inside each ``(key, bucket)``, and a
   ``groupBy(key, bucket)`` gives each bucket's total.
3. A window over the small bucket table (at most one row per bucket and key)
   gives each bucket the aggregate of all earlier buckets, which is joined back
   and combined with the local value.  Copies are expanded again at the end.

Supported aggregates are ``sum``, ``min`` and ``max``, over the rows before the
current row (``direction='before'``) or after it (``'after'``), including the
row itself or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_W = "_scan_w"
_B = "_scan_b"
_J = "_scan_j"

#: Rows of a scan that one task sorts, where their number is known.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``op`` of ``value`` over earlier or later rows."""

    name: str
    value: Column
    op: str = "sum"
    direction: str = "before"
    inclusive: bool = True


_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

_FLIP = {
    "asc_nulls_first": "desc_nulls_last",
    "asc_nulls_last": "desc_nulls_first",
    "desc_nulls_first": "asc_nulls_last",
    "desc_nulls_last": "asc_nulls_first",
}


@dataclass(frozen=True)
class Key:
    """One sort key: a column and how it sorts (``asc_nulls_last`` and so on)."""

    col: str | Column
    how: str = "asc_nulls_last"

    def column(self) -> Column:
        c = F.col(self.col) if isinstance(self.col, str) else self.col
        return getattr(c, self.how)()

    def reversed(self) -> "Key":
        return Key(self.col, _FLIP[self.how])


def sort_columns(order: list[Key], reverse: bool = False) -> list[Column]:
    return [(k.reversed() if reverse else k).column() for k in order]


def busy_keys(counts: DataFrame, key: str, count: str) -> DataFrame:
    """The keys with more rows than one task sorts, and into how many ``_parts`` their time buckets are cut.

    ``counts`` has a row per key.  There is at most one such key per :data:`ROWS_PER_TASK` rows, so the table is broadcast.
    """
    busy = counts.where(F.col(count) > ROWS_PER_TASK)
    return F.broadcast(busy.select(F.col(key).alias("_busy"), F.ceil(F.col(count) / ROWS_PER_TASK).alias("_parts")))


def with_parts(df: DataFrame, key: str, busy: DataFrame | None) -> DataFrame:
    """``df`` with the ``_parts`` of each row's key, null where its buckets stay whole."""
    if busy is None:
        return df.withColumn("_parts", F.lit(None).cast("bigint"))
    return df.join(busy, F.col(key) == F.col("_busy"), "left").drop("_busy")


def bucket_width(bucket_seconds: int) -> Column:
    """Microseconds of a time bucket of a row that has ``_parts``."""
    return F.greatest(F.lit(int(bucket_seconds) * 1_000_000) / F.coalesce("_parts", F.lit(1)), F.lit(1.0))


def _groupable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _groupable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    return True


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )
    return F.least(a, b) if op == "min" else F.greatest(a, b)


def expand_copies(df: DataFrame, weight: str, index: str, chunk: int = 4096) -> DataFrame:
    """One row per copy, numbered 1..weight in ``index``.

    The expansion is done in two levels of at most ``chunk`` elements each, so a
    row standing for a very large group never builds one huge array.
    """
    n_chunks = F.floor((F.col(weight) - 1) / chunk)
    out = df.withColumn("_scan_c", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks.cast("bigint"))))
    lo = F.col("_scan_c") * chunk + 1
    hi = F.least(F.col(weight), (F.col("_scan_c") + 1) * chunk)
    return out.withColumn(index, F.explode(F.sequence(lo, hi))).drop("_scan_c")


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Key],
    bucket: Column | list[tuple[Column, bool]],
    scans: list[Scan],
    collapse: bool = True,
    bucket_descending: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Add one column per ``Scan`` to ``df``.

    ``order`` sorts the rows of one key and must be total over rows that are
    not exact copies; ``bucket`` is a non-null column whose
    ascending order (descending with ``bucket_descending``) agrees with
    ``order``: rows of an earlier bucket always come first.  ``bucket`` may
    also be a list of ``(column, descending)`` pairs, compared in turn.  Rows
    that tie on every column are treated as consecutive copies.  Null keys
    form their own group.  With ``rows``, the number of rows or somewhat more,
    a longer history is sorted by more tasks, not by tasks that need more memory.
    """
    base = df.columns
    parts = bucket if isinstance(bucket, list) else [(bucket, bucket_descending)]
    b_names = [f"{_B}{i}" for i in range(len(parts))]
    # Keys are carried as (text, is-null) pairs so that every join below is a
    # plain equi-join on the partitioning columns.
    d = df
    key_cols = []
    for j, k in enumerate(keys):
        d = d.withColumn(f"_scan_kc{j}", F.coalesce(F.col(k).cast("string"), F.lit("")))
        d = d.withColumn(f"_scan_kn{j}", F.col(k).isNull())
        key_cols += [f"_scan_kc{j}", f"_scan_kn{j}"]
    keys = key_cols
    for name, (col, _) in zip(b_names, parts):
        d = d.withColumn(name, col)
    for i, s in enumerate(scans):
        d = d.withColumn(f"_scan_v{i}", s.value)
    # The rows cross one exchange, on (key, bucket); the copy collapse, the
    # bucket totals, the join of the carry and the window all reuse it.
    tasks = () if rows is None else (max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism),)
    d = d.repartition(*tasks, *keys, *b_names)
    if collapse and all(_groupable(f.dataType) for f in d.schema.fields):
        g = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias(_W))
    else:
        g = d.withColumn(_W, F.lit(1).cast("bigint"))

    def contrib(i: int, s: Scan) -> Column:
        v = F.col(f"_scan_v{i}")
        return v * F.col(_W) if s.op == "sum" else v

    # Bucket totals and the carry from all earlier (or later) buckets.
    totals = g.groupBy(*keys, *b_names).agg(*[_AGG[s.op](contrib(i, s)).alias(f"_scan_t{i}") for i, s in enumerate(scans)])
    # Both directions use a frame that ends just before the row: Spark runs
    # such frames in one pass, while frames open to the end are recomputed
    # for every row.  'after' scans therefore run over the reversed order.
    def by_key(reverse: bool) -> Window:
        b_order = [F.col(n).desc() if desc != reverse else F.col(n).asc() for n, (_, desc) in zip(b_names, parts)]
        w = Window.partitionBy(*keys).orderBy(*b_order) if keys else Window.orderBy(*b_order)
        return w.rowsBetween(Window.unboundedPreceding, -1)

    carry_cols = [
        _AGG[s.op](F.col(f"_scan_t{i}")).over(by_key(s.direction == "after")).alias(f"_scan_c{i}")
        for i, s in enumerate(scans)
    ]
    carry = totals.select(*keys, *b_names, *carry_cols)
    joined = g.join(carry, [*keys, *b_names], "left")

    # Within each (key, bucket): aggregate of the rows strictly before / after.
    def local(reverse: bool) -> Window:
        w = Window.partitionBy(*keys, *b_names).orderBy(*sort_columns(order, reverse))
        return w.rowsBetween(Window.unboundedPreceding, -1)

    edge_cols = []
    for i, s in enumerate(scans):
        edge = _AGG[s.op](contrib(i, s)).over(local(s.direction == "after"))
        edge_cols.append(_combine(s.op, edge, F.col(f"_scan_c{i}")).alias(f"_scan_e{i}"))
    edged = joined.select(*g.columns, *edge_cols)

    # Back to one row per copy; copy j has j-1 copies before it and w-j after.
    expanded = expand_copies(edged, _W, _J) if collapse else edged.withColumn(_J, F.lit(1).cast("bigint"))
    outs = []
    for i, s in enumerate(scans):
        v = F.col(f"_scan_v{i}")
        e = F.col(f"_scan_e{i}")
        prior = F.col(_J) - 1 if s.direction == "before" else F.col(_W) - F.col(_J)
        k = prior + 1 if s.inclusive else prior
        if s.op == "sum":
            out = F.when(v.isNull() | (k == 0), e).otherwise(F.coalesce(e, F.lit(0)) + v * k)
        else:
            out = F.when(k > 0, _combine(s.op, e, v)).otherwise(e)
        outs.append(out.alias(s.name))
    return expanded.select(*base, *outs)
