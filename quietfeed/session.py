"""Session settings and scratch space shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Rows of a lookup table that are few enough to broadcast.
LOOKUP_ROWS = 100_000


def ensure_utc(spark: SparkSession) -> None:
    """Run times are UTC wall-clock values; pin the session zone so that date
    functions and Python conversions agree with them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The setting is read from the session.  Only a local run may leave it unset
    and then gets a fresh private folder; on a cluster that raises, since each
    executor would write to its own disk.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        # The folder is registered with the SparkContext (a core setting cannot
        # be changed on a running session), so later calls find it there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quietfeed-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    A join against such a copy has an exchange of its own on both sides, so
    adaptive execution can split a key that holds a large share of the rows, and
    broadcasts the copy where its measured size allows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(table: DataFrame) -> DataFrame:
    """A stored table with a row per key, for a join with many rows of each.

    A small one is left to Spark, which broadcasts it.  A larger one is hashed: a sort-merge join would
    have one task sort all rows of a busy key.
    """
    return table.hint("shuffle_hash") if table.count() > LOOKUP_ROWS else table


def ship_code() -> None:
    """Let Python tasks run this package's functions on executors where it is
    not installed: its functions are serialized by value with the task."""
    from pyspark import cloudpickle

    import quietfeed

    cloudpickle.register_pickle_by_value(quietfeed)
