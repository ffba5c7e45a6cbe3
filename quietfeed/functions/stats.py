"""Nested scraper statistics.

``infos.stats`` is read as a map, so a key that is absent can be told apart from
a key that is present with a JSON null: the first gives the default, the second
stays null.  A null ``infos`` or ``stats`` counts as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _stats(infos: Column | str) -> Column:
    infos = F.col(infos) if isinstance(infos, str) else infos
    return infos.getField("stats")


def stat_count(infos: Column | str, key: str, default: int = 0) -> Column:
    """Integer statistic: ``default`` when absent, null when present as null."""
    stats = _stats(infos)
    present = F.coalesce(F.map_contains_key(stats, F.lit(key)), F.lit(False))
    return F.when(present, stats.getItem(key).try_cast("bigint")).otherwise(F.lit(default).cast("bigint"))


def stat_text(infos: Column | str, key: str, default: str = "0") -> Column:
    """Text statistic: ``default`` when absent, null when present as null."""
    stats = _stats(infos)
    present = F.coalesce(F.map_contains_key(stats, F.lit(key)), F.lit(False))
    return F.when(present, stats.getItem(key)).otherwise(F.lit(default))
