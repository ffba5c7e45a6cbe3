"""Time expressions.

Run times arrive as ISO 8601 text in several spellings.  ``parse_iso_utc`` turns
them into ``TIMESTAMP_NTZ`` values holding UTC, independent of the session time
zone: the wall-clock part is parsed on its own and the offset, when present, is
subtracted.  Anything that is not ISO 8601 gives null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000

# Date, 'T' or a blank, time, an optional fraction of up to 6 digits, then an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_8601_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
)


# The other spellings: without separators, without seconds, minutes or any time, with more
# digits of a fraction, and with offsets of hours only or without a colon.
ISO_8601_ANY = (
    r"^(\d{4})(-?)(\d{2})\2(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)


def _any_spelling(text: Column) -> tuple[Column, Column]:
    """(wall-clock text, offset as +hh:mm) of the rarer spellings; digits below a microsecond are cut."""
    year, month, day, hour, minute, second, fraction, zone = (
        F.regexp_extract(text, ISO_8601_ANY, k) for k in (1, 3, 4, 5, 6, 7, 8, 9))
    clock = F.concat_ws(":", *[F.when(part == "", "00").otherwise(part) for part in (hour, minute, second)])
    wall = F.concat(F.concat_ws("-", year, month, day), F.lit(" "), clock, F.lit("."), F.rpad(F.substring(fraction, 1, 6), 6, "0"))
    digits = F.rpad(F.regexp_replace(zone, ":", ""), 5, "0")
    offset = F.when(zone.isin("", "Z"), zone).otherwise(F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2)))
    return wall, offset


def _offset(zone: Column) -> Column:
    """An offset such as +02:00 as an interval; none for an empty one and for Z."""
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    return F.make_dt_interval(F.lit(0), F.lit(0), F.when(zone.isin("", "Z"), F.lit(0)).otherwise(minutes))


def _parse_other(text: Column) -> Column:
    wall, zone = _any_spelling(text)
    return wall.try_cast("timestamp_ntz") - _offset(zone)


def parse_iso_utc(text: Column | str) -> Column:
    """ISO 8601 text to a UTC ``TIMESTAMP_NTZ``; null when absent or invalid."""
    text = F.col(text) if isinstance(text, str) else text
    end = F.right(text, F.lit(6))
    # The usual spelling is what Spark reads itself; only its offset is left to subtract.
    ahead = end.startswith("+") | end.startswith("-")
    usual = text.try_cast("timestamp_ntz") - _offset(F.when(ahead, end).otherwise("Z"))
    return F.when(text.rlike(ISO_8601_PATTERN), usual).when(text.rlike(ISO_8601_ANY), _parse_other(text))


def parse_run_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """ISO 8601 text, or text in one of the caller's ``formats`` (Spark datetime patterns), to UTC.

    ISO 8601 goes first, then the formats in order; null when none fits.  The formats are read in
    the session's time zone, which the jobs set to UTC.
    """
    text = F.col(text) if isinstance(text, str) else text
    declared = [F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(parse_iso_utc(text), *declared)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end``; null when either is null."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def days_us(days: float) -> int:
    """A threshold in 24-hour days, as whole microseconds."""
    return int(round(days * DAY_US))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
