"""Column expressions: timestamp parsing, nested statistics, territory codes."""
from quietfeed.functions.stats import stat_count, stat_text
from quietfeed.functions.time import DAY_US, days_us, micros_between, parse_iso_utc

__all__ = [
    "DAY_US",
    "days_us",
    "micros_between",
    "parse_iso_utc",
    "stat_count",
    "stat_text",
]
