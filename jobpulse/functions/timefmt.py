"""Event-time and bucket arithmetic, and number formatting for published messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond value whose microseconds still fit a timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def epoch_millis_or(ts_ms: Column, fallback: Column) -> Column:
    """``ts_ms`` read as epoch milliseconds when it is a non-empty string of ASCII digits with
    a positive value; otherwise ``fallback``."""
    millis = ts_ms.try_cast("bigint")
    valid = (F.coalesce(ts_ms.rlike("^[0-9]+\\z"), F.lit(False))
             & (millis > 0) & (millis <= F.lit(_MAX_MILLIS)))
    return F.when(valid, F.timestamp_millis(millis)).otherwise(fallback)


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts`` (floor division)."""
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("bigint")


def bucket_time(index: Column, seconds: int) -> Column:
    """Start time of bucket ``index``."""
    return F.timestamp_micros(index * F.lit(seconds * 1_000_000))


def significant_12(x: Column) -> Column:
    """``x`` with 12 significant digits, trailing zeros and a trailing point dropped."""
    text = F.format_string("%.12g", x)
    no_zeros = F.regexp_replace(text, "(\\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, "\\.$", "")
