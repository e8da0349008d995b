"""Event time and window-bound conversions (UTC session time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.numbers import INTEGER_PATTERN
from zoneflow.schemas import BOUND_TEXT_FORMAT

# Largest number of milliseconds whose microseconds fit a timestamp.
_LAST_MILLIS = (2**63 - 1) // 1000


def event_time(seconds: Column) -> Column:
    """Instant ``seconds`` after 1970-01-01 UTC, rounded to the nearest microsecond.

    Null stays null; negative values give instants before 1970.  A time that no timestamp can
    hold gives null, so one bad message cannot stop a stream.
    """
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).try_cast("long"))


def bound_text(ts: Column) -> Column:
    """Window bound as UTC text ``yyyy-MM-dd HH:mm:ss`` (session zone must be UTC)."""
    return F.date_format(ts, BOUND_TEXT_FORMAT)


def bound_millis(ts: Column) -> Column:
    """Window bound as epoch milliseconds."""
    return F.unix_millis(ts)


def parse_bound(text: Column) -> Column:
    """Read a bound written either way: integer text is epoch ms, else UTC text.

    Milliseconds that no timestamp can hold give null.
    """
    millis = text.try_cast("long")
    return F.when(
        text.rlike(INTEGER_PATTERN),
        F.timestamp_millis(F.when(millis.between(-_LAST_MILLIS, _LAST_MILLIS), millis))
    ).otherwise(F.try_to_timestamp(text, F.lit(BOUND_TEXT_FORMAT)))
