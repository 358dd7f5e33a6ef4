"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` depend on the session time zone and are affected
by daylight saving transitions. These expressions are independent of both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hour,
    lit,
    make_dt_interval,
    timestamp_micros,
    to_date,
    trunc,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def midnight(day: dt.date | Column) -> Column:
    """Return the timestamp at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return midnight(to_date(time)) + make_dt_interval(hours=hour(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 86400


def epoch_micros(time: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (seconds_between(midnight(dt.date(1970, 1, 1)), time) * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: int) -> Column:
    """Convert epoch microseconds to a naive timestamp. This is the inverse of ``epoch_micros``."""
    return midnight(dt.date(1970, 1, 1)) + expr(f"INTERVAL {micros:d} MICROSECONDS")


def watermark_time(time: Column | str) -> Column:
    """Interpret ``time`` as a UTC instant, clamped to at least one second after the epoch (the initial watermark)."""
    return timestamp_micros(greatest(epoch_micros(time), lit(1_000_000)))
