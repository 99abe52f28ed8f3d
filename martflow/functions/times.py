"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_sql(timestamp: datetime) -> str:
    """Format a ``timestamp_ntz`` SQL literal, converting timezone-aware values to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def time_literal(timestamp: datetime) -> Column:
    """Return the :func:`time_sql` literal as a column."""
    return F.expr(time_sql(timestamp))


def to_whole_seconds(timestamp: Column) -> Column:
    """Return the whole seconds elapsed since 0001-01-01."""
    return (timestamp - time_literal(datetime.min)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed: 00:00:00.9 to 00:00:01.1 counts as one second."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed microseconds, negative if ``end`` is before ``start``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds elapsed since the Unix epoch."""
    return micros_between(time_literal(datetime(1970, 1, 1)), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def millis_text(column: str) -> Column:
    """Format ``column`` as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    # The cast drops trailing fractional zeros, and the decimal point too for whole seconds.
    return F.expr(
        f"rpad(substring_index(concat(string({column}), '.'), '.', 2), 23, '0')"
    )
