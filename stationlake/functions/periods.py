"""Helpers for hours, days and Sunday-based weeks, all in UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. A naive datetime is treated as UTC, never as local time."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL {count} HOURS")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def hour_number(time: Column | str, bucket_hours: int = 1) -> Column:
    """Return the index, from the Unix epoch, of the ``bucket_hours``-hour bucket containing ``time``."""
    return floor_divide(F.unix_micros(time), bucket_hours * HOUR_MICROS)


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour. Arithmetic avoids the per-row time zone lookup in ``date_trunc``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), SECOND_MICROS)


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``. Spark's built-in weeks start on Monday."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def week_number(day: Column | str) -> Column:
    """Return the week of the year (0 to 53), counted as the Sundays up to and including ``day``."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def slot_mask(slot: Column) -> Column:
    """Aggregate ``slot`` values (0 to 63) into a bitmask with one bit set per distinct value."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), slot.cast("int"))
    )


def count_slots(slot: Column) -> Column:
    """Count the distinct ``slot`` values (0 to 63) in each group.

    Hours of the day or days of the week fit in a bitmask, which avoids the extra shuffle of ``count_distinct``.
    """
    return F.coalesce(F.bit_count(slot_mask(slot)), F.lit(0)).cast("long")
