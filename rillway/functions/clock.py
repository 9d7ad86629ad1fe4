"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1970 to 9999."""
    return timestamp_millis(when(epoch_ms.between(0, MAX_EPOCH_MS), epoch_ms))


def floor_time(timestamp: Column, step_ms: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``step_ms`` interval."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(step_ms * 1_000)))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def is_within(epoch_ms: Column, timestamp: Column, tolerance_ms: int) -> Column:
    """Return whether ``epoch_ms`` is at most ``tolerance_ms`` before or after ``timestamp``.

    The bounds are computed from ``timestamp``, so no ``epoch_ms`` value can cause an overflow.
    """
    lower_bound_ms = floor_div(unix_micros(timestamp) + 999, 1_000) - tolerance_ms
    return epoch_ms.between(lower_bound_ms, unix_millis(timestamp) + tolerance_ms)
