"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Durations are expressed in minutes throughout the library.
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def _minutes_to_micros(minutes: int | Column) -> int | Column:
    return (
        minutes.cast("long") if isinstance(minutes, Column) else minutes
    ) * MICROS_PER_MINUTE


def floor_time(timestamp: str | Column, minutes: int | Column) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of length ``minutes``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _minutes_to_micros(minutes)))


def shift_time(timestamp: str | Column, minutes: int | Column) -> Column:
    """Shift ``timestamp`` by a signed number of minutes."""
    return timestamp_micros(unix_micros(timestamp) + _minutes_to_micros(minutes))


def period_number(timestamp: str | Column, minutes: int = 1) -> Column:
    """Return the number of whole periods from the epoch to ``timestamp`` (negative before 1970)."""
    micros = unix_micros(timestamp)
    period_micros = lit(_minutes_to_micros(minutes))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def minute_start(epoch_minute: Column) -> Column:
    """Convert an epoch minute (see ``period_number``) to its start timestamp."""
    return timestamp_micros(_minutes_to_micros(epoch_minute))


def utc_date(timestamp: str | Column) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_number(timestamp, MINUTES_PER_DAY).cast("int"))
