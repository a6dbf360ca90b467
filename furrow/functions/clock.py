"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` microseconds from the epoch to a timestamp."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(periods_since_epoch(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def micros_to_millis(micros: Column) -> Column:
    """Convert a non-negative duration from microseconds to milliseconds, rounding down."""
    return call_function("div", micros, lit(MILLISECOND))
