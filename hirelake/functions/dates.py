"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_micros,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
