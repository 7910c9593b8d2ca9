"""UTC date and time helpers, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SATURDAY = 5


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR), 24).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(timestamp))


def monday_of(date: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.date_sub(date, F.weekday(date))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps in whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def days_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the UTC calendar days from ``start`` to ``end``, inclusive."""
    return F.datediff(utc_date(end), utc_date(start)) + 1
