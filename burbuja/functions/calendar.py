"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column | str = "fecha") -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first of the month, aliased ``month_start``."""
    return F.trunc(F.to_date(timestamp), "month").alias("month_start")


def month_index(day: Column | str) -> Column:
    """Return a sequential index of the date's calendar month."""
    return F.year(day) * 12 + F.month(day)


def week_index(day: Column | str) -> Column:
    """Return a sequential index of the date's Monday-to-Sunday week."""
    # The Unix epoch, 1970-01-01, was a Thursday.
    return F.floor((F.unix_date(day) + 3) / 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from one ``timestamp_ntz`` to a later one."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long tumbling window containing a ``timestamp_ntz``."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    day = F.to_date(timestamp)
    seconds_since_midnight = seconds_between(day.cast("timestamp_ntz"), timestamp)
    return F.floor(
        (F.unix_date(day).cast("bigint") * 86_400 + seconds_since_midnight) / seconds
    )
