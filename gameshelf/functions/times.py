"""UTC dates, hours and time buckets, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket containing ``timestamp``, in epoch microseconds."""
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_microseconds(width)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(time_bucket_start(timestamp, timedelta(hours=1)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (time_bucket_start(timestamp, day) / to_microseconds(day)).cast("int")
    )
