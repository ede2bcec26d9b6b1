"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
