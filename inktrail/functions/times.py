"""UTC timestamp and date expressions that don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_SECONDS_PER_DAY = 86_400


def utc_instant(text: Column) -> Column:
    """Parse a timestamp formatted like ``2020-01-31T23:59:59Z``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def month_index(timestamp: Column | str) -> Column:
    """Return the UTC month as a sequential index, so that differences are in calendar months."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def format_month(index: Column) -> Column:
    """Format a ``month_index`` like ``2020-01``, preserving nulls."""
    formatted = F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)
    return F.when(index.isNotNull(), formatted)
