"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_midnight_after(day: Column) -> Column:
    """The instant at midnight UTC that ends a calendar date."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * _MICROS_PER_DAY)


def iso_date(text: Column) -> Column:
    """Parse ISO ``YYYY-MM-DD`` text; null when it is not a valid date."""
    return F.try_to_date(text, "yyyy-MM-dd")


def year_month(day: Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(day, "yyyy-MM")
