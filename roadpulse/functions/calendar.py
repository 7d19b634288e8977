"""UTC calendar fields of timestamps, independent of the session time zone.

Incident times are instants.  Hours, weekdays, months and dates are always
taken in UTC, computed from epoch microseconds so that a session configured
for another zone gives the same profiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def utc_unix_date(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date."""
    return F.floor(_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_unix_date(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Weekday of the UTC date, Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_unix_date(ts) + F.lit(3), F.lit(7)).cast("int")


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours; null when either is null."""
    return (_micros(end) - _micros(start)) / F.lit(float(MICROS_PER_HOUR))


def micros_between(start: Column, end: Column) -> Column:
    return _micros(end) - _micros(start)
