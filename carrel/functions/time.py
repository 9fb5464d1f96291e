"""Time arithmetic on UTC instants.

Buckets are computed from epoch microseconds, so results do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros(c: Column) -> Column:
    return F.unix_micros(c)


def floor_micros(us: Column, size: int) -> Column:
    """Start of the ``size``-microsecond bucket holding ``us`` (as micros)."""
    return us - F.pmod(us, F.lit(size))


def bucket_start(ts: Column, size: int) -> Column:
    return F.timestamp_micros(floor_micros(micros(ts), size))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded down (negative if end < start)."""
    return F.floor((micros(end) - micros(start)) / F.lit(MICROS_PER_MINUTE)).cast("long")


def whole_seconds(start: Column, end: Column) -> Column:
    return F.floor((micros(end) - micros(start)) / F.lit(1_000_000)).cast("long")


def exact_minutes(start_us: Column, end_us: Column) -> Column:
    """Length in minutes, fractions kept."""
    return (end_us - start_us) / F.lit(float(MICROS_PER_MINUTE))


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return ts + F.make_dt_interval(mins=minutes)


def plus_days(ts: Column, days: Column) -> Column:
    """Add whole 24-hour days."""
    return ts + F.make_dt_interval(days=days)
