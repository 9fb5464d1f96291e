"""Occupancy of resources over time.

Each active booking is cut at UTC hour boundaries into pieces.  Within one
(resource, hour) group the pieces are ordered by start, and a piece adds only
the part that lies beyond the largest end seen before it; summed, these parts
are the length of the union of the group's intervals, so overlapping bookings
count once.  Hours are the unit of parallelism: a heavily booked resource is
spread over all the hours it is booked instead of one task, and days, types
and totals are sums of hourly unions (the hours are disjoint).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_micros, micros, utc_date
from carrel.operators.bookings import active_bookings


def known_active(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """Active bookings of catalogued resources with the resource's type and floor."""
    catalog = resources.select(F.col("id").alias("_rid"), "type", "floor")
    active = active_bookings(bookings).select("id", "user_id", "resource_id", "start_time", "end_time")
    return active.join(catalog, F.col("resource_id") == F.col("_rid")).drop("_rid")


def hourly_pieces(active: DataFrame) -> DataFrame:
    """One row per booking and UTC hour it touches: the piece's start and end
    (epoch micros, clipped to the hour), the hour start, and ``first_in_day``
    marking the booking's first piece within each UTC day."""
    s, e = micros(F.col("start_time")), micros(F.col("end_time"))
    timed = active.withColumns({"_s": s, "_e": e})
    hours = F.sequence(floor_micros(F.col("_s"), MICROS_PER_HOUR), floor_micros(F.col("_e") - 1, MICROS_PER_HOUR),
                       F.lit(MICROS_PER_HOUR))
    pieces = timed.withColumn("hour_us", F.explode(hours))
    first_hour = F.greatest(floor_micros(F.col("_s"), MICROS_PER_HOUR), floor_micros(F.col("hour_us"), MICROS_PER_DAY))
    return pieces.withColumns({
        "piece_start": F.greatest(F.col("_s"), F.col("hour_us")),
        "piece_end": F.least(F.col("_e"), F.col("hour_us") + F.lit(MICROS_PER_HOUR)),
        "first_in_day": F.col("hour_us") == first_hour,
    }).drop("_s", "_e")


def covered_minutes(pieces: DataFrame) -> DataFrame:
    """Adds ``new_us``: the microseconds each piece adds to the union of the
    pieces of its resource and hour (integers, so sums are exact)."""
    w = (
        Window.partitionBy("resource_id", "hour_us")
        .orderBy("piece_start", "piece_end", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = F.max("piece_end").over(w)
    new_us = F.greatest(F.col("piece_end") - F.greatest(F.col("piece_start"), F.coalesce(reach, F.col("piece_start"))),
                        F.lit(0))
    return pieces.withColumn("new_us", new_us)


def to_minutes(us_sum):
    return (us_sum / F.lit(float(MICROS_PER_MINUTE))).alias("occupied_minutes")


def hourly_usage(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """(resource_id, hour, day, bookings, users, occupied_minutes) for every
    resource hour with booked time."""
    pieces = covered_minutes(hourly_pieces(known_active(bookings, resources)))
    grouped = pieces.groupBy("resource_id", "hour_us").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("user_id").alias("users"),
        to_minutes(F.sum("new_us")),
    )
    hour = F.timestamp_micros(F.col("hour_us"))
    return grouped.select(
        "resource_id", hour.alias("hour"), utc_date(hour).alias("day"), "bookings", "users", "occupied_minutes"
    )


GRAINS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def utilisation(bookings: DataFrame, resources: DataFrame, by: str, grain: str = "day") -> DataFrame:
    """Per UTC day or hour (`grain`) and group: bookings touching it, their distinct users,
    union minutes, and utilisation of all resources of the group, idle ones included.

    `by` is "type", "floor" or "resource_id"; resources without a value form a group.
    """
    pieces = covered_minutes(hourly_pieces(known_active(bookings, resources)))
    if grain == "day":
        when, counted = utc_date(F.timestamp_micros("hour_us")), F.col("first_in_day")
    else:
        when, counted = F.timestamp_micros("hour_us"), F.lit(True)
    used = pieces.groupBy(when.alias(grain), by).agg(
        F.count_if(counted).alias("bookings"),
        F.count_distinct("user_id").alias("users"),
        to_minutes(F.sum("new_us")),
    )
    group = F.col("id") if by == "resource_id" else F.col(by)
    sizes = resources.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_resources"))
    minutes = F.lit(GRAINS[grain] / MICROS_PER_MINUTE)
    return used.join(sizes, F.col(by).eqNullSafe(F.col("_group"))).select(
        grain, by, "bookings", "users", "occupied_minutes",
        (F.col("occupied_minutes") / (minutes * F.col("_resources"))).alias("utilisation"),
    )


def minutes_per_resource(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """(resource_id, occupied_minutes) over all time, for booked resources."""
    pieces = covered_minutes(hourly_pieces(known_active(bookings, resources)))
    return pieces.groupBy("resource_id").agg(to_minutes(F.sum("new_us")))


def known_bookings(bookings: DataFrame, at: datetime) -> DataFrame:
    """The bookings that occupied time as far as was known at an instant: made by then and
    not cancelled by then, whatever happened later."""
    instant = F.lit(at)
    known = bookings.where((F.col("created_at") <= instant) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > instant)))
    return known.withColumn("cancelled_at", F.lit(None).cast("timestamp"))


def changed_days(before: DataFrame, after: DataFrame, resources: DataFrame) -> DataFrame:
    """(day, added, removed): UTC days whose active bookings differ between two states of the
    bookings, with the number that only the later or only the earlier one has."""
    touched = lambda bookings, sign: known_active(bookings, resources).select(
        "id", "resource_id", "start_time", "end_time", F.lit(sign).alias("sign"))
    both = touched(before, -1).unionByName(touched(after, 1))
    changed = both.groupBy("id", "resource_id", "start_time", "end_time").agg(F.sum("sign").alias("sign")).where("sign != 0")
    first, last = utc_date(F.col("start_time")), utc_date(F.timestamp_micros(micros("end_time") - 1))
    days = changed.select(F.explode(F.sequence(first, last)).alias("day"), "sign")
    return days.groupBy("day").agg(
        F.sum(F.greatest("sign", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("sign"), F.lit(0))).alias("removed"))


def hourly_usage_of_days(bookings: DataFrame, resources: DataFrame, days: list[date]) -> DataFrame:
    """The hourly usage of some days, from the bookings that touch them."""
    first, last = utc_date(F.col("start_time")), utc_date(F.timestamp_micros(micros("end_time") - 1))
    wanted = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    touching = active_bookings(bookings).where(F.arrays_overlap(F.sequence(first, last), wanted))
    return hourly_usage(touching, resources).where(F.col("day").isin(days))
