"""Forward-looking booking estimates: hourly demand per resource type and the
risk that a booking becomes a no-show.

Both are plain aggregations over the booking history, so they scale with the
table: counts are pre-aggregated map-side per (type, hour) or per user, and
only small tables (168 weekly slots per type, 24 hours, a few roles) are joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.time import MICROS_PER_HOUR, floor_micros, micros, utc_hour_of_day
from carrel.operators.policies import no_show, no_show_deadline

HOURS_PER_WEEK = 168
MICROS_PER_WEEK = HOURS_PER_WEEK * MICROS_PER_HOUR


def hourly_starts(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """(type, hour_us, bookings): bookings starting in each UTC hour per
    resource type.  Every booking made counts, cancelled ones included: a
    cancelled booking still asked for that slot."""
    types = resources.select(F.col("id").alias("resource_id"), "type")
    hour = floor_micros(micros(F.col("start_time")), MICROS_PER_HOUR)
    return (
        bookings.select("resource_id", hour.alias("hour_us"))
        .join(types, "resource_id")
        .groupBy("type", "hour_us")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def forecast_span(bookings: DataFrame) -> tuple[int, int]:
    """First hour after the history, in microseconds, and its complete weeks.

    The history ends with the latest booking made; starts after that are advance
    bookings, of which most are still to come.  Without any booking it is (0, 0).
    """
    made, started = bookings.agg(F.max(micros(F.col("created_at"))), F.min(micros(F.col("start_time")))).first()
    if made is None or started is None:
        return 0, 0
    origin = (made - made % MICROS_PER_HOUR) + MICROS_PER_HOUR
    return origin, max(1, (origin - started) // MICROS_PER_WEEK)


def seasonal_forecast(
    starts: DataFrame, types: DataFrame, origin_us: int, weeks: int, decay: float = 0.5
) -> DataFrame:
    """Bookings expected in each hour of the week after ``origin_us``.

    The forecast for an hour is the weighted mean of the same hour of the week
    over the last ``weeks`` weeks, the most recent weighing 1 and each older
    week ``decay`` times the next; hours without bookings count as zero.
    Returns (type, hour, forecast_bookings) for every type and all 168 hours.
    """
    weights = [decay ** k for k in range(weeks)]
    total = float(sum(weights)) or 1.0
    start_us = origin_us - weeks * MICROS_PER_WEEK
    recent = starts.filter((F.col("hour_us") >= start_us) & (F.col("hour_us") < origin_us))
    age = F.floor((F.lit(origin_us) - F.col("hour_us") - 1) / F.lit(MICROS_PER_WEEK)).cast("int")
    slot = F.pmod(F.floor((F.col("hour_us") - F.lit(start_us)) / F.lit(MICROS_PER_HOUR)), F.lit(HOURS_PER_WEEK))
    weighted = recent.select(
        "type", slot.cast("int").alias("slot"), (F.pow(F.lit(decay), age) * F.col("bookings")).alias("w")
    )
    sums = weighted.groupBy("type", "slot").agg((F.sum("w") / F.lit(total)).alias("forecast"))
    grid = types.select("type").distinct().select(
        "type", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot")
    )
    # Null-safe on type, so bookings of resources without a type keep their demand.
    on = grid["type"].eqNullSafe(sums["type"]) & (grid["slot"] == sums["slot"])
    return grid.join(sums, on, "left").select(
        grid["type"].alias("type"),
        F.timestamp_micros(F.lit(origin_us) + grid["slot"].cast("long") * F.lit(MICROS_PER_HOUR)).alias("hour"),
        F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast_bookings"),
    )


def _smoothed(hits: Column, trials: Column, prior: Column, strength: float) -> Column:
    return (hits + F.lit(strength) * prior) / (trials + F.lit(strength))


def no_show_risk(resolved: DataFrame, as_of: datetime, strength: float = 20.0) -> DataFrame:
    """Risk that an upcoming booking is not claimed within its grace period.

    Settled bookings (grace period over by ``as_of``, not cancelled by then)
    give no-show rates per user, per role and per hour of day.  A user's rate is
    shrunk towards the role's, and the role's towards the overall rate, with
    ``strength`` pseudo-bookings each (empirical Bayes), so a user with little
    history gets the role's rate.  The hour of day scales it by its smoothed
    rate over the overall rate.  Upcoming bookings start after ``as_of`` and are
    not cancelled by then.
    """
    at = F.lit(as_of)
    live = F.col("cancelled_at").isNull() | (F.col("cancelled_at") > at)
    hour = utc_hour_of_day(F.col("start_time")).alias("hour")
    settled = resolved.filter(live & (no_show_deadline() < at)).select(
        "user_id", "role", hour, no_show(as_of).cast("int").alias("miss")
    )
    overall = settled.agg(F.count(F.lit(1)), F.sum("miss")).first()
    trials, hits = overall[0], overall[1] or 0
    base = hits / trials if trials else 0.0

    by_role = (
        settled.groupBy("role").agg(F.count(F.lit(1)).alias("n"), F.sum("miss").alias("k")).select(
            "role", _smoothed(F.col("k"), F.col("n"), F.lit(base), strength).alias("role_rate")
        )
    )
    by_hour = (
        settled.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.sum("miss").alias("k")).select(
            "hour", _smoothed(F.col("k"), F.col("n"), F.lit(base), strength).alias("hour_rate")
        )
    )
    by_user = settled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("past_bookings"), F.sum("miss").cast("long").alias("past_no_shows")
    )
    upcoming = resolved.filter(live & (F.col("created_at") <= at) & (F.col("start_time") > at)).select(
        F.col("id").alias("booking_id"), "user_id", "role", "start_time", hour
    )
    scored = (
        upcoming.join(by_user, "user_id", "left")
        .join(by_role, upcoming["role"].eqNullSafe(by_role["role"]), "left")
        .drop(by_role["role"])
        .join(by_hour, "hour", "left")
        .withColumn("past_bookings", F.coalesce(F.col("past_bookings"), F.lit(0)).cast("long"))
        .withColumn("past_no_shows", F.coalesce(F.col("past_no_shows"), F.lit(0)).cast("long"))
    )
    role_rate = F.coalesce(F.col("role_rate"), F.lit(base))
    user_rate = _smoothed(F.col("past_no_shows"), F.col("past_bookings"), role_rate, strength)
    lift = F.coalesce(F.col("hour_rate"), F.lit(base)) / F.lit(base) if base > 0 else F.lit(1.0)
    risk = F.least(F.greatest(user_rate * lift, F.lit(0.0)), F.lit(1.0))
    return scored.select(
        "booking_id", "user_id", "role", "start_time", "past_bookings", "past_no_shows",
        risk.alias("risk"),
    ).withColumn(
        "band",
        F.when(F.col("risk") >= 0.5, F.lit("HIGH")).when(F.col("risk") >= 0.2, F.lit("MEDIUM")).otherwise(F.lit("LOW")),
    )
