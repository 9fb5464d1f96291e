"""Booking policy checks: effective limits per booking, duration, advance,
concurrency and no-show checks, and compliance summaries.

Rules: a booking's limits come from the active policies that apply to its
user's role and, when it starts in peak hours, from the active peak policy;
each limit is the smallest one given, and a missing limit means no limit.
Exactly at a limit is allowed.  Checks flag rows and never drop them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.sweeps import chunked_running_sum
from carrel.functions.time import micros, plus_days, plus_minutes, utc_hour_of_day, whole_minutes

LIMITS = ["max_duration_minutes", "max_advance_days", "max_concurrent_bookings", "grace_period_minutes"]
PEAK_POLICY = "PEAK"
# Peak hours: a booking starting in UTC hours 10 to 15 inclusive.
PEAK_FIRST_HOUR = 10
PEAK_LAST_HOUR = 15


def policy_limits(policies: DataFrame) -> DataFrame:
    """Per applies_to value, the smallest of each limit among active policies."""
    active = policies.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    return active.groupBy("applies_to").agg(*[F.min(c).alias(c) for c in LIMITS])


def is_peak(start: Column) -> Column:
    hour = utc_hour_of_day(start)
    return (hour >= PEAK_FIRST_HOUR) & (hour <= PEAK_LAST_HOUR)


def resolve_policy(bookings: DataFrame, users: DataFrame, policies: DataFrame) -> DataFrame:
    """Bookings with role, peak and the four effective limits attached.

    The per-role limit table has one row per policy target, so
    Spark broadcasts it by its measured size.
    """
    limits = policy_limits(policies)
    roles = users.select(F.col("id").alias("_uid"), F.col("role"))
    with_role = bookings.join(roles, bookings["user_id"] == roles["_uid"], "left").drop("_uid")
    with_role = with_role.withColumn("peak", is_peak(F.col("start_time")))
    by_role = limits.select(F.col("applies_to").alias("_role_key"), *[F.col(c).alias(f"_r_{c}") for c in LIMITS])
    by_peak = limits.select(F.col("applies_to").alias("_peak_key"), *[F.col(c).alias(f"_p_{c}") for c in LIMITS])
    joined = (
        with_role.join(by_role, F.col("role") == F.col("_role_key"), "left")
        .withColumn("_want_peak", F.when(F.col("peak"), F.lit(PEAK_POLICY)))
        .join(by_peak, F.col("_want_peak") == F.col("_peak_key"), "left")
    )
    effective = {c: F.least(F.col(f"_r_{c}"), F.col(f"_p_{c}")).cast("int") for c in LIMITS}
    drop = ["_role_key", "_peak_key", "_want_peak"] + [f"_{s}_{c}" for s in "rp" for c in LIMITS]
    return joined.withColumns(effective).drop(*drop)


def too_long(resolved: DataFrame) -> Column:
    limit = F.col("max_duration_minutes")
    return F.coalesce(F.col("end_time") > plus_minutes(F.col("start_time"), limit), F.lit(False))


def too_early(resolved: DataFrame) -> Column:
    limit = F.col("max_advance_days")
    return F.coalesce(F.col("start_time") > plus_days(F.col("created_at"), limit), F.lit(False))


def check_duration(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("duration_minutes", whole_minutes(F.col("start_time"), F.col("end_time"))).withColumn(
        "too_long", too_long(resolved)
    )


def check_advance(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("too_early", too_early(resolved))


def release_time() -> Column:
    """A booking is held until it ends or is cancelled, whichever is first."""
    return F.least(F.col("end_time"), F.col("cancelled_at"))


def held_counts(bookings: DataFrame) -> DataFrame:
    """(id, held): bookings of the same user held when each one is created,
    itself included.

    A sweep over +1 (creation) and -1 (release) points per user, releases
    before creations at equal times and creations by id.  A booking released
    at or before its own creation holds nothing for later ones.  The running
    sum is split by day so a very busy user does not land in one task.
    """
    base = bookings.select(
        "id", "user_id", micros(F.col("created_at")).alias("_c"), micros(release_time()).alias("_r")
    ).withColumn("_holds", (F.col("_r") > F.col("_c")).cast("int"))
    creates = base.select("id", "user_id", F.col("_c").alias("_t"), F.lit(1).alias("_kind"),
                          F.col("_holds").alias("_delta"), "_holds")
    releases = base.filter(F.col("_holds") == 1).select(
        "id", "user_id", F.col("_r").alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"), "_holds"
    )
    swept = chunked_running_sum(
        creates.unionByName(releases), ["user_id"], "_t", [F.col("_kind"), F.col("id")], "_delta", "_run"
    )
    at_create = swept.filter(F.col("_kind") == 1)
    return at_create.select("id", (F.col("_run") + 1 - F.col("_holds")).cast("long").alias("held"))


def check_concurrency(resolved: DataFrame) -> DataFrame:
    held = held_counts(resolved.select("id", "user_id", "created_at", "end_time", "cancelled_at"))
    joined = resolved.join(held, "id")
    over = F.coalesce(F.col("held") > F.col("max_concurrent_bookings"), F.lit(False))
    return joined.withColumn("over_concurrency", over)


def no_show_deadline() -> Column:
    return plus_minutes(F.col("start_time"), F.col("grace_period_minutes"))


def no_show(as_of: datetime) -> Column:
    at = F.lit(as_of)
    deadline = no_show_deadline()
    flag = (
        (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > at))
        & (deadline < at)
        & (F.col("checked_in_at").isNull() | (F.col("checked_in_at") > deadline))
    )
    return F.coalesce(flag, F.lit(False))


def detect_no_shows(resolved: DataFrame, as_of: datetime) -> DataFrame:
    return resolved.filter(no_show(as_of)).withColumn("deadline", no_show_deadline())


def policy_compliance(resolved: DataFrame, by: list[str]) -> DataFrame:
    flagged = resolved.withColumn("_long", too_long(resolved)).withColumn("_early", too_early(resolved))
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("_long")).alias("too_long"),
        F.count_if(F.col("_early")).alias("too_early"),
        F.count_if(~F.col("_long") & ~F.col("_early")).alias("neither"),
    )
