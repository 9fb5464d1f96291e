"""Booking feed and booking table operators: de-duplication, state rebuilt
from events, reconciliation, lateness, availability, overlaps and integrity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.time import MICROS_PER_HOUR, floor_micros, micros, utc_date, whole_minutes, whole_seconds

EVENT_COLUMNS = [
    "event_id", "booking_id", "kind", "event_time", "ingested_at",
    "user_id", "resource_id", "start_time", "end_time", "channel",
]
EVENT_KINDS = ["CREATE", "CHECK_IN", "CANCEL"]


def dedupe_events(events: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per event id: the copy that arrived first (earliest ingested_at).

    Replays are identical rows and redeliveries differ in ``ingested_at``; the
    minimum over (ingested_at, other columns) picks the first arrival
    deterministically.  Events per id are few, so the shuffle on event_id is
    even.
    """
    rest = [c for c in events.columns if c not in ("event_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *rest)).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    grouped = events.groupBy("event_id").agg(*aggs)
    cols = [F.col("event_id")] + [F.col(f"_first.{c}").alias(c) for c in events.columns if c != "event_id"]
    if with_copies:
        cols.append(F.col("copies"))
    return grouped.select(*cols).select(*events.columns, *(["copies"] if with_copies else []))


def _first_time(kind: str) -> Column:
    return F.min(F.when(F.col("kind") == kind, F.col("event_time")))


def event_times(events: DataFrame) -> DataFrame:
    """Per booking id: earliest CREATE, CHECK_IN and CANCEL times.  Copies of an
    event do not change a minimum, so no de-duplication is needed first."""
    return events.groupBy("booking_id").agg(
        _first_time("CREATE").alias("created_at"),
        _first_time("CHECK_IN").alias("checked_in_at"),
        _first_time("CANCEL").alias("cancelled_at"),
    )


def state_column(as_of: Column) -> Column:
    return (
        F.when(F.col("cancelled_at").isNotNull(), F.lit("CANCELLED"))
        .when(F.col("end_time") <= as_of, F.lit("COMPLETED"))
        .when(F.col("checked_in_at").isNotNull(), F.lit("CHECKED_IN"))
        .otherwise(F.lit("CONFIRMED"))
    )


def booking_state(events: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Each booking and its state from the events with event_time <= as_of.

    Booking attributes come from the earliest counted event (ties by smaller
    event id); a booking whose CREATE was lost still appears.
    """
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of)
    counted = events.filter(F.col("event_time") <= cutoff)
    first = F.min(F.struct("event_time", "event_id", "user_id", "resource_id", "start_time", "end_time"))
    per_booking = counted.groupBy("booking_id").agg(
        first.alias("_f"),
        _first_time("CREATE").alias("created_at"),
        _first_time("CHECK_IN").alias("checked_in_at"),
        _first_time("CANCEL").alias("cancelled_at"),
    )
    rebuilt = per_booking.select(
        "booking_id",
        F.col("_f.user_id").alias("user_id"),
        F.col("_f.resource_id").alias("resource_id"),
        F.col("_f.start_time").alias("start_time"),
        F.col("_f.end_time").alias("end_time"),
        "created_at", "checked_in_at", "cancelled_at",
    )
    return rebuilt.withColumn("state", state_column(cutoff))


def reconcile_booking_state(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Every disagreement between the booking table and the state rebuilt from
    all events: missing rows on either side and differing timestamps."""
    ev = event_times(events).select(
        F.col("booking_id").alias("_bid"),
        F.col("created_at").alias("ev_created_at"),
        F.col("checked_in_at").alias("ev_checked_in_at"),
        F.col("cancelled_at").alias("ev_cancelled_at"),
        F.lit(True).alias("_has_events"),
    )
    bk = bookings.select("id", "created_at", "checked_in_at", "cancelled_at", F.lit(True).alias("_has_booking"))
    joined = bk.join(ev, bk["id"] == ev["_bid"], "full_outer")
    null_ts = F.lit(None).cast("timestamp")

    def issue(name: str, cond: Column, bval: Column, eval_: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("issue"), bval.alias("booking_value"), eval_.alias("event_value")))

    both = F.col("_has_booking").isNotNull() & F.col("_has_events").isNotNull()
    issues = F.array(
        issue("missing_events", F.col("_has_events").isNull(), null_ts, null_ts),
        issue("missing_booking", F.col("_has_booking").isNull(), null_ts, null_ts),
        *[
            issue(c, both & ~F.col(c).eqNullSafe(F.col(f"ev_{c}")), F.col(c), F.col(f"ev_{c}"))
            for c in ("created_at", "checked_in_at", "cancelled_at")
        ],
    )
    flagged = joined.select(
        F.coalesce(F.col("id"), F.col("_bid")).alias("booking_id"),
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("_i"),
    )
    return flagged.select("booking_id", "_i.issue", "_i.booking_value", "_i.event_value")


def late_event_report(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time and kind: distinct events, late ones and the
    largest delay, counting each event at its first arrival."""
    first = dedupe_events(events.select("event_id", "kind", "event_time", "ingested_at"))
    delayed = first.withColumn("delay", whole_seconds(F.col("event_time"), F.col("ingested_at")))
    return delayed.groupBy(utc_date(F.col("event_time")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > late_seconds).alias("late_events"),
        F.max("delay").alias("max_delay_seconds"),
    )


def covering_bookings(bookings: DataFrame, at: datetime) -> DataFrame:
    """Bookings in force at ``at``: started, not ended, not cancelled by then."""
    instant = F.lit(at)
    return bookings.filter(
        (F.col("start_time") <= instant)
        & (F.col("end_time") > instant)
        & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > instant))
    )


def availability(resources: DataFrame, bookings: DataFrame, at: datetime) -> DataFrame:
    """Per resource: covering bookings and UNAVAILABLE / BOOKED / FREE."""
    counts = covering_bookings(bookings, at).groupBy("resource_id").agg(F.count(F.lit(1)).alias("bookings"))
    joined = resources.select("id", "status").join(counts, F.col("id") == F.col("resource_id"), "left")
    n = F.coalesce(F.col("bookings"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("status") == "UNAVAILABLE", F.lit("UNAVAILABLE"))
        .when(n > 0, F.lit("BOOKED"))
        .otherwise(F.lit("FREE"))
    )
    return joined.select("id", "status", n.alias("bookings"), state.alias("state"))


def active_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that occupy time: not cancelled and ending after they start."""
    return bookings.filter(F.col("cancelled_at").isNull() & (F.col("end_time") > F.col("start_time")))


def double_bookings(bookings: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Pairs of active bookings on one resource whose half-open intervals overlap.

    An interval join: the earlier-starting booking of a pair is listed under
    every time bucket it touches, the later one only under the bucket of its
    start, and they meet on (resource_id, bucket).  The earlier booking is
    running when the later one starts, so each overlapping pair meets exactly
    once (ties in start broken by id), a busy resource is spread over its
    buckets, and two long bookings are not paired again in every hour they
    share.
    """
    active = active_bookings(bookings).select(
        "id", "resource_id", micros(F.col("start_time")).alias("s"), micros(F.col("end_time")).alias("e")
    )
    first_bucket = floor_micros(F.col("s"), bucket_micros)
    last_bucket = floor_micros(F.col("e") - 1, bucket_micros)
    a = active.withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket, F.lit(bucket_micros)))).alias("a")
    b = active.withColumn("bucket", first_bucket).alias("b")
    earlier = (F.col("a.s") < F.col("b.s")) | ((F.col("a.s") == F.col("b.s")) & (F.col("a.id") < F.col("b.id")))
    pairs = a.join(
        b,
        (F.col("a.resource_id") == F.col("b.resource_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & earlier
        & (F.col("b.s") < F.col("a.e")),
    )
    overlap_end = F.least(F.col("a.e"), F.col("b.e"))
    return pairs.select(
        F.col("a.resource_id").alias("resource_id"),
        F.least(F.col("a.id"), F.col("b.id")).alias("first_id"),
        F.greatest(F.col("a.id"), F.col("b.id")).alias("second_id"),
        F.floor((overlap_end - F.col("b.s")) / F.lit(60_000_000)).cast("long").alias("overlap_minutes"),
    )


def orphan_rows(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose ``column`` is null or matches no parent key."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).distinct()
    return child.join(keys, child[column] == keys["_key"], "left_anti")


def duration_minutes(df: DataFrame) -> Column:
    return whole_minutes(F.col("start_time"), F.col("end_time"))
