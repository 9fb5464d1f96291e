"""Streaming jobs over the booking event feed.

All of them take the feed as a streaming DataFrame with the declared
``booking_events`` schema and a watermark on ``event_time`` that tolerates
events arriving up to ``delay`` after they happened (seven days by default).
Redeliveries of an event id within that delay are dropped by Spark's
watermarked de-duplication, whose state expires with the watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from carrel.operators.bookings import state_column
from carrel.streaming.sinks import append_new_keys, batch_folder, first_per_key, latest_per_key, read_log, upsert_log_writer

DELAY = "7 days"
WINDOW = "1 hour"


def _distinct_events(events: DataFrame, delay: str) -> DataFrame:
    return events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


# ---------------------------------------------------------------- usage counts

USAGE_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("type", StringType()),
    StructField("creates", LongType()),
    StructField("cancels", LongType()),
])


def usage_counts(events: DataFrame, resources: DataFrame, delay: str = DELAY, window: str = WINDOW) -> DataFrame:
    """Creates and cancels per tumbling event-time window and resource type.

    The resources table is a static dimension joined to the stream; Spark
    broadcasts it only when its measured size is under the broadcast limit.
    """
    types = resources.select(F.col("id").alias("resource_id"), "type")
    counted = _distinct_events(events, delay).filter(F.col("kind").isin("CREATE", "CANCEL"))
    return (
        counted.join(types, "resource_id", "left")
        .groupBy(F.window("event_time", window).alias("w"), "type")
        .agg(
            F.count_if(F.col("kind") == "CREATE").alias("creates"),
            F.count_if(F.col("kind") == "CANCEL").alias("cancels"),
        )
        .select(F.col("w.start").alias("window_start"), "type", "creates", "cancels")
    )


def start_usage(events, resources, sink: str, checkpoint: str, trigger=None, delay=DELAY) -> StreamingQuery:
    """Window counts in update mode into an upsert log: every micro-batch
    writes the new totals of the windows it changed."""
    return _start(usage_counts(events, resources, delay), "update", checkpoint, trigger).foreachBatch(
        upsert_log_writer(sink)
    ).start()


def usage_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_log(spark, sink, USAGE_SCHEMA), ["window_start", "type"])


# ---------------------------------------------------------------- notifications

NOTIFICATION_SCHEMA = StructType([
    StructField("notification_id", LongType()),
    StructField("booking_id", LongType()),
    StructField("user_id", LongType()),
    StructField("username", StringType()),
    StructField("email", StringType()),
    StructField("kind", StringType()),
    StructField("message", StringType()),
    StructField("event_time", TimestampType()),
    StructField("ingested_at", TimestampType()),
])


def notification_rows(events: DataFrame, users: DataFrame) -> DataFrame:
    """A notification row per event; only creates and cancels get a message.  Nothing is sent."""
    people = users.select(F.col("id").alias("user_id"), "username", "email")
    verb = F.when(F.col("kind") == "CREATE", F.lit(" created")).when(F.col("kind") == "CANCEL", F.lit(" cancelled"))
    return events.join(people, "user_id", "left").select(
        F.col("event_id").alias("notification_id"),
        "booking_id",
        "user_id",
        "username",
        "email",
        "kind",
        F.concat(F.lit("Booking "), F.col("booking_id").cast("string"), verb).alias("message"),
        "event_time",
        "ingested_at",
    )


def start_notifications(events, users, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append one notification per event id to a table of micro-batch folders.

    Each micro-batch keeps the first arrival of every event id it has not
    written before, so redeliveries, however late, give no second row, and the
    kind of that first arrival decides whether a notification exists.
    """
    spark = events.sparkSession

    def notifications(new: DataFrame) -> DataFrame:
        wanted = new.where(F.col("kind").isin("CREATE", "CANCEL")).withColumnRenamed("notification_id", "event_id")
        # An account listed twice doesn't give a second notification.
        return first_per_key(notification_rows(wanted, users), "notification_id", ["ingested_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Copies of an event that agree in these columns give the same notification.
        arrivals = batch.select(
            F.col("event_id").alias("notification_id"), "booking_id", "kind", "event_time", "ingested_at", "user_id"
        ).persist()
        try:
            append_new_keys(spark, arrivals, batch_id, sink, "notification_id", ["ingested_at"], notifications)
        finally:
            arrivals.unpersist()

    return events.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).foreachBatch(write).start()


def notifications_table(spark: SparkSession, sink: str) -> DataFrame:
    """Notifications: first arrivals of create and cancel events."""
    return read_log(spark, sink, NOTIFICATION_SCHEMA).select(*NOTIFICATION_SCHEMA.fieldNames()[:-1])


# ---------------------------------------------------------------- booking state

STATE_SCHEMA = StructType([
    StructField("booking_id", LongType()),
    StructField("end_time", TimestampType()),
    StructField("created_at", TimestampType()),
    StructField("checked_in_at", TimestampType()),
    StructField("cancelled_at", TimestampType()),
    StructField("last_event_time", TimestampType()),
])


def _first_time(kind: str) -> Column:
    return F.min(F.when(F.col("kind") == kind, F.col("event_time")))


def booking_times(events: DataFrame) -> DataFrame:
    """Per booking: the end time of its earliest event and the first time of
    each kind.  Minima ignore duplicates and arrival order."""
    return events.groupBy("booking_id").agg(
        F.min(F.struct("event_time", "event_id", "end_time")).alias("_f"),
        _first_time("CREATE").alias("created_at"),
        _first_time("CHECK_IN").alias("checked_in_at"),
        _first_time("CANCEL").alias("cancelled_at"),
        F.max("event_time").alias("last_event_time"),
    ).select("booking_id", F.col("_f.end_time").alias("end_time"), "created_at", "checked_in_at",
             "cancelled_at", "last_event_time")


def start_booking_state(events, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Upsert each booking's times into a state table keyed by booking_id."""
    return _start(booking_times(events), "update", checkpoint, trigger).foreachBatch(upsert_log_writer(sink)).start()


def booking_state_table(spark: SparkSession, sink: str, as_of: datetime | None = None) -> DataFrame:
    """Booking states as of ``as_of`` (default: the latest event time seen)."""
    current = latest_per_key(read_log(spark, sink, STATE_SCHEMA), ["booking_id"])
    if as_of is None:
        as_of = current.agg(F.max("last_event_time")).first()[0]
    return current.withColumn("state", state_column(F.lit(as_of))).select(
        "booking_id", "created_at", "checked_in_at", "cancelled_at", "state"
    )


# ---------------------------------------------------------------- availability

INTERVAL = StructType([
    StructField("resource_id", LongType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
])
# What is remembered of a booking until it ends.  The row without a booking holds, as
# `until`, the latest event time seen.
RESERVATION_SCHEMA = StructType([
    StructField("booking_id", LongType()),
    StructField("created", StructType([
        StructField("event_time", TimestampType()), StructField("event_id", LongType()), *INTERVAL.fields])),
    StructField("cancelled", BooleanType()),
    StructField("until", TimestampType()),
    StructField("reserved", INTERVAL),
    StructField("changed", BooleanType()),
])
CHANGE_SCHEMA = StructType([StructField("booking_id", LongType()), StructField("reserved", INTERVAL)])


def reservations(events: DataFrame) -> DataFrame:
    """One row per booking: its earliest CREATE (null if none came yet), whether a CANCEL came,
    and when it ends.  All can be merged in any order and repeatedly, so neither late nor
    redelivered events need to be kept track of."""
    create = F.struct("event_time", "event_id", "resource_id", "start_time", "end_time")
    return events.groupBy("booking_id").agg(
        F.min(F.when(F.col("kind") == "CREATE", create)).alias("created"),
        F.max(F.coalesce(F.col("kind") == "CANCEL", F.lit(False))).alias("cancelled"),
        F.max("end_time").alias("until"),
    )


def merge_reservations(known: DataFrame, events: DataFrame) -> DataFrame:
    """The reservations after some more events: those that have not ended by the latest event
    time, with `changed` where the reserved interval is new, other or gone."""
    clock = known.where("booking_id is null").select("until").union(events.select("event_time")).agg(F.max("until")).first()[0]
    both = known.where("booking_id is not null").drop("changed").unionByName(reservations(events), allowMissingColumns=True)
    merged = both.groupBy("booking_id").agg(
        F.min("created").alias("created"), F.max("cancelled").alias("cancelled"), F.max("until").alias("until"),
        F.max("reserved").alias("before")).where(F.col("until") > F.lit(clock))
    stands = ~F.col("cancelled") & (F.col("created.end_time") > F.col("created.start_time"))
    interval = F.when(stands, F.struct(*[F.col(f"created.{name}").alias(name) for name in INTERVAL.fieldNames()]))
    rows = merged.withColumn("reserved", interval).withColumn("changed", ~F.col("reserved").eqNullSafe(F.col("before")))
    seen = known.sparkSession.createDataFrame([(None, None, False, clock, None, False)], RESERVATION_SCHEMA)
    return rows.select(*RESERVATION_SCHEMA.fieldNames()).unionByName(seen)


def start_availability(events, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Write the changes of reserved intervals of each micro-batch to ``sink/changes``.

    The reservations that have not ended are kept in two folders by turns: a batch reads
    those of the batch before and writes the other folder, so it can be repeated after a
    restart, and ended bookings take no room.
    """
    spark = events.sparkSession
    kept = lambda batch_id: f"{sink}/reservations/turn={batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.schema(RESERVATION_SCHEMA).parquet(kept(batch_id - 1)) if batch_id else (
            spark.createDataFrame([], RESERVATION_SCHEMA))
        merge_reservations(known, batch).write.mode("overwrite").parquet(kept(batch_id))
        changes = spark.read.schema(RESERVATION_SCHEMA).parquet(kept(batch_id)).where("changed")
        changes.select(*CHANGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(batch_folder(f"{sink}/changes", batch_id))

    return _start(events, "append", checkpoint, trigger).foreachBatch(write).start()


def availability_changes(spark: SparkSession, sink: str) -> DataFrame:
    """(booking_id, reserved, batch_id): the interval each change leaves reserved, or null."""
    return read_log(spark, f"{sink}/changes", CHANGE_SCHEMA)


def availability_table(spark: SparkSession, sink: str, as_of: datetime) -> DataFrame:
    """Reserved intervals still running after ``as_of``: the last change of each booking."""
    current = latest_per_key(availability_changes(spark, sink), ["booking_id"])
    return current.where(F.col("reserved.end_time") > F.lit(as_of)).select(
        "reserved.resource_id", "booking_id", "reserved.start_time", "reserved.end_time")
