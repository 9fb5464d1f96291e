"""Loading the booking event feed into a day-partitioned events table.

Batches of the feed arrive with overlaps and redeliveries.  A load validates
each row, sets rejected rows aside in a quarantine folder per batch, and merges
the rest into the table on ``event_id``: for every event the copy that arrived
first (earliest ``ingested_at``) is kept, and ``day`` is the UTC date of its
``event_time``.  Loading a batch again finds nothing to change and writes
nothing.

Only the days that a batch changes are rewritten.  The new and earlier copies
are found by one join with the stored copies of the batch's events, which are
looked up by an ``event_id`` range filter that reaches the Parquet scan; days
are written sorted by ``event_id`` so that filter skips most row groups.  The
new content of those days is staged under the work area first, because Spark
cannot overwrite a folder while reading it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructField, StructType

from carrel import schemas
from carrel.functions.time import utc_date
from carrel.operators.bookings import EVENT_COLUMNS, EVENT_KINDS, dedupe_events
from carrel.session import work_path
from carrel.sources.sinks import replace_days

EVENTS_TABLE_SCHEMA = StructType(schemas.BOOKING_EVENTS.fields + [StructField("day", DateType())])
CHANGES_SCHEMA = StructType(schemas.BOOKING_EVENTS.fields + [StructField("days", ArrayType(DateType()))])


def _conform(batch: DataFrame) -> DataFrame:
    """Declared columns in declared order and types; unknown columns dropped."""
    return batch.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BOOKING_EVENTS.fields]
    )


def _known_kind() -> Column:
    return F.coalesce(F.col("kind").isin(*EVENT_KINDS), F.lit(False))


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows with a reason).  The kind must be one of
    the feed's event kinds, as exact text."""
    typed = _conform(batch)
    rejected = typed.filter(~_known_kind()).withColumn("reason", F.lit("unknown_kind"))
    return typed.filter(_known_kind()), rejected


def _tally(batch: DataFrame) -> Row:
    """Counts of loadable and rejected rows and, of the loadable ones, those without an id
    and the range of ids; needs the ids and kinds only."""
    known, event_id = _known_kind(), F.col("event_id")
    return _conform(batch).agg(
        F.count_if(known).alias("loadable"),
        F.count_if(~known).alias("rejected"),
        F.count_if(known & event_id.isNull()).alias("without_id"),
        F.min(F.when(known, event_id)).alias("first_id"),
        F.max(F.when(known, event_id)).alias("last_id"),
    ).first()


def _stored_events(spark: SparkSession, path: str) -> DataFrame | None:
    """The events table, or None before its first load."""
    try:
        return read_events_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _with_day(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS, utc_date(F.col("event_time")).alias("day"))


def _write_days(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "day").sortWithinPartitions("day", "event_id").write.mode("overwrite").partitionBy("day").parquet(path)


def _arrival_order() -> Column:
    """The order in which copies of an event compete: first arrival, then the
    other columns (as in :func:`carrel.operators.bookings.dedupe_events`)."""
    return F.struct("ingested_at", *[c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")])


def _with_stored_copy(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The incoming events with ``days``, the day of the event and, if a copy is stored, the day
    of that one, and ``changed``: whether the event is new or arrived earlier than that copy."""
    copies = stored.select(
        "event_id", F.col("day").alias("stored_day"), _arrival_order().alias("stored"), F.lit(True).alias("is_stored")
    )
    days = F.when(F.col("is_stored"), F.array("day", "stored_day")).otherwise(F.array("day"))
    changed = F.col("is_stored").isNull() | (_arrival_order() < F.col("stored"))
    return incoming.join(copies, "event_id", "left").select(*EVENT_COLUMNS, days.alias("days"), changed.alias("changed"))


def merge_event_batch(
    spark: SparkSession, table_path: str, quarantine_path: str, batch: DataFrame, batch_id: str
) -> dict[str, int]:
    """Merge one feed batch into the events table; returns row counts of the
    batch (loadable, rejected) and of the days rewritten (0 for a no-op)."""
    loadable, rejected = split_batch(batch)
    seen = _tally(batch)
    # Without rejected rows the batch needn't be read for them; the folder is written anyway.
    set_aside = rejected if seen["rejected"] else rejected.limit(0)
    set_aside.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))
    counts = {"loadable": seen["loadable"], "rejected": seen["rejected"], "rewritten": 0}
    if seen["loadable"] == 0:
        return counts
    incoming = _with_day(dedupe_events(loadable))
    stored = _stored_events(spark, table_path)
    if stored is None:
        _write_days(incoming, table_path)
        counts["rewritten"] = read_events_table(spark, table_path).count()
        return counts

    # The changes are used twice below; writing them once to the shared work
    # area computes them once and keeps them if an executor is lost.
    changes_path = work_path(spark, "events_changes")
    in_range = stored.filter(F.col("event_id").between(seen["first_id"], seen["last_id"]))
    compared = _with_stored_copy(incoming, in_range)
    # Events without an id match no stored copy; they meet theirs where the whole batch is merged.
    changes = compared if seen["without_id"] else compared.filter("changed")
    changes.drop("changed").write.parquet(changes_path)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path)
    # One entry per calendar day touched: bounded by the feed's time span.
    days = [r["day"] for r in changes.select(F.explode("days").alias("day")).distinct().collect()]
    if not days:
        return counts
    # Events without a time have no day; their partition is kept whole, too.
    current = stored.filter(F.col("day").isin(days) | F.col("day").isNull())
    merged = _with_day(dedupe_events(current.select(*EVENT_COLUMNS).unionByName(changes.select(*EVENT_COLUMNS))))
    staged = work_path(spark, "events_merge")
    merged.write.parquet(staged)
    counts["rewritten"] = replace_days(spark, table_path, read_events_table(spark, staged), days, ["event_id"])
    return counts


def read_events_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(EVENTS_TABLE_SCHEMA).parquet(table_path)
