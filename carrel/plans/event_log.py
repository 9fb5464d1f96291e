"""The booking event log: appended in batches, compacted by event day.

Streams append many small batches, each with events of several days, under
``<log>/batches``.  A compaction moves them into one portion per day under
``<log>/days``; a day that gets further events is written anew, together with its old
portion.  Which portions and batches count is listed in the newest file under
``<log>/current``, which appears in one step.  So a reader sees every row once at any
moment, and a compaction that was cut off leaves nothing but files that the next one
writes over.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from carrel import schemas
from carrel.functions.time import utc_date
from carrel.session import work_path
from carrel.sources.sinks import overwrite_partitions
from carrel.sources.tables import read_table

EVENTS = schemas.BOOKING_EVENTS
BATCHES = StructType([*EVENTS.fields, StructField("batch", StringType())])
DAYS = StructType([*EVENTS.fields, StructField("portion", LongType()), StructField("day", DateType())])
# One row per day with the portion that holds it, and one per batch that is compacted.
CURRENT = StructType([
    StructField("portion", LongType()), StructField("day", DateType()), StructField("batch", StringType()),
    StructField("version", LongType())])

# Where events without a time and batches without a name are kept.
NO_DAY, NO_BATCH = "1970-01-01", "unnamed"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_batches(events: DataFrame, log: str, batch: str) -> None:
    """Append events in the batches that the column ``batch`` names.  A name stands for one
    batch for ever: writing it again before it is compacted replaces it."""
    name = F.coalesce(F.col(batch).cast("string"), F.lit(NO_BATCH)).alias("batch")
    overwrite_partitions(events.select(*EVENTS.fieldNames(), name), f"{log}/batches", ["batch"])


def _current(spark: SparkSession, log: str) -> tuple[int, DataFrame]:
    """The newest version and its rows: small, one for each day and batch."""
    versions = _read(spark, f"{log}/current", CURRENT)
    newest = versions.agg(F.max("version")).first()[0] or 0
    return newest, versions.where(F.col("version") == newest)


def _parts(spark: SparkSession, log: str, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The compacted events with their day, and those of the batches that are not compacted."""
    portions = current.where("day is not null").select("portion", "day")
    compacted = _read(spark, f"{log}/days", DAYS).join(F.broadcast(portions), ["portion", "day"], "left_semi")
    done = current.where("batch is not null").select("batch")
    return compacted, _read(spark, f"{log}/batches", BATCHES).join(F.broadcast(done), "batch", "left_anti")


def read_event_log(spark: SparkSession, log: str) -> DataFrame:
    """Every event of the log as appended, copies included."""
    compacted, waiting = _parts(spark, log, _current(spark, log)[1])
    return compacted.select(EVENTS.fieldNames()).unionByName(waiting.select(EVENTS.fieldNames()))


def compact(spark: SparkSession, log: str) -> int:
    """Move all waiting batches into the portions of their days; returns how many there were."""
    version, current = _current(spark, log)
    compacted, waiting = _parts(spark, log, current)
    batches = [r.batch for r in waiting.select("batch").distinct().collect()]
    if not batches:
        return 0
    # Batches that arrive from now on wait for the next compaction.
    new = waiting.where(F.col("batch").isin(batches)).withColumn(
        "day", F.coalesce(utc_date(F.col("event_time")), F.lit(NO_DAY).cast("date")))
    days = [r.day for r in new.select("day").distinct().collect()]
    columns = [*EVENTS.fieldNames(), "day"]
    whole = new.select(columns).unionByName(compacted.where(F.col("day").isin(days)).select(columns))
    whole.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{log}/days/portion={version + 1}")
    rows = [(r.portion, r.day, r.batch) for r in current.collect() if r.day not in days]
    rows += [(version + 1, day, None) for day in days] + [(None, None, batch) for batch in batches]
    listed = spark.createDataFrame(rows, StructType(CURRENT.fields[:3]))
    listed.coalesce(1).write.mode("overwrite").parquet(f"{log}/current/version={version + 1}")
    return len(batches)


def compact_event_log(spark: SparkSession, base_dir: str, log: str | None = None) -> DataFrame:
    """Write the booking events as a log of one batch per day of arrival, compact it, and
    report for each event day how many batches its readers needed before, and what it holds."""
    log = log or work_path(spark, "event_log")
    arrived = utc_date(F.col("ingested_at"))
    append_batches(read_table(spark, base_dir, "booking_events").withColumn("arrived", arrived), log, "arrived")
    compact(spark, log)
    return read_event_log(spark, log).groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count_distinct(arrived).alias("batches"), F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("event_id").alias("events"), F.max("ingested_at").alias("last_arrival"))


COMPACT_EVENT_LOG_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT CAST(ingested_at AS DATE)) AS batches, count(*) AS log_rows,
       count(DISTINCT event_id) AS events, max(ingested_at) AS last_arrival
FROM booking_events GROUP BY 1
"""
