"""Landing the audit queue in the audit table.

Each message body should be a JSON object with an integer ``id``.  Bodies that
are not (empty, truncated, not an object, no integer id) go to a quarantine
with their ``delivery_tag``.  A redelivered message lands once however late it
comes: each micro-batch keeps the first copy per id and drops ids already in
the audit table (see :func:`carrel.streaming.sinks.append_new_keys`).  Every micro-batch writes its own folder in overwrite mode, so a batch
replayed after a restart replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from carrel.functions.text import is_one_json_value
from carrel.streaming.sinks import append_new_keys, batch_folder, read_log

# Fields of a message body, as sent.
BODY_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("username", StringType()),
    StructField("actionType", StringType()),
    StructField("resourceType", StringType()),
    StructField("description", StringType()),
    StructField("success", BooleanType()),
    StructField("timestamp", StringType()),
])

LANDED_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("username", StringType()),
    StructField("action_type", StringType()),
    StructField("resource_type", StringType()),
    StructField("description", StringType()),
    StructField("success", BooleanType()),
    StructField("timestamp", TimestampType()),
    StructField("delivery_tag", LongType()),
    StructField("received_at", TimestampType()),
])

QUARANTINE_SCHEMA = StructType([
    StructField("delivery_tag", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])


# A date and time with Z or an offset; anything else names no instant.
INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}.*(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed body (null when the body is not a JSON
    object holding an integer id)."""
    parsed = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    is_object = F.coalesce(F.trim(F.col("body")).startswith("{"), F.lit(False)) & is_one_json_value(F.col("body"))
    return messages.select(
        "delivery_tag", "received_at", "body",
        F.when(is_object & parsed["id"].isNotNull(), parsed).alias("msg"),
    )


def audit_rows(parsed: DataFrame) -> DataFrame:
    m = F.col("msg")
    return parsed.select(
        m["id"].alias("id"),
        m["username"].alias("username"),
        m["actionType"].alias("action_type"),
        m["resourceType"].alias("resource_type"),
        m["description"].alias("description"),
        m["success"].alias("success"),
        F.when(m["timestamp"].rlike(INSTANT), F.try_to_timestamp(m["timestamp"])).alias("timestamp"),
        "delivery_tag",
        "received_at",
    )


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landed: str, quarantine: str) -> None:
    """Land one micro-batch: quarantine bad bodies, keep the first copy of each
    new id, and drop ids that earlier batches already landed."""
    batch = batch.persist()
    try:
        batch.filter(F.col("msg").isNull()).select(*QUARANTINE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            batch_folder(quarantine, batch_id)
        )
        rows = audit_rows(batch.filter(F.col("msg").isNotNull()))
        append_new_keys(spark, rows.select(*LANDED_SCHEMA.fieldNames()), batch_id, landed, "id", ["received_at", "delivery_tag"])
    finally:
        batch.unpersist()


def start_landing(messages: DataFrame, landed: str, quarantine: str, checkpoint: str, trigger=None) -> StreamingQuery:
    spark = messages.sparkSession
    return (
        parse_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda df, batch_id: land_batch(spark, df, batch_id, landed, quarantine))
        .start()
    )


def audit_table(spark: SparkSession, landed: str) -> DataFrame:
    """The landed audit rows, one per id."""
    return read_log(spark, landed, LANDED_SCHEMA).select(
        "id", "username", "action_type", "resource_type", "description", "success", "timestamp"
    )


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_log(spark, quarantine, QUARANTINE_SCHEMA)
