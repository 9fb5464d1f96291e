"""Idempotent micro-batch sinks and readers of their final state.

An upsert log keeps every micro-batch's output in its own ``batch_id=<n>``
folder, written in overwrite mode: when a restart replays batch ``n`` from the
checkpoint, the replay replaces the earlier attempt instead of adding to it.
The current table is the latest row per key over all batches, an aggregation
that pre-aggregates map-side; a periodic compaction may rewrite it as a plain
table without changing what readers see.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from carrel.sources.sinks import overwrite_partitions


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def upsert_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch-folder sink with their ``batch_id``; empty before
    the first batch."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Ids of one folder of the index of written keys.
KEY_BLOCK = 1_000_000


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first copy of every key: smallest ``order`` values, then the other columns as they stand."""
    rest = [c for c in rows.columns if c != key and c not in order]
    first = rows.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_f"))
    return first.select(key, "_f.*").select(*rows.columns)


def append_new_keys(
    spark: SparkSession, rows: DataFrame, batch_id: int, sink: str, key: str, order: list[str],
    complete: Callable[[DataFrame], DataFrame] = lambda new: new,
) -> None:
    """Append the first copy (smallest ``order`` values) of every key that no
    earlier micro-batch had; ``complete`` makes the table's rows of them.

    All keys go into an index beside the table, ``<sink>-keys``, in one folder per block of
    ids.  A batch looks up only the blocks of its own keys, so an old redelivery doesn't
    bring the whole history back.  A batch's own keys don't count, and a repeated batch
    replaces them, so a replay writes the same rows.
    """
    block = F.floor(F.col(key) / KEY_BLOCK).cast("long")
    blocks = [r[0] for r in rows.select(block).distinct().collect()]
    index = StructType([StructField(key, LongType()), StructField("block", LongType())])
    earlier = read_log(spark, f"{sink}-keys", index).where(F.col("block").isin(blocks) & (F.col("batch_id") != batch_id))
    keys = rows.select(key).distinct().join(earlier.select(key), key, "left_anti")
    overwrite_partitions(keys.select(key, block.alias("block"), F.lit(batch_id).alias("batch_id")), f"{sink}-keys", ["block", "batch_id"])
    # The keys just written tell the new rows, without another look at those of earlier batches.
    written = read_log(spark, batch_folder(f"{sink}-keys/block=*", batch_id), index).select(key, F.lit(True).alias("is_written"))
    # A row without a key matches no other and so is always new.
    first = first_per_key(rows, key, order).join(written, key, "left")
    new = first.where(F.col("is_written") | F.col(key).isNull()).drop("is_written")
    complete(new).sortWithinPartitions(key).write.mode("overwrite").parquet(batch_folder(sink, batch_id))
