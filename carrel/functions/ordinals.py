"""Distributed, partitioning-independent row ordinals.

``row_number()`` over an unpartitioned window runs in a single task, and
``monotonically_increasing_id()`` alone depends on partitioning.  Here the rows
are range-partitioned on a unique order key, each partition is sorted, its row
offset is the prefix sum of the partition sizes (a table with one row per
partition, so its size is bounded by the partition count and it is safe to
broadcast), and the ordinal is offset plus the position inside the partition.
The ranged rows are checkpointed so both passes see the same partitions even
if an executor is lost between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_ordinals(
    df: DataFrame,
    order_by: list[Column],
    name: str = "ordinal",
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start_after + 1, 2, ... following ``order_by``.

    ``order_by`` must identify rows uniquely (add a tie-breaker), otherwise the
    order among equal keys is arbitrary.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start = F.lit(int(start_after))
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(name, (start + F.col("_offset") + position + 1).cast("long"))
        .drop("_mid", "_pid", "_offset")
    )
