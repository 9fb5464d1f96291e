"""Running sums over time that stay parallel when one key owns much of the data.

A running sum per key ordered by time would put every row of a key into one
task.  Here the rows are also split by a time chunk: each (key, chunk) group
computes its local running sum, the chunk totals (one row per key and chunk)
are summed cumulatively per key, and each row adds the totals of the earlier
chunks of its key.  Because chunks are disjoint time ranges and the order
starts with time, the result equals the single global running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.time import MICROS_PER_DAY, floor_micros


def chunked_running_sum(
    df: DataFrame,
    keys: list[str],
    time_us: str,
    order_by: list[Column],
    delta: str,
    out: str,
    chunk_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``out`` = sum of ``delta`` over rows of the same keys up to and
    including this row, in the order (``time_us``, *order_by).

    ``time_us`` is an integer ordering column (epoch microseconds for
    instants, or any sequence number), split into chunks of ``chunk_micros``
    consecutive values; ``order_by`` breaks ties.
    """
    chunked = df.withColumn("_chunk", floor_micros(F.col(time_us), chunk_micros))
    local_w = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.col(time_us), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.withColumn("_local", F.sum(delta).over(local_w))
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum(delta).alias("_total"))
    before_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before_w), F.lit(0))).drop("_total")
    joined = local.join(offsets, [*keys, "_chunk"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop("_chunk", "_local", "_offset")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The union of each key's half-open intervals as disjoint ones: keys, start, end.
    Intervals that touch become one."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= reach, 0).otherwise(1)
    marked = df.select(*keys, start, end, opens.alias("_opens"))
    numbered = marked.withColumn("_island", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")
