"""Repeatable loads: appends with generated ids, guarded and idempotent
inserts, full refreshes, cascading deletes and table resets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.functions.ordinals import assign_ordinals


def largest_id(df: DataFrame, column: str = "id") -> int:
    """The largest id (0 for an empty table); one scalar read on the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def append_rows(
    batch: DataFrame,
    order_by: list[Column],
    start_after: int,
    now: datetime,
    id_col: str = "id",
    stamp: tuple[str, ...] = ("created_at", "updated_at"),
) -> DataFrame:
    """Batch rows with ids start_after+1, +2, ... in ``order_by`` order and the
    write instant in ``stamp``; ids do not depend on partitioning."""
    numbered = assign_ordinals(batch, order_by, name=id_col, start_after=start_after)
    return numbered.withColumns({c: F.lit(now) for c in stamp})


def seed_if_empty(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows to load: the batch when the target holds no rows, else nothing.
    The emptiness test reads at most one row."""
    if target.isEmpty():
        return batch
    return batch.limit(0)


def first_per_key(batch: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """Per non-null key the first row in ``order_by`` order; null keys all kept.

    ``row_number() == 1`` is limited per partition before the shuffle, so a key
    repeated on many rows forwards one row per partition.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    keyed = batch.filter(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w))
    firsts = keyed.filter(F.col("_rn") == 1).drop("_rn")
    return firsts.unionByName(batch.filter(F.col(key).isNull()))


def insert_ignore(target: DataFrame, batch: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """Batch rows to insert under ON CONFLICT DO NOTHING: existing keys win,
    then the first batch row per key; null keys never conflict."""
    firsts = first_per_key(batch, key, order_by)
    existing = target.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    return firsts.join(existing, firsts[key] == existing["_k"], "left_anti")


def refresh_rows(batch: DataFrame, order_by: list[Column], previous_largest: int, now: datetime) -> DataFrame:
    """The whole new content of a refreshed table: ids continue after the
    previous largest id, timestamps set to the write instant."""
    return append_rows(batch, order_by, previous_largest, now)


def removed_keys(parents: DataFrame, predicate: Column, key: str = "id") -> DataFrame:
    return parents.filter(F.coalesce(predicate, F.lit(False))).select(F.col(key).alias("_removed")).distinct()


def cascade_delete(
    parents: DataFrame, children: dict[str, tuple[DataFrame, str]], predicate: Column, key: str = "id"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove matching parents and the child rows that refer to them.

    Child rows with a null or unknown reference are kept; only references to a
    removed parent go.  Returns the remaining parents and remaining children.
    """
    gone = removed_keys(parents, predicate, key)
    kept_parents = parents.filter(~F.coalesce(predicate, F.lit(False)))
    kept_children = {
        name: child.join(gone, child[column] == gone["_removed"], "left_anti")
        for name, (child, column) in children.items()
    }
    return kept_parents, kept_children


def reset_tables(spark: SparkSession, database: str, names: list[str], optional: set[str]) -> DataFrame:
    """Empty the listed catalog tables in list order (children first), keeping
    their schemas; absent optional tables are skipped.  Returns, per name,
    whether it existed and its row count afterwards."""
    existed = {}
    for name in names:
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"TRUNCATE TABLE {qualified}")
            existed[name] = True
        elif name in optional:
            existed[name] = False
        else:
            raise ValueError(f"table {qualified} does not exist")
    parts = []
    for name in names:
        if existed[name]:
            counted = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(True).alias("existed"), "row_count"))
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(False).alias("existed"),
                    F.lit(None).cast("long").alias("row_count"),
                )
            )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
