"""Writers for job results.

Parquet is the table format.  Partitioned tables are rewritten one partition at
a time (dynamic partition overwrite), so a rerun over the same days replaces
exactly those days and leaves the others alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: list, order: Sequence[str] = ()) -> int:
    """Replace the given days of a table partitioned by ``day`` with ``rows``, which hold
    nothing of other days and are not read from that table; days without rows become empty.
    Returns the number of rows.

    Rows are moved together by day, and a large day is split over several tasks.  With
    ``order``, each file is sorted by these columns.
    """
    if not days:
        return 0
    left = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    overwrite_partitions(rows.hint("rebalance", "day").sortWithinPartitions("day", *order), path, ["day"])
    clear_days(spark, path, StructType([f for f in rows.schema if f.name != "day"]), [day for day in days if day not in left])
    return sum(left.values())


def clear_days(spark: SparkSession, path: str, schema: StructType, days: list) -> None:
    """Empty the given day partitions of the table at ``path`` (a static partition overwrite
    with no rows), through a transient external table."""
    if not days:
        return
    name = f"carrel_days_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}, day {DateType().simpleString()}) USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE'{day.isoformat()}') SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row (headerless)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write pre-serialised JSON objects, one per line."""
    write_lines(df, column, path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
