"""Table readers.

A table named ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of Parquet files).  Reads use the declared schema from
:mod:`carrel.schemas`, so Spark neither infers nor merges schemas, and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carrel import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a domain table with its declared schema."""
    declared = schema if schema is not None else schemas.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a table by name: declared columns with declared types, then any
    stored columns the declaration does not know, passed through unchanged.

    The stored schema comes from the Parquet footers (no data is sampled).
    A declared column missing from storage reads as null.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    stored = spark.read.parquet(table_path(base_dir, name))
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    columns = []
    for field in declared.fields:
        if field.name not in stored_types:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored_types[field.name] == field.dataType:
            columns.append(F.col(field.name))
        else:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    known = set(declared.fieldNames())
    columns.extend(F.col(f.name) for f in stored.schema.fields if f.name not in known)
    return stored.select(*columns)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a service database table over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one full scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()
