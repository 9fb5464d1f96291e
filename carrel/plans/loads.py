"""Repeatable load jobs: appends, guarded seeds, idempotent inserts, refreshes,
cascading deletes and resets.

Parquet tables cannot be updated in place, so every job computes the next state
of a table and writes it (append or overwrite) to a table folder; the folders
live under the session's shared work area unless the caller passes its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carrel import schemas
from carrel.operators import catalog as cat
from carrel.operators import loads as ops
from carrel.operators.relational import table_census, union_all
from carrel.plans.params import AMENITY_LADDER, NOW, ROOM_TYPES
from carrel.session import work_path
from carrel.sources.sinks import write_table
from carrel.sources.tables import read_table

RESOURCE_COLUMNS = schemas.RESOURCES.fieldNames()
POLICY_COLUMNS = schemas.BOOKING_POLICIES.fieldNames()
# Amenity template of the initial seed: room k gets the first L[k-1] ladder entries.
SEED_LENGTHS = [3, 4, 2, 4, 3, 5]
# Amenity template of a catalog refresh.
REFRESH_LENGTHS = [3, 4, 2, 3, 5, 4, 5, 6]


def append_batch(
    spark: SparkSession,
    target_path: str,
    schema: StructType,
    batch: DataFrame,
    order_by: list[Column],
    now: datetime,
    start_after: int | None = None,
) -> DataFrame:
    """Append ``batch`` to the table at ``target_path`` with ids after the
    target's largest id (or ``start_after``) in ``order_by`` order, both
    timestamps set to ``now``.  Returns the table after the append."""
    current = spark.read.schema(schema).parquet(target_path)
    first = ops.largest_id(current) if start_after is None else start_after
    added = ops.append_rows(batch, order_by, first, now)
    write_table(added.select(*schema.fieldNames()), target_path, mode="append")
    return spark.read.schema(schema).parquet(target_path)


def seed_table_if_empty(spark: SparkSession, target_path: str, schema: StructType, batch: DataFrame) -> DataFrame:
    """Append ``batch`` only when the table at ``target_path`` has no rows.
    Returns the table afterwards."""
    current = spark.read.schema(schema).parquet(target_path)
    write_table(ops.seed_if_empty(current, batch).select(*schema.fieldNames()), target_path, mode="append")
    return spark.read.schema(schema).parquet(target_path)


def insert_ignore_into(
    spark: SparkSession, target_path: str, batch: DataFrame, key: str, order_by: list[Column]
) -> DataFrame:
    """Append the batch rows whose key is new (ON CONFLICT DO NOTHING).
    ``batch`` must have the target's columns.  Returns the table afterwards."""
    current = spark.read.parquet(target_path)
    added = ops.insert_ignore(current, batch, key, order_by)
    write_table(added.select(*current.columns), target_path, mode="append")
    return spark.read.parquet(target_path)


def insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration requests inserted into a copy of the accounts under ON
    CONFLICT DO NOTHING on the exact username; the same batch is applied twice
    and the second pass adds nothing."""
    users = read_table(spark, base_dir, "users")
    target = users.select(
        F.lit("target").alias("source"), "id", F.lit(None).cast("long").alias("seq"), "username", "email", "role"
    )
    batch = read_table(spark, base_dir, "registrations").select(
        F.lit("batch").alias("source"), F.lit(None).cast("long").alias("id"), "seq", "username", "email", "role"
    )
    path = work_path(spark, "insert_ignore")
    write_table(target, path)
    for _ in range(2):
        result = insert_ignore_into(spark, path, batch, "username", [F.col("seq").asc()])
    return result


INSERT_IGNORE_SQL = """
SELECT 'target' AS source, id, CAST(NULL AS BIGINT) AS seq, username, email, role FROM users
UNION ALL
SELECT 'batch', NULL, seq, username, email, role FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY seq) AS rn FROM registrations
) b
WHERE username IS NULL OR (rn = 1 AND username NOT IN (SELECT username FROM users WHERE username IS NOT NULL))
"""


def refresh_table(
    spark: SparkSession,
    previous: DataFrame,
    batch: DataFrame,
    order_by: list[Column],
    now: datetime,
    schema: StructType,
    path: str,
) -> DataFrame:
    """Overwrite a table with ``batch``: ids continue after the previous largest
    id, timestamps set to ``now``.  ``previous`` must not be read from ``path``
    (a Parquet folder cannot be overwritten while it is being read)."""
    largest = ops.largest_id(previous)
    fresh = ops.refresh_rows(batch, order_by, largest, now).select(*schema.fieldNames())
    write_table(fresh, path, mode="overwrite")
    return spark.read.schema(schema).parquet(path)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the policy table with its active policies ordered by name (ties
    by previous id); ids continue after the previous largest id."""
    previous = read_table(spark, base_dir, "booking_policies")
    batch = previous.filter(F.col("is_active")).withColumnRenamed("id", "_old_id")
    return refresh_table(
        spark, previous, batch, [F.col("name").asc(), F.col("_old_id").asc()], NOW,
        schemas.BOOKING_POLICIES, work_path(spark, "full_refresh"),
    )


FULL_REFRESH_SQL = """
SELECT (SELECT max(id) FROM booking_policies) + row_number() OVER (ORDER BY name, id) AS id,
       name, max_duration_minutes, max_advance_days, max_concurrent_bookings, grace_period_minutes,
       is_active, applies_to,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at
FROM booking_policies WHERE is_active
"""


def seed_catalog_tables(
    spark: SparkSession,
    target_dir: str,
    resources: DataFrame,
    policies: DataFrame,
    now: datetime,
    lengths: list[int] = SEED_LENGTHS,
) -> DataFrame:
    """One seeding run against the catalog tables under ``target_dir``.

    Resources load (new ids 1..n in old-id order) only into an empty resource
    table; rooms in new-id order get ladder prefixes, and only pairs not yet
    stored are added; policies load unless their name is taken (first by id
    wins, null names always load).  Returns (table_name, row_count) after the run.
    """
    r_path, a_path, p_path = (f"{target_dir}/{n}" for n in ("resources", "resource_amenities", "booking_policies"))
    r_now = spark.read.schema(schemas.RESOURCES).parquet(r_path)
    batch = ops.append_rows(resources.withColumnRenamed("id", "_old_id"), [F.col("_old_id").asc()], 0, now)
    write_table(ops.seed_if_empty(r_now, batch.select(*RESOURCE_COLUMNS)), r_path, mode="append")

    r_after = spark.read.schema(schemas.RESOURCES).parquet(r_path)
    wanted = cat.assign_prefix_lists(cat.rooms(r_after, ROOM_TYPES), AMENITY_LADDER, lengths)
    a_now = spark.read.schema(schemas.RESOURCE_AMENITIES).parquet(a_path)
    new_pairs = cat.missing_pairs(wanted.select("resource_id", "amenity"), a_now)
    write_table(new_pairs, a_path, mode="append")

    p_now = spark.read.schema(schemas.BOOKING_POLICIES).parquet(p_path)
    new_policies = ops.insert_ignore(p_now, policies.select(*POLICY_COLUMNS), "name", [F.col("id").asc()])
    write_table(new_policies, p_path, mode="append")

    counts = {
        "resources": spark.read.schema(schemas.RESOURCES).parquet(r_path),
        "resource_amenities": spark.read.schema(schemas.RESOURCE_AMENITIES).parquet(a_path),
        "booking_policies": spark.read.schema(schemas.BOOKING_POLICIES).parquet(p_path),
    }
    return table_census(counts)


def create_empty_tables(spark: SparkSession, target_dir: str, tables: dict[str, StructType]) -> None:
    for name, schema in tables.items():
        write_table(spark.createDataFrame([], schema), f"{target_dir}/{name}")


def seed_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed an empty catalog from the given resources and policies, twice; the
    second run finds everything in place and changes nothing."""
    target_dir = work_path(spark, "seed_catalog")
    create_empty_tables(
        spark, target_dir,
        {"resources": schemas.RESOURCES, "resource_amenities": schemas.RESOURCE_AMENITIES,
         "booking_policies": schemas.BOOKING_POLICIES},
    )
    resources = read_table(spark, base_dir, "resources")
    policies = read_table(spark, base_dir, "booking_policies")
    # The first result is checkpointed, so it keeps the state after the first
    # run; the comparison runs on the cluster, not on the driver.
    first = seed_catalog_tables(spark, target_dir, resources, policies, NOW).checkpoint()
    second = seed_catalog_tables(spark, target_dir, resources, policies, NOW)
    if first.exceptAll(second).limit(1).count() or second.exceptAll(first).limit(1).count():
        raise RuntimeError("second seeding run changed the catalog")
    return second


SEED_CATALOG_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY id) AS new_id, type FROM resources),
rooms AS (SELECT row_number() OVER (ORDER BY new_id) AS position FROM r WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')),
t AS (SELECT unnest(range(1, 7)) AS position, unnest([3, 4, 2, 4, 3, 5]) AS len)
SELECT 'resources' AS table_name, (SELECT count(*) FROM resources) AS row_count
UNION ALL
SELECT 'resource_amenities', (SELECT coalesce(sum(t.len), 0) FROM rooms JOIN t USING (position))
UNION ALL
SELECT 'booking_policies', (SELECT count(DISTINCT name) + count(*) FILTER (WHERE name IS NULL) FROM booking_policies)
"""


def refresh_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the catalog with its rooms: new ids after the previous largest
    id in old-id order, and the refresh template's ladder prefixes as the new
    amenity table.  Returns the new resource table with each row's old id."""
    previous = read_table(spark, base_dir, "resources")
    batch = cat.rooms(previous, ROOM_TYPES).withColumnRenamed("id", "old_id")
    largest = ops.largest_id(previous)
    fresh = ops.refresh_rows(batch, [F.col("old_id").asc()], largest, NOW)
    target_dir = work_path(spark, "refresh_catalog")
    write_table(fresh.select("old_id", *RESOURCE_COLUMNS), f"{target_dir}/resources", mode="overwrite")
    new_resources = spark.read.parquet(f"{target_dir}/resources")
    pairs = cat.assign_prefix_lists(new_resources, AMENITY_LADDER, REFRESH_LENGTHS)
    write_table(pairs.select("resource_id", "amenity"), f"{target_dir}/resource_amenities", mode="overwrite")
    return new_resources.select("id", "old_id", *RESOURCE_COLUMNS[1:])


REFRESH_CATALOG_SQL = """
SELECT (SELECT max(id) FROM resources) + row_number() OVER (ORDER BY id) AS id, id AS old_id,
       name, type, capacity, floor, location_x, location_y, status,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at
FROM resources WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')
"""


def cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove unavailable resources together with their amenity pairs and
    bookings; rows that already pointed at no resource stay.  Writes the
    remaining tables and reports row counts before and after."""
    resources = read_table(spark, base_dir, "resources")
    children = {
        "resource_amenities": (read_table(spark, base_dir, "resource_amenities"), "resource_id"),
        "bookings": (read_table(spark, base_dir, "bookings"), "resource_id"),
    }
    kept_parents, kept_children = ops.cascade_delete(resources, children, F.col("status") == "UNAVAILABLE")
    target_dir = work_path(spark, "cascade_delete")
    write_table(kept_parents, f"{target_dir}/resources")
    for name, df in kept_children.items():
        write_table(df, f"{target_dir}/{name}")
    before = {"resources": resources, **{n: c[0] for n, c in children.items()}}
    tagged = []
    for name, df in before.items():
        after = spark.read.parquet(f"{target_dir}/{name}")
        # A row of zeros, so that an empty table is reported too.
        tagged.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).alias("b"), F.lit(0).alias("a")))
        tagged.append(df.select(F.lit(name).alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a")))
        tagged.append(after.select(F.lit(name).alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("a")))
    return union_all(*tagged).groupBy("table_name").agg(
        F.sum("b").cast("long").alias("rows_before"), F.sum("a").cast("long").alias("rows_after")
    )


CASCADE_DELETE_SQL = """
WITH gone AS (SELECT id FROM resources WHERE status = 'UNAVAILABLE')
SELECT 'resources' AS table_name, (SELECT count(*) FROM resources) AS rows_before,
       (SELECT count(*) FROM resources WHERE status IS DISTINCT FROM 'UNAVAILABLE') AS rows_after
UNION ALL
SELECT 'resource_amenities', (SELECT count(*) FROM resource_amenities),
       (SELECT count(*) FROM resource_amenities WHERE resource_id NOT IN (SELECT id FROM gone))
UNION ALL
SELECT 'bookings', (SELECT count(*) FROM bookings),
       (SELECT count(*) FROM bookings WHERE resource_id NOT IN (SELECT id FROM gone))
"""
# Tables a reset empties, children before parents; the last two may not exist.
RESET_ORDER = ["resource_amenities", "resources", "bookings", "booking_events", "notifications", "usage_statistics"]
OPTIONAL_TABLES = {"notifications", "usage_statistics"}
# Tables a reset keeps.
KEPT_TABLES = ["users", "audit_logs"]


def reset_tables(spark: SparkSession, database: str) -> DataFrame:
    """Empty the catalog and booking tables of ``database`` children first,
    skipping absent optional tables; accounts and the audit trail are not
    touched.  Returns per listed name whether it existed and its count after."""
    return ops.reset_tables(spark, database, RESET_ORDER, OPTIONAL_TABLES)


def reset_except_users(spark: SparkSession, database: str) -> DataFrame:
    """Reset ``database`` and report a census of the kept and emptied tables."""
    ops.reset_tables(spark, database, RESET_ORDER, OPTIONAL_TABLES).collect()
    names = KEPT_TABLES + [n for n in RESET_ORDER if n not in OPTIONAL_TABLES]
    return table_census({name: spark.table(f"{database}.{name}") for name in names})
