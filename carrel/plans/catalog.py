"""Resource catalog jobs: listings, amenity lists, coverage and generic table
operations shown on the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import catalog as ops
from carrel.operators import relational as rel
from carrel.plans.params import AMENITY_LADDER, NOW, ROOM_TYPES
from carrel.schemas import DOMAIN_TABLES
from carrel.sources.tables import read_table

# Amenity template: room k (by ascending id) gets the first L[k-1] ladder entries.
TEMPLATE_LENGTHS = [3, 4, 2, 3, 5, 4, 5, 6]


def _resources(spark, base_dir):
    return read_table(spark, base_dir, "resources")


def filter_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms: resources whose type is STUDY_ROOM or GROUP_ROOM."""
    kept = rel.filter_in(_resources(spark, base_dir), "type", ROOM_TYPES)
    return kept.select("id", "name", "type", "capacity", "floor", "status")


FILTER_IN_SQL = """
SELECT id, name, type, capacity, floor, status FROM resources WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')
"""


def collect_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per floor, the ascending ids of its rooms, null when it has none."""
    return rel.collect_ids(
        _resources(spark, base_dir), F.col("type").isin(ROOM_TYPES), ["floor"], out="room_ids"
    )


COLLECT_IDS_SQL = """
SELECT floor, CASE WHEN count(*) FILTER (WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')) = 0 THEN NULL
  ELSE list_sort(list(id) FILTER (WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM'))) END AS room_ids
FROM resources GROUP BY floor
"""


def array_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0th, 1st, 2nd and 5th room id of each floor, null where out of range."""
    picked = rel.pick_each(collect_ids(spark, base_dir), "room_ids", [0, 1, 2, 5])
    return picked.select("floor", F.col("n").cast("int").alias("n"), "picked")


ARRAY_PICK_SQL = """
WITH c AS (""" + COLLECT_IDS_SQL + """), n AS (SELECT unnest([0, 1, 2, 5]) AS n)
SELECT floor, CAST(n AS INTEGER) AS n,
  CASE WHEN room_ids IS NULL OR n < 1 OR n > len(room_ids) THEN NULL ELSE room_ids[n] END AS picked
FROM c, n
"""


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, name, capacity renamed to seats, and a constant source tag."""
    return rel.project(
        _resources(spark, base_dir),
        ["id", "name", F.col("capacity").alias("seats"), F.lit("catalog").alias("source")],
    )


PROJECT_COLUMNS_SQL = "SELECT id, name, capacity AS seats, 'catalog' AS source FROM resources"


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five resources with the smallest ids."""
    out = rel.preview(_resources(spark, base_dir), ["id", "name", "type", "status"], 5, [F.col("id").asc()])
    return out.withColumn("rank", F.col("rank").cast("int"))


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, name, type, status
FROM resources ORDER BY id LIMIT 5
"""


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms and large resources (capacity >= 8) as two labelled branches."""
    res = _resources(spark, base_dir)
    room = rel.filter_in(res, "type", ROOM_TYPES).select(F.lit("room").alias("branch"), "id", "name", "capacity")
    large = res.filter(F.col("capacity") >= 8).select(F.lit("large").alias("branch"), "id", "name", "capacity")
    return rel.union_all(room, large)


UNION_ALL_SQL = """
SELECT 'room' AS branch, id, name, capacity FROM resources WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')
UNION ALL
SELECT 'large', id, name, capacity FROM resources WHERE capacity >= 8
"""


def table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every domain table."""
    return rel.table_census({name: read_table(spark, base_dir, name) for name in DOMAIN_TABLES})


TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in DOMAIN_TABLES
)


def stamp_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies with both timestamps set to one write instant."""
    policies = read_table(spark, base_dir, "booking_policies").select("id", "name", "created_at", "updated_at")
    return rel.stamp_rows(policies, ["created_at", "updated_at"], NOW)


STAMP_ROWS_SQL = """
SELECT id, name, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at
FROM booking_policies
"""


def missing_amenities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ladder amenities each room still lacks."""
    room_ids = ops.rooms(_resources(spark, base_dir), ROOM_TYPES).select(F.col("id").alias("resource_id"))
    wanted = ops.ladder_pairs(room_ids, AMENITY_LADDER)
    return ops.missing_pairs(wanted, read_table(spark, base_dir, "resource_amenities"))


MISSING_AMENITIES_SQL = """
WITH wanted AS (
  SELECT r.id AS resource_id, a.amenity
  FROM resources r, (SELECT unnest(['Wireless', 'Sockets', 'Marker Board', 'Beamer', 'Video Link', 'Speakers']) AS amenity) a
  WHERE r.type IN ('STUDY_ROOM', 'GROUP_ROOM')
)
SELECT * FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM resource_amenities x WHERE x.resource_id = w.resource_id AND x.amenity = w.amenity)
"""


def attach_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every group room paired with three amenity names."""
    ids = _resources(spark, base_dir).filter(F.col("type") == "GROUP_ROOM").select(F.col("id").alias("resource_id"))
    return ops.ladder_pairs(ids, ["Wireless", "Speakers", "Video Link"])


ATTACH_VALUES_SQL = """
SELECT r.id AS resource_id, v.amenity
FROM resources r, (SELECT unnest(['Wireless', 'Speakers', 'Video Link']) AS amenity) v
WHERE r.type = 'GROUP_ROOM'
"""


def assign_amenities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight rooms by id with their template amenity lists."""
    room_rows = ops.rooms(_resources(spark, base_dir), ROOM_TYPES)
    return ops.assign_prefix_lists(room_rows, AMENITY_LADDER, TEMPLATE_LENGTHS)


ASSIGN_AMENITIES_SQL = """
WITH r AS (
  SELECT id, row_number() OVER (ORDER BY id) AS position FROM resources WHERE type IN ('STUDY_ROOM', 'GROUP_ROOM')
), t AS (
  SELECT unnest(range(1, 9)) AS position, unnest([3, 4, 2, 3, 5, 4, 5, 6]) AS len
), l AS (
  SELECT unnest(range(1, 7)) AS rank,
         unnest(['Wireless', 'Sockets', 'Marker Board', 'Beamer', 'Video Link', 'Speakers']) AS amenity
)
SELECT CAST(r.position AS INTEGER) AS position, r.id AS resource_id, l.amenity, CAST(l.rank AS INTEGER) AS rank
FROM r JOIN t ON r.position = t.position JOIN l ON l.rank <= t.len
"""


def resource_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every resource with its sorted distinct amenities."""
    return ops.resource_catalog(_resources(spark, base_dir), read_table(spark, base_dir, "resource_amenities"))


RESOURCE_CATALOG_SQL = """
WITH a AS (
  SELECT resource_id, list_sort(list(DISTINCT trim(amenity))) AS amenities
  FROM resource_amenities WHERE amenity IS NOT NULL GROUP BY resource_id
)
SELECT r.id, r.name, r.type, r.floor, r.status, coalesce(a.amenities, []) AS amenities,
       CAST(len(coalesce(a.amenities, [])) AS INTEGER) AS amenity_count
FROM resources r LEFT JOIN a ON a.resource_id = r.id
"""


def amenity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per floor and amenity: rooms offering it, available ones and their seats."""
    room_rows = ops.rooms(_resources(spark, base_dir), ROOM_TYPES)
    return ops.amenity_coverage(room_rows, read_table(spark, base_dir, "resource_amenities"))


AMENITY_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT resource_id, trim(amenity) AS amenity FROM resource_amenities)
SELECT r.floor, p.amenity, count(*) AS rooms,
       count(*) FILTER (WHERE r.status = 'AVAILABLE') AS available_rooms,
       CAST(sum(coalesce(r.capacity, 0)) AS BIGINT) AS capacity
FROM resources r JOIN p ON p.resource_id = r.id
WHERE r.type IN ('STUDY_ROOM', 'GROUP_ROOM')
GROUP BY r.floor, p.amenity
"""


def catalog_smoke_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: resource count, the five smallest ids, and the last five lines
    of the rooms service log in line order."""
    res = _resources(spark, base_dir)
    logs = read_table(spark, base_dir, "service_logs").filter(F.col("service") == "rooms")
    first = rel.top_n(res.select("id"), [F.col("id").asc()], 5)
    tail = rel.top_n(logs.select("line_no", "line"), [F.col("line_no").desc()], 5)
    null_long = F.lit(None).cast("long")
    null_ids = F.lit(None).cast("array<bigint>")
    null_lines = F.lit(None).cast("array<string>")
    parts = [
        res.agg(F.count(F.lit(1)).alias("resource_count")).select("resource_count", null_ids.alias("first_ids"), null_lines.alias("rooms_tail")),
        first.agg(F.sort_array(F.collect_list("id")).alias("first_ids")).select(null_long.alias("resource_count"), "first_ids", null_lines.alias("rooms_tail")),
        tail.agg(
            F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]).alias("rooms_tail")
        ).select(null_long.alias("resource_count"), null_ids.alias("first_ids"), "rooms_tail"),
    ]
    combined = rel.union_all(*parts)
    return combined.agg(
        F.max("resource_count").alias("resource_count"),
        F.max("first_ids").alias("first_ids"),
        F.max("rooms_tail").alias("rooms_tail"),
    )


CATALOG_SMOKE_CHECK_SQL = """
SELECT (SELECT count(*) FROM resources) AS resource_count,
       (SELECT coalesce(list(id ORDER BY id), []) FROM (SELECT id FROM resources ORDER BY id LIMIT 5)) AS first_ids,
       (SELECT coalesce(list(line ORDER BY line_no), []) FROM
          (SELECT line_no, line FROM service_logs WHERE service = 'rooms' ORDER BY line_no DESC LIMIT 5)) AS rooms_tail
"""
