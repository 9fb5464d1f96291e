"""Scheduling jobs: free time of resources, peaks, and bookings that are in each other's way."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import scheduling, usage
from carrel.operators.bookings import active_bookings
from carrel.plans.params import AS_OF
from carrel.session import work_path
from carrel.sources.sinks import write_table
from carrel.sources.tables import read_table

# The opening hours of one day.
RANGE_START = datetime(2024, 2, 15, 8, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 2, 15, 20, tzinfo=timezone.utc)


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "bookings"), read_table(spark, base_dir, "resources")


def availability_over_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which resources are unavailable, booked or free during a day's opening hours, and the
    longest gap that can still be booked."""
    bookings, resources = _tables(spark, base_dir)
    return scheduling.availability_over_range(resources, bookings, RANGE_START, RANGE_END)


AVAILABILITY_OVER_RANGE_SQL = """
WITH l AS (SELECT epoch_us(TIMESTAMPTZ '2024-02-15 08:00:00+00') AS lo, epoch_us(TIMESTAMPTZ '2024-02-15 20:00:00+00') AS hi),
b AS (SELECT resource_id, greatest(epoch_us(start_time), lo) AS s, least(epoch_us(end_time), hi) AS e FROM bookings, l
      WHERE cancelled_at IS NULL AND end_time > start_time AND epoch_us(start_time) < hi AND epoch_us(end_time) > lo),
n AS (SELECT resource_id, count(*) AS n FROM b GROUP BY resource_id),
w AS (SELECT resource_id, s, e FROM b UNION ALL SELECT id, hi, hi FROM resources, l),
g AS (SELECT resource_id, greatest(lo, coalesce(max(e) OVER (PARTITION BY resource_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lo)) AS f, s AS t
      FROM w, l),
f AS (SELECT resource_id, sum(t - f) / 60000000.0 AS free, arg_min(struct_pack(f := f, t := t), (f - t, f)) AS gap FROM g WHERE t > f GROUP BY resource_id)
SELECT r.id, CASE WHEN r.status = 'UNAVAILABLE' THEN 'UNAVAILABLE' WHEN n.n > 0 THEN 'BOOKED' ELSE 'FREE' END AS state,
  coalesce(n.n, 0) AS bookings, CASE WHEN r.status = 'UNAVAILABLE' THEN 0.0 ELSE coalesce(f.free, 0.0) END AS free_minutes,
  CASE WHEN r.status <> 'UNAVAILABLE' THEN make_timestamp(f.gap.f) END AS gap_start,
  CASE WHEN r.status <> 'UNAVAILABLE' THEN make_timestamp(f.gap.t) END AS gap_end
FROM resources r LEFT JOIN n ON n.resource_id = r.id LEFT JOIN f ON f.resource_id = r.id
"""


def peak_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most resources of a floor in use at once, each day, and when that was."""
    return scheduling.peak_occupancy(*_tables(spark, base_dir))


PEAK_OCCUPANCY_SQL = """
WITH a AS (SELECT b.resource_id, r.floor, epoch_us(b.start_time) AS s, epoch_us(b.end_time) AS e
           FROM bookings b JOIN resources r ON r.id = b.resource_id WHERE b.cancelled_at IS NULL AND b.end_time > b.start_time),
o AS (SELECT *, max(e) OVER (PARTITION BY resource_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a),
i AS (SELECT *, sum(CASE WHEN s <= prev THEN 0 ELSE 1 END) OVER (PARTITION BY resource_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM o),
u AS (SELECT resource_id, floor, min(s) AS s, max(e) AS e FROM i GROUP BY resource_id, floor, n),
d AS (SELECT floor, s, e, unnest(range(s - s % 86400000000, e, 86400000000)) AS d FROM u),
c AS (SELECT d, floor, greatest(s, d) AS t, 1 AS x FROM d UNION ALL SELECT d, floor, least(e, d + 86400000000), -1 FROM d),
m AS (SELECT d, floor, t, sum(x) AS x FROM c GROUP BY d, floor, t),
l AS (SELECT d, floor, t, sum(x) OVER (PARTITION BY d, floor ORDER BY t) AS level, lead(t) OVER (PARTITION BY d, floor ORDER BY t) - t AS len FROM m),
p AS (SELECT d, floor, level, min(t) AS t, sum(len) AS len FROM l WHERE level > 0 GROUP BY d, floor, level)
SELECT CAST(make_timestamp(d) AS DATE) AS day, floor, CAST(level AS BIGINT) AS peak, make_timestamp(t) AS peak_start, len / 60000000.0 AS peak_minutes
FROM p QUALIFY row_number() OVER (PARTITION BY d, floor ORDER BY level DESC) = 1
"""


def utilisation_by_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily utilisation of each floor, idle resources included."""
    return usage.utilisation(*_tables(spark, base_dir), by="floor")


UTILISATION_BY_FLOOR_SQL = """
WITH a AS (SELECT b.id, b.user_id, b.resource_id, r.floor, epoch_us(b.start_time) AS s, epoch_us(b.end_time) AS e
           FROM bookings b JOIN resources r ON r.id = b.resource_id WHERE b.cancelled_at IS NULL AND b.end_time > b.start_time),
o AS (SELECT *, max(e) OVER (PARTITION BY resource_id ORDER BY s, e, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a),
n AS (SELECT floor, user_id, s, e, greatest(s, coalesce(prev, s)) AS f, unnest(range(s - s % 86400000000, e, 86400000000)) AS d FROM o),
g AS (SELECT d, floor, count(*) AS bookings, count(DISTINCT user_id) AS users,
        sum(greatest(0, least(e, d + 86400000000) - greatest(f, d))) / 60000000.0 AS occupied_minutes FROM n GROUP BY d, floor),
z AS (SELECT floor, count(*) AS n FROM resources GROUP BY floor)
SELECT CAST(make_timestamp(g.d) AS DATE) AS day, g.floor, bookings, users, occupied_minutes, occupied_minutes / (1440.0 * z.n) AS utilisation
FROM g JOIN z ON z.floor IS NOT DISTINCT FROM g.floor
"""


def resolve_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the overlapping bookings stand, first come, first served, and which give way
    to whom.  Writes both lists with all columns of the bookings."""
    bookings = read_table(spark, base_dir, "bookings")
    folder = work_path(spark, "settled-bookings")
    write_table(scheduling.resolve_double_bookings(bookings), f"{folder}/verdicts")
    verdicts = spark.read.parquet(f"{folder}/verdicts")
    full = active_bookings(bookings).join(verdicts.select("id", "stands", "blocked_by"), "id")
    write_table(full.where("stands").drop("stands", "blocked_by"), f"{folder}/standing")
    write_table(full.where("not stands").drop("stands"), f"{folder}/giving_way")
    return verdicts


def relocate_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """New places for the upcoming bookings of closed resources.  Writes the next bookings
    table, with the moves applied, and the bookings that fit nowhere."""
    bookings, resources = _tables(spark, base_dir)
    folder = work_path(spark, "relocated-bookings")
    write_table(scheduling.relocate_bookings(bookings, resources, AS_OF), f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    placed = moves.select(F.col("booking_id").alias("id"), "to_resource_id")
    moved = bookings.join(placed, "id", "left").withColumn("resource_id", F.coalesce("to_resource_id", "resource_id"))
    write_table(moved.select(bookings.columns), f"{folder}/bookings")
    write_table(bookings.join(placed.where("to_resource_id is null"), "id", "left_semi"), f"{folder}/not_placed")
    return moves
