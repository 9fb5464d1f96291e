"""Booking jobs: state rebuilt from the event feed, reconciliation with the
booking table, feed de-duplication and lateness, availability, usage
statistics, rankings, estimates, overlaps, per-user summaries and
referential integrity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.time import exact_minutes, micros, whole_minutes
from carrel.operators import bookings as ops
from carrel.operators import policies as pol
from carrel.operators import usage
from carrel.operators.relational import top_n_per_group, union_all
from carrel.plans.params import AS_OF
from carrel.plans.policies import RESOLVED_BOOKINGS_SQL
from carrel.session import work_path
from carrel.sources.sinks import overwrite_partitions, replace_days, write_table
from carrel.sources.tables import read_table

TOP_RESOURCES = 10
LATE_SECONDS = 3600
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000

AS_OF_LITERAL = "TIMESTAMPTZ '2024-02-15 12:00:00+00'"


def _bookings(spark, base_dir):
    return read_table(spark, base_dir, "bookings")


def _events(spark, base_dir):
    return read_table(spark, base_dir, "booking_events")


def _resources(spark, base_dir):
    return read_table(spark, base_dir, "resources")


def booking_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking and its state as of mid-February, from the event feed."""
    return ops.booking_state(_events(spark, base_dir), AS_OF)


BOOKING_STATE_SQL = f"""
WITH c AS (SELECT * FROM booking_events WHERE event_time <= {AS_OF_LITERAL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY event_time, event_id) AS rn FROM c) WHERE rn = 1),
t AS (
  SELECT booking_id, min(event_time) FILTER (WHERE kind = 'CREATE') AS created_at,
         min(event_time) FILTER (WHERE kind = 'CHECK_IN') AS checked_in_at,
         min(event_time) FILTER (WHERE kind = 'CANCEL') AS cancelled_at
  FROM c GROUP BY booking_id
)
SELECT f.booking_id, f.user_id, f.resource_id, f.start_time, f.end_time, t.created_at, t.checked_in_at, t.cancelled_at,
  CASE WHEN t.cancelled_at IS NOT NULL THEN 'CANCELLED' WHEN f.end_time <= {AS_OF_LITERAL} THEN 'COMPLETED'
       WHEN t.checked_in_at IS NOT NULL THEN 'CHECKED_IN' ELSE 'CONFIRMED' END AS state
FROM f JOIN t USING (booking_id)
"""


def availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resource marked UNAVAILABLE, BOOKED or FREE in mid-February."""
    return ops.availability(_resources(spark, base_dir), _bookings(spark, base_dir), AS_OF)


AVAILABILITY_SQL = f"""
WITH c AS (
  SELECT resource_id, count(*) AS n FROM bookings
  WHERE start_time <= {AS_OF_LITERAL} AND end_time > {AS_OF_LITERAL}
    AND (cancelled_at IS NULL OR cancelled_at > {AS_OF_LITERAL})
  GROUP BY resource_id
)
SELECT r.id, r.status, coalesce(c.n, 0) AS bookings,
  CASE WHEN r.status = 'UNAVAILABLE' THEN 'UNAVAILABLE' WHEN coalesce(c.n, 0) > 0 THEN 'BOOKED' ELSE 'FREE' END AS state
FROM resources r LEFT JOIN c ON c.resource_id = r.id
"""

# Union of each resource's active bookings over all time, as (resource_id, type, us, ue) islands.
_UNION_SQL = """
a AS (
  SELECT b.id, b.user_id, b.resource_id, r.type, epoch_us(b.start_time) AS s, epoch_us(b.end_time) AS e
  FROM bookings b JOIN resources r ON r.id = b.resource_id
  WHERE b.cancelled_at IS NULL AND b.end_time > b.start_time
),
o AS (SELECT *, max(e) OVER (PARTITION BY resource_id ORDER BY s, e, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR s > prev THEN 1 ELSE 0 END) OVER (PARTITION BY resource_id ORDER BY s, e, id) AS island FROM o),
u AS (SELECT resource_id, type, min(s) AS us, max(e) AS ue FROM g GROUP BY resource_id, type, island)
"""


def usage_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily usage per resource type with utilisation of the whole catalogue."""
    return usage.utilisation(_bookings(spark, base_dir), _resources(spark, base_dir), by="type")


USAGE_STATISTICS_SQL = "WITH" + _UNION_SQL + """,
ud AS (SELECT type, us, ue, unnest(range(us - us % 86400000000, ue, 86400000000)) AS d FROM u),
occ AS (SELECT type, d, sum(least(ue, d + 86400000000) - greatest(us, d)) AS occ_us FROM ud GROUP BY type, d),
bd AS (SELECT type, user_id, unnest(range(s - s % 86400000000, e, 86400000000)) AS d FROM a),
cnt AS (SELECT type, d, count(*) AS bookings, count(DISTINCT user_id) AS users FROM bd GROUP BY type, d),
sizes AS (SELECT type, count(*) AS n FROM resources GROUP BY type)
SELECT CAST(make_timestamp(cnt.d) AS DATE) AS day, cnt.type, cnt.bookings, cnt.users,
       occ.occ_us / 60000000.0 AS occupied_minutes, occ.occ_us / 60000000.0 / (1440.0 * sizes.n) AS utilisation
FROM cnt JOIN occ USING (type, d) JOIN sizes USING (type)
"""


def build_usage_statistics(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Hourly usage per resource, written partitioned by day.  A run replaces the days that
    its bookings touch and leaves all others of the table as they are."""
    target = path or work_path(spark, "usage_statistics")
    hourly = usage.hourly_usage(_bookings(spark, base_dir), _resources(spark, base_dir))
    overwrite_partitions(hourly.hint("rebalance", "day"), target, ["day"])
    return spark.read.parquet(target).select("resource_id", "hour", "bookings", "users", "occupied_minutes")


BUILD_USAGE_STATISTICS_SQL = "WITH" + _UNION_SQL + """,
uh AS (SELECT resource_id, us, ue, unnest(range(us - us % 3600000000, ue, 3600000000)) AS h FROM u),
occ AS (SELECT resource_id, h, sum(least(ue, h + 3600000000) - greatest(us, h)) AS occ_us FROM uh GROUP BY resource_id, h),
bh AS (SELECT resource_id, user_id, unnest(range(s - s % 3600000000, e, 3600000000)) AS h FROM a),
cnt AS (SELECT resource_id, h, count(*) AS bookings, count(DISTINCT user_id) AS users FROM bh GROUP BY resource_id, h)
SELECT resource_id, make_timestamp(h) AS hour, bookings, users, occ_us / 60000000.0 AS occupied_minutes
FROM cnt JOIN occ USING (resource_id, h)
"""


def refresh_usage(spark: SparkSession, path: str, before: DataFrame, after: DataFrame, resources: DataFrame) -> DataFrame:
    """Bring a usage table up to date after its bookings changed; returns the changed days
    with their minutes before and after.  Only those days are rewritten."""
    folder = work_path(spark, "usage_refresh")
    write_table(usage.changed_days(before, after, resources), f"{folder}/days")
    changed = spark.read.parquet(f"{folder}/days")
    # One entry per calendar day: bounded by the time that bookings span.
    days = sorted(r["day"] for r in changed.select("day").collect())
    minutes = lambda table, name: table.where(F.col("day").isin(days)).groupBy("day").agg(F.sum("occupied_minutes").alias(name))
    write_table(minutes(spark.read.parquet(path), "minutes_before"), f"{folder}/before")
    write_table(usage.hourly_usage_of_days(after, resources, days), f"{folder}/usage")
    renewed = spark.read.parquet(f"{folder}/usage")
    replace_days(spark, path, renewed, days)
    joined = changed.join(spark.read.parquet(f"{folder}/before"), "day", "left").join(minutes(renewed, "minutes_after"), "day", "left")
    return joined.select("day", "added", "removed", F.coalesce("minutes_before", F.lit(0.0)).alias("minutes_before"),
                         F.coalesce("minutes_after", F.lit(0.0)).alias("minutes_after"))


def refresh_usage_statistics(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Build the usage table from the bookings known in mid-February, then bring it up to date
    a week later, and report the days that this changed."""
    target = path or work_path(spark, "usage_statistics")
    bookings, resources = _bookings(spark, base_dir), _resources(spark, base_dir)
    before, after = usage.known_bookings(bookings, AS_OF), usage.known_bookings(bookings, AS_OF + timedelta(days=7))
    overwrite_partitions(usage.hourly_usage(before, resources).hint("rebalance", "day"), target, ["day"])
    return refresh_usage(spark, target, before, after, resources)


def top_resources_by_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per resource type, the ten resources with the most booked time."""
    resources = _resources(spark, base_dir)
    minutes = usage.minutes_per_resource(_bookings(spark, base_dir), resources)
    scored = resources.select(F.col("id").alias("resource_id"), "type").join(minutes, "resource_id", "left")
    scored = scored.withColumn("occupied_minutes", F.coalesce(F.col("occupied_minutes"), F.lit(0.0)))
    ranked = top_n_per_group(
        scored, ["type"], [F.col("occupied_minutes").desc(), F.col("resource_id").asc()], TOP_RESOURCES
    )
    return ranked.select("type", F.col("rank").cast("int").alias("rank"), "resource_id", "occupied_minutes")


TOP_RESOURCES_BY_MINUTES_SQL = "WITH" + _UNION_SQL + """,
m AS (SELECT resource_id, sum(ue - us) / 60000000.0 AS occupied_minutes FROM u GROUP BY resource_id),
s AS (SELECT r.type, r.id AS resource_id, coalesce(m.occupied_minutes, 0.0) AS occupied_minutes
      FROM resources r LEFT JOIN m ON m.resource_id = r.id)
SELECT type, CAST(rank AS INTEGER) AS rank, resource_id, occupied_minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY occupied_minutes DESC, resource_id) AS rank FROM s
) WHERE rank <= 10
"""


def dedupe_booking_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per booking event: its first arrival and the number of copies."""
    return ops.dedupe_events(_events(spark, base_dir), with_copies=True)


DEDUPE_BOOKING_EVENTS_SQL = """
SELECT event_id, booking_id, kind, event_time, ingested_at, user_id, resource_id, start_time, end_time, channel, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, booking_id, kind, event_time, user_id,
                                 resource_id, start_time, end_time, channel) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM booking_events
) WHERE rn = 1
"""


def reconcile_booking_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every disagreement between the booking table and the event feed."""
    return ops.reconcile_booking_state(_bookings(spark, base_dir), _events(spark, base_dir))


RECONCILE_BOOKING_STATE_SQL = """
WITH e AS (
  SELECT booking_id, min(event_time) FILTER (WHERE kind = 'CREATE') AS c,
         min(event_time) FILTER (WHERE kind = 'CHECK_IN') AS k, min(event_time) FILTER (WHERE kind = 'CANCEL') AS x
  FROM booking_events GROUP BY booking_id
),
j AS (SELECT b.id, e.booking_id, b.created_at, b.checked_in_at, b.cancelled_at, e.c, e.k, e.x
      FROM bookings b FULL OUTER JOIN e ON e.booking_id = b.id)
SELECT id AS booking_id, 'missing_events' AS issue, NULL::TIMESTAMPTZ AS booking_value, NULL::TIMESTAMPTZ AS event_value FROM j WHERE booking_id IS NULL
UNION ALL SELECT booking_id, 'missing_booking', NULL, NULL FROM j WHERE id IS NULL
UNION ALL SELECT id, 'created_at', created_at, c FROM j WHERE id IS NOT NULL AND booking_id IS NOT NULL AND created_at IS DISTINCT FROM c
UNION ALL SELECT id, 'checked_in_at', checked_in_at, k FROM j WHERE id IS NOT NULL AND booking_id IS NOT NULL AND checked_in_at IS DISTINCT FROM k
UNION ALL SELECT id, 'cancelled_at', cancelled_at, x FROM j WHERE id IS NOT NULL AND booking_id IS NOT NULL AND cancelled_at IS DISTINCT FROM x
"""


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late booking events arrive, per day of event time and kind."""
    return ops.late_event_report(_events(spark, base_dir), LATE_SECONDS)


LATE_EVENT_REPORT_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, kind, event_time) AS rn
                 FROM booking_events) WHERE rn = 1
), d AS (SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay FROM f)
SELECT CAST(event_time AS DATE) AS day, kind, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_events,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""


def approx_distinct_bookers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booked resource, an estimate of its distinct users (HyperLogLog++
    sketches, merged across partitions; relative error about 1%)."""
    return _bookings(spark, base_dir).groupBy("resource_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_users")
    )


def booking_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile booking minutes per
    resource type (mergeable quantile summaries), with the exact count."""
    active = usage.known_active(_bookings(spark, base_dir), _resources(spark, base_dir))
    minutes = exact_minutes(micros(F.col("start_time")), micros(F.col("end_time")))
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_type = active.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_type.select(
        "type", "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of overlapping active bookings on the same resource."""
    return ops.double_bookings(_bookings(spark, base_dir))


DOUBLE_BOOKINGS_SQL = """
WITH a AS (SELECT * FROM bookings WHERE cancelled_at IS NULL AND end_time > start_time)
SELECT x.resource_id, x.id AS first_id, y.id AS second_id,
  CAST(floor((epoch_us(least(x.end_time, y.end_time)) - epoch_us(greatest(x.start_time, y.start_time))) / 60000000) AS BIGINT) AS overlap_minutes
FROM a x JOIN a y ON x.resource_id = y.resource_id AND x.id < y.id AND x.start_time < y.end_time AND y.start_time < x.end_time
"""


def user_booking_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: bookings, cancellations, check-ins, no-shows and booked minutes."""
    resolved = pol.resolve_policy(
        _bookings(spark, base_dir), read_table(spark, base_dir, "users"),
        read_table(spark, base_dir, "booking_policies"),
    )
    active = F.col("cancelled_at").isNull() & (F.col("end_time") > F.col("start_time"))
    return resolved.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("cancelled_at").isNotNull()).alias("cancelled"),
        F.count_if(F.col("checked_in_at").isNotNull()).alias("checked_in"),
        F.count_if(pol.no_show(AS_OF)).alias("no_shows"),
        F.coalesce(F.sum(F.when(active, whole_minutes(F.col("start_time"), F.col("end_time")))), F.lit(0))
        .cast("long").alias("booked_minutes"),
    )


USER_BOOKING_SUMMARY_SQL = "WITH" + RESOLVED_BOOKINGS_SQL.split("held AS")[0].rstrip().rstrip(",") + f"""
SELECT user_id, count(*) AS bookings, count(cancelled_at) AS cancelled, count(checked_in_at) AS checked_in,
  count(*) FILTER (WHERE coalesce((cancelled_at IS NULL OR cancelled_at > {AS_OF_LITERAL}) AND deadline < {AS_OF_LITERAL}
                                  AND (checked_in_at IS NULL OR checked_in_at > deadline), false)) AS no_shows,
  coalesce(sum(CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 60000000) AS BIGINT))
           FILTER (WHERE cancelled_at IS NULL AND end_time > start_time), 0) AS booked_minutes
FROM flags GROUP BY user_id
"""


# Foreign keys checked: (check name, child table, child column, parent table).
INTEGRITY_CHECKS = [
    ("bookings.user_id", "bookings", "user_id", "users"),
    ("bookings.resource_id", "bookings", "resource_id", "resources"),
    ("resource_amenities.resource_id", "resource_amenities", "resource_id", "resources"),
    ("booking_events.booking_id", "booking_events", "booking_id", "bookings"),
    ("booking_events.user_id", "booking_events", "user_id", "users"),
]


def referential_integrity(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Per foreign key: child rows checked and orphans (null or unknown
    reference).  The orphans of each check are written aside under ``path``
    (a new folder in the shared work area by default).

    Each check is one anti-join of the child against the parent's key column
    (keys are unique, so no de-duplication shuffle is needed); the orphan
    count is read back from the small quarantine table and the child count
    needs no column data, so the child is joined only once.
    """
    target = path or work_path(spark, "orphans")
    counts = []
    for name, child_name, column, parent_name in INTEGRITY_CHECKS:
        child = read_table(spark, base_dir, child_name)
        keys = read_table(spark, base_dir, parent_name).select(F.col("id").alias("_key"))
        orphans = child.join(keys, child[column] == keys["_key"], "left_anti")
        orphan_path = f"{target}/{name}"
        write_table(orphans, orphan_path)
        label = F.lit(name).alias("check_name")
        # A row of zeros, so that a check of an empty table is reported too.
        counts.append(spark.range(1).select(label, F.lit(0).alias("_child"), F.lit(0).alias("_orphan")))
        counts.append(child.select(label, F.lit(1).alias("_child"), F.lit(0).alias("_orphan")))
        counts.append(spark.read.parquet(orphan_path).select(label, F.lit(0).alias("_child"), F.lit(1).alias("_orphan")))
    return union_all(*counts).groupBy("check_name").agg(
        F.sum("_child").cast("long").alias("rows_checked"), F.sum("_orphan").cast("long").alias("orphans")
    )


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS rows_checked, "
    f"count(*) FILTER (WHERE {col} IS NULL OR {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)) AS orphans "
    f"FROM {child}"
    for name, child, col, parent in INTEGRITY_CHECKS
)

