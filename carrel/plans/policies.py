"""Booking policy jobs: effective limits, the four checks, compliance per
role and the full enforcement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import policies as ops
from carrel.plans.params import AS_OF
from carrel.session import work_path
from carrel.sources.sinks import write_table
from carrel.sources.tables import read_table


def resolved_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.resolve_policy(
        read_table(spark, base_dir, "bookings"),
        read_table(spark, base_dir, "users"),
        read_table(spark, base_dir, "booking_policies"),
    )


def resolve_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking with its user's role, peak flag and effective limits."""
    return resolved_bookings(spark, base_dir).select("id", "role", "peak", *ops.LIMITS)


RESOLVED_BOOKINGS_SQL = """
lim AS (
  SELECT applies_to, min(max_duration_minutes) AS d, min(max_advance_days) AS a,
         min(max_concurrent_bookings) AS c, min(grace_period_minutes) AS g
  FROM booking_policies WHERE is_active GROUP BY applies_to
),
rb AS (
  SELECT b.*, u.role, hour(b.start_time) BETWEEN 10 AND 15 AS peak
  FROM bookings b LEFT JOIN users u ON u.id = b.user_id
),
res AS (
  SELECT rb.*, CAST(least(r.d, p.d) AS INTEGER) AS max_duration_minutes,
         CAST(least(r.a, p.a) AS INTEGER) AS max_advance_days,
         CAST(least(r.c, p.c) AS INTEGER) AS max_concurrent_bookings,
         CAST(least(r.g, p.g) AS INTEGER) AS grace_period_minutes
  FROM rb LEFT JOIN lim r ON r.applies_to = rb.role LEFT JOIN lim p ON rb.peak AND p.applies_to = 'PEAK'
),
flags AS (
  SELECT res.*,
    CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 60000000) AS BIGINT) AS duration_minutes,
    coalesce(end_time > start_time + max_duration_minutes * INTERVAL 1 MINUTE, false) AS too_long,
    coalesce(start_time > created_at + max_advance_days * INTERVAL 1 DAY, false) AS too_early,
    start_time + grace_period_minutes * INTERVAL 1 MINUTE AS deadline
  FROM res
),
held AS (
  SELECT b.id, 1 + count(c.id) AS held FROM bookings b LEFT JOIN bookings c
    ON c.user_id = b.user_id AND (c.created_at < b.created_at OR (c.created_at = b.created_at AND c.id < b.id))
   AND least(c.end_time, c.cancelled_at) > b.created_at
  GROUP BY b.id
),
checked AS (
  SELECT flags.*, held.held, coalesce(held.held > max_concurrent_bookings, false) AS over_concurrency,
    coalesce((cancelled_at IS NULL OR cancelled_at > TIMESTAMPTZ '2024-02-15 12:00:00+00')
      AND deadline < TIMESTAMPTZ '2024-02-15 12:00:00+00'
      AND (checked_in_at IS NULL OR checked_in_at > deadline), false) AS no_show
  FROM flags JOIN held USING (id)
)
"""

RESOLVE_POLICY_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + """
SELECT id, role, peak, max_duration_minutes, max_advance_days, max_concurrent_bookings, grace_period_minutes FROM res
"""


def check_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings longer than their effective maximum duration, flagged."""
    return ops.check_duration(resolved_bookings(spark, base_dir)).select(
        "id", "duration_minutes", "max_duration_minutes", "too_long"
    )


CHECK_DURATION_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + "SELECT id, duration_minutes, max_duration_minutes, too_long FROM flags"


def check_advance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings made further ahead than their advance limit, flagged."""
    return ops.check_advance(resolved_bookings(spark, base_dir)).select("id", "max_advance_days", "too_early")


CHECK_ADVANCE_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + "SELECT id, max_advance_days, too_early FROM flags"


def check_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings held at once by their user when each is created, flagged
    above the effective limit."""
    return ops.check_concurrency(resolved_bookings(spark, base_dir)).select(
        "id", "user_id", "held", "max_concurrent_bookings", "over_concurrency"
    )


CHECK_CONCURRENCY_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + """
SELECT id, user_id, held, max_concurrent_bookings, over_concurrency FROM checked
"""


def detect_no_shows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings nobody claimed within the grace period, as of mid-February."""
    return ops.detect_no_shows(resolved_bookings(spark, base_dir), AS_OF).select(
        "id", "user_id", "resource_id", "start_time", "deadline"
    )


DETECT_NO_SHOWS_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + """
SELECT id, user_id, resource_id, start_time, deadline FROM checked WHERE no_show
"""


def policy_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: bookings, duration and advance violations, and clean ones."""
    return ops.policy_compliance(resolved_bookings(spark, base_dir), ["role"])


POLICY_COMPLIANCE_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + """
SELECT role, count(*) AS bookings, count(*) FILTER (WHERE too_long) AS too_long,
       count(*) FILTER (WHERE too_early) AS too_early, count(*) FILTER (WHERE NOT too_long AND NOT too_early) AS neither
FROM flags GROUP BY role
"""

FLAG_COLUMNS = ["invalid", "unknown_user", "unknown_resource", "too_long", "too_early", "over_concurrency", "no_show"]


def enforce_booking_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking with all violation flags and a compliant verdict; writes
    the flagged table and a compliance summary per role."""
    resolved = resolved_bookings(spark, base_dir)
    users = read_table(spark, base_dir, "users").select(F.col("id").alias("_known_user"))
    resources = read_table(spark, base_dir, "resources").select(F.col("id").alias("_known_resource"))
    checked = ops.check_concurrency(resolved)
    flagged = (
        checked.join(users, F.col("user_id") == F.col("_known_user"), "left")
        .join(resources, F.col("resource_id") == F.col("_known_resource"), "left")
        .select(
            "id", "role",
            (F.col("end_time") <= F.col("start_time")).alias("invalid"),
            F.col("_known_user").isNull().alias("unknown_user"),
            F.col("_known_resource").isNull().alias("unknown_resource"),
            ops.too_long(checked).alias("too_long"),
            ops.too_early(checked).alias("too_early"),
            "over_concurrency",
            ops.no_show(AS_OF).alias("no_show"),
        )
    )
    compliant = ~F.greatest(*[F.col(c) for c in FLAG_COLUMNS[:3] + ["too_long", "too_early", "over_concurrency", "no_show"]])
    path = work_path(spark, "enforce_booking_policies")
    write_table(flagged.withColumn("compliant", compliant), f"{path}/flagged")
    table = spark.read.parquet(f"{path}/flagged")
    summary = table.groupBy("role").agg(
        F.count(F.lit(1)).alias("bookings"),
        *[F.count_if(F.col(c)).alias(c) for c in FLAG_COLUMNS],
        F.count_if(F.col("compliant")).alias("compliant"),
    )
    write_table(summary, f"{path}/summary")
    return table.select("id", *FLAG_COLUMNS, "compliant")


ENFORCE_BOOKING_POLICIES_SQL = "WITH" + RESOLVED_BOOKINGS_SQL + """
, f AS (
  SELECT id, end_time <= start_time AS invalid,
    user_id NOT IN (SELECT id FROM users) AS unknown_user,
    resource_id NOT IN (SELECT id FROM resources) AS unknown_resource,
    too_long, too_early, over_concurrency, no_show
  FROM checked
)
SELECT *, NOT (invalid OR unknown_user OR unknown_resource OR too_long OR too_early OR over_concurrency OR no_show)
  AS compliant FROM f
"""
