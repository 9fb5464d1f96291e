"""Audit trail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import audit as ops
from carrel.operators.records import count_label
from carrel.operators.relational import row_count as count_rows
from carrel.sources.tables import read_table, scan_table as scan
from carrel.operators.bookings import dedupe_events


def recent_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest audit rows, newest first, null timestamps first."""
    return ops.recent_audit(read_table(spark, base_dir, "audit_logs"), k=10)


RECENT_AUDIT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, username, action_type, resource_type, description, success, "timestamp"
FROM (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS FIRST, id DESC) AS rank
  FROM audit_logs
) WHERE rank <= 10
"""


def audit_smoke_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the audit rows, check the count reads as a non-negative integer,
    and when there are rows return the ten newest with the total."""
    audit = read_table(spark, base_dir, "audit_logs")
    label, total = count_label(str(audit.count()))
    if label == "invalid":
        raise ValueError("audit row count is not a non-negative integer")
    newest = ops.recent_audit(audit, k=10)
    return newest.withColumn("total_rows", F.lit(total).cast("long"))


AUDIT_SMOKE_CHECK_SQL = """
SELECT r.*, t.total_rows
FROM (
  SELECT CAST(rank AS INTEGER) AS rank, id, username, action_type, resource_type, description, success, "timestamp"
  FROM (SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS FIRST, id DESC) AS rank FROM audit_logs)
  WHERE rank <= 10
) r, (SELECT count(*) AS total_rows FROM audit_logs) t
"""


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit table read by name with its declared schema, rows unchanged."""
    return scan(spark, base_dir, "audit_logs")


SCAN_TABLE_SQL = """
SELECT id, username, action_type, resource_type, description, success, "timestamp", client_ip FROM audit_logs
"""


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of audit rows as a single row."""
    return count_rows(read_table(spark, base_dir, "audit_logs"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM audit_logs"


def audit_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, account and action: actions taken, failed and of unknown outcome."""
    return ops.audit_activity_daily(read_table(spark, base_dir, "audit_logs"))


AUDIT_ACTIVITY_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, username, action_type,
       count(*) AS actions,
       count(*) FILTER (WHERE success = false) AS failures,
       count(*) FILTER (WHERE success IS NULL) AS unknown
FROM audit_logs WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def audit_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts writing more than one percent of all audit rows."""
    audit = read_table(spark, base_dir, "audit_logs").select("username")
    return ops.heavy_hitters(audit, "username", audit.count(), 0.01)


AUDIT_HEAVY_HITTERS_SQL = """
SELECT username, count(*) AS est_rows, count(*) / (SELECT count(*) FROM audit_logs) AS share
FROM audit_logs GROUP BY username
HAVING count(*) > 0.01 * (SELECT count(*) FROM audit_logs)
"""


def derive_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows for every distinct booking action, with the acting username."""
    events = dedupe_events(read_table(spark, base_dir, "booking_events"))
    users = read_table(spark, base_dir, "users")
    return ops.derive_audit(events, users)


DERIVE_AUDIT_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM booking_events ORDER BY event_id, ingested_at
)
SELECT ev.event_id AS id, u.username, ev.kind AS action_type, 'BOOKING' AS resource_type,
       'booking ' || ev.booking_id || ' on resource ' || ev.resource_id AS description,
       true AS success, ev.event_time AS "timestamp"
FROM ev LEFT JOIN users u ON u.id = ev.user_id
"""


def suspicious_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins after three or more failed ones in a row: perhaps a guessed password."""
    return ops.suspicious_logins(read_table(spark, base_dir, "audit_logs"))


SUSPICIOUS_LOGINS_SQL = """
WITH l AS (SELECT id, username, client_ip, success, "timestamp" AS t,
    count(*) FILTER (WHERE success) OVER (PARTITION BY username ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS series
  FROM audit_logs WHERE action_type = 'LOGIN' AND "timestamp" IS NOT NULL AND success IS NOT NULL),
f AS (SELECT username, series, count(*) AS failures, min(t) AS first_failure_at, count(DISTINCT client_ip) AS addresses,
    list(client_ip) AS ips FROM l WHERE NOT success GROUP BY username, series)
SELECT l.id, l.username, l.t AS logged_in_at, failures, first_failure_at, addresses,
  CASE WHEN l.client_ip IS NOT NULL THEN NOT coalesce(list_contains(ips, l.client_ip), false) END AS new_address
FROM l JOIN f USING (username, series) WHERE l.success AND failures >= 3
"""
