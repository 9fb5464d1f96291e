"""Account export and import as delimited text and JSON lines, and count
validation of log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import records as ops
from carrel.session import work_path
from carrel.sources.sinks import write_lines
from carrel.sources.tables import read_table


def export_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts as headerless pipe-separated lines, written as a text folder."""
    lines = ops.export_delimited(read_table(spark, base_dir, "users"))
    write_lines(lines, "line", work_path(spark, "accounts_delimited"))
    return lines


EXPORT_DELIMITED_SQL = """
SELECT id, concat_ws('|', coalesce(username, ''), coalesce(email, ''), coalesce(role, ''),
  CASE WHEN pending_approval THEN 't' WHEN NOT pending_approval THEN 'f' ELSE '' END,
  CASE WHEN restricted THEN 't' WHEN NOT restricted THEN 'f' ELSE '' END,
  CASE WHEN rejected THEN 't' WHEN NOT rejected THEN 'f' ELSE '' END) AS line
FROM users
"""


def ingest_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported account lines parsed back into typed columns."""
    lines = ops.export_delimited(read_table(spark, base_dir, "users"))
    return ops.ingest_delimited(lines).select(
        "id", "username", "email", "role", "pending_approval", "restricted", "rejected", "valid"
    )


INGEST_DELIMITED_SQL = r"""
WITH l AS (""" + EXPORT_DELIMITED_SQL + r"""),
f AS (SELECT id, string_split(line, '|') AS p FROM l),
v AS (SELECT id, len(p) AS n,
        nullif(regexp_replace(p[1], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'), '') AS username,
        nullif(regexp_replace(p[2], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'), '') AS email,
        nullif(regexp_replace(p[3], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'), '') AS role,
        regexp_replace(p[4], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS a,
        regexp_replace(p[5], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS b,
        regexp_replace(p[6], '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS c
      FROM f)
SELECT id, username, email, role,
  CASE a WHEN 't' THEN true WHEN 'f' THEN false END AS pending_approval,
  CASE b WHEN 't' THEN true WHEN 'f' THEN false END AS restricted,
  CASE c WHEN 't' THEN true WHEN 'f' THEN false END AS rejected,
  n = 6 AND username IS NOT NULL AS valid
FROM v
"""


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON registration object per account (no password), written as
    JSON lines."""
    objects = ops.export_json(read_table(spark, base_dir, "users"))
    write_lines(objects, "json", work_path(spark, "accounts_json"))
    return objects


def validate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last word of every log line checked as a non-negative count."""
    logs = read_table(spark, base_dir, "service_logs").select("line_no", "line")
    return ops.validate_counts(logs, "line").select("line_no", "token", "label", "value")


VALIDATE_COUNTS_SQL = r"""
WITH t AS (
  SELECT line_no, coalesce(string_split(regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'), ' ')[-1], '') AS token
  FROM service_logs
), v AS (
  SELECT line_no, token, CASE WHEN regexp_full_match(token, '[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS value FROM t
)
SELECT line_no, token, CASE WHEN value IS NULL THEN 'invalid' WHEN value = 0 THEN 'zero' ELSE 'positive' END AS label, value
FROM v
"""
