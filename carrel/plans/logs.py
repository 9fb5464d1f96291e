"""Setup-run log jobs: keyword search and labels over service logs, error
digests, log tails, step outcomes and run verdicts, and container readiness
from status snapshots."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import logs as ops
from carrel.operators.records import ingest_status_json as parse_status
from carrel.session import work_path
from carrel.sources.sinks import write_table
from carrel.sources.tables import read_table

TAIL_LINES = 5
DIGEST_LINES = 4


def _ascii_ci(pattern: str) -> str:
    """A regular expression matching ``pattern`` with ASCII letters in any case
    (used by the SQL statements, whose engine folds case beyond ASCII)."""
    return re.sub(r"[A-Za-z]", lambda m: f"[{m.group(0).lower()}{m.group(0).upper()}]", pattern)


_RSTRIP_SQL = r"regexp_replace(line, '[ \t\r\n\f\x0B]+$', '')"


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "service_logs")


def _steps(spark, base_dir):
    return read_table(spark, base_dir, "step_results")


def grep_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines naming a start-up error: error, failed, cannot or unable."""
    return ops.grep_lines(_logs(spark, base_dir), ops.any_word(ops.START_UP_ERRORS)).select(
        "run_id", "service", "line_no", "line"
    )


GREP_LINES_SQL = f"""
SELECT run_id, service, line_no, line FROM service_logs
WHERE regexp_matches(line, '{_ascii_ci("error|failed|cannot|unable")}')
"""

_LABEL_SQL = f"""CASE WHEN regexp_matches(line, '{_ascii_ci("parent snapshot.*does not exist")}') THEN 'cache_fault'
  WHEN regexp_matches(line, '{_ascii_ci("error|failed|cannot|unable|exception")}') THEN 'error'
  WHEN regexp_matches(line, '{_ascii_ci("cached|using cache")}') THEN 'cache_hit' ELSE 'other' END"""


def classify_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log line with its label: cache_fault, error, cache_hit or other."""
    return ops.classify_lines(_logs(spark, base_dir)).select("line_no", "service", "label")


CLASSIFY_LINES_SQL = f"SELECT line_no, service, {_LABEL_SQL} AS label FROM service_logs"


def build_log_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels counted per service; the labelled lines are written as a table."""
    labelled = ops.classify_lines(_logs(spark, base_dir)).select("run_id", "service", "line_no", "label")
    path = work_path(spark, "labelled_lines")
    write_table(labelled, path, partition_by=["label"])
    return spark.read.parquet(path).groupBy("service", "label").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("run_id").alias("runs")
    )


BUILD_LOG_TRIAGE_SQL = f"""
SELECT service, label, count(*) AS lines, count(DISTINCT run_id) AS runs
FROM (SELECT service, run_id, {_LABEL_SQL} AS label FROM service_logs) GROUP BY service, label
"""


def error_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and service: matching error lines and the first four joined."""
    return ops.error_digest(
        _logs(spark, base_dir), ["run_id", "service"], ops.any_word(ops.SEEDING_ERRORS), DIGEST_LINES
    ).select("run_id", "service", "matches", "digest")


_DIGEST_SQL = f"""
SELECT {{keys}}, count(*) AS matches,
  string_agg(CASE WHEN rn <= 4 THEN {_RSTRIP_SQL} END, '; ' ORDER BY line_no) AS digest
FROM (
  SELECT *, row_number() OVER (PARTITION BY {{keys}} ORDER BY line_no) AS rn FROM service_logs
  WHERE regexp_matches(line, '{_ascii_ci("error|failed|exception")}')
) GROUP BY {{keys}}
"""
ERROR_DIGEST_SQL = _DIGEST_SQL.format(keys="run_id, service")


def tail_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last five lines of each service in each run."""
    tail = ops.tail_per_key(_logs(spark, base_dir), ["run_id", "service"], TAIL_LINES)
    return tail.select("run_id", "service", "line_no", "from_end", "line")


TAIL_PER_KEY_SQL = """
SELECT run_id, service, line_no, CAST(from_end AS INTEGER) AS from_end, line FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, service ORDER BY line_no DESC) AS from_end FROM service_logs
) WHERE from_end <= 5
"""


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last write of every step in every run."""
    latest = ops.latest_per_key(_steps(spark, base_dir), ["run_id", "step"], "seq")
    return latest.select("run_id", "step", "seq", "status", "recorded_at", "message")


LATEST_PER_KEY_SQL = """
SELECT run_id, step, seq, status, recorded_at, message FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY seq DESC) AS rn FROM step_results
) WHERE rn = 1
"""


def number_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed step writes numbered from 1 per run in write order."""
    failed = _steps(spark, base_dir).filter(F.col("status") == "FAILED")
    return ops.number_rows(failed, "run_id", "seq", "error_no").select("run_id", "seq", "step", "error_no")


NUMBER_ERRORS_SQL = """
SELECT run_id, seq, step, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS error_no
FROM step_results WHERE status = 'FAILED'
"""

_FINAL_STEPS_SQL = """
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY seq DESC) AS rn FROM step_results)
  WHERE rn = 1
)"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: final step statuses in step-name order and the verdict."""
    return ops.run_summary(_steps(spark, base_dir)).select("run_id", "statuses", "passed")


RUN_SUMMARY_SQL = "WITH" + _FINAL_STEPS_SQL + """
SELECT run_id, string_agg(step || ': ' || status, ', ' ORDER BY step) AS statuses,
       NOT bool_or(status = 'FAILED') AS passed
FROM final GROUP BY run_id
"""


def setup_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: final step counts and verdict, matching error lines and the
    digest of the first four.  Writes the report and the numbered error list."""
    logs = _logs(spark, base_dir)
    pattern = ops.any_word(ops.SEEDING_ERRORS)
    path = work_path(spark, "setup_run_report")
    errors = ops.number_rows(ops.grep_lines(logs, pattern), "run_id", "line_no", "error_no")
    write_table(errors.select("run_id", "error_no", "line_no", "service", "line"), f"{path}/errors")
    digests = ops.error_digest(logs, ["run_id"], pattern, DIGEST_LINES).withColumnRenamed("matches", "error_lines")
    report = ops.step_counts(_steps(spark, base_dir)).join(digests, "run_id", "left").select(
        "run_id", "steps", "failed_steps", "warning_steps", "skipped_steps", "passed",
        F.coalesce(F.col("error_lines"), F.lit(0)).cast("long").alias("error_lines"),
        F.coalesce(F.col("digest"), F.lit("")).alias("digest"),
    )
    write_table(report, f"{path}/report")
    return spark.read.parquet(f"{path}/report")


SETUP_RUN_REPORT_SQL = "WITH" + _FINAL_STEPS_SQL + ", d AS (" + _DIGEST_SQL.format(keys="run_id") + """),
s AS (
  SELECT run_id, count(*) AS steps, count(*) FILTER (WHERE status = 'FAILED') AS failed_steps,
         count(*) FILTER (WHERE status = 'WARNING') AS warning_steps,
         count(*) FILTER (WHERE status = 'SKIPPED') AS skipped_steps
  FROM final GROUP BY run_id
)
SELECT s.run_id, steps, failed_steps, warning_steps, skipped_steps, failed_steps = 0 AS passed,
       coalesce(d.matches, 0) AS error_lines, coalesce(d.digest, '') AS digest
FROM s LEFT JOIN d USING (run_id)
"""

_PARSED_SQL = """
parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CASE json_type(payload)
      WHEN 'ARRAY' THEN from_json(payload, '[{{"Name":"VARCHAR","State":"VARCHAR"}}]')
      WHEN 'OBJECT' THEN [from_json(payload, '{{"Name":"VARCHAR","State":"VARCHAR"}}')] END END AS arr
  FROM {source}
)"""

_READINESS_COLUMNS_SQL = """
  CAST(coalesce(len(list_filter(arr, lambda x: lower(trim(x.State)) = 'running')), 0) AS BIGINT) AS running,
  CAST(coalesce(len(arr), 0) AS BIGINT) AS total,
  coalesce(array_to_string(list_transform(list_sort(list_transform(
      list_filter(arr, lambda x: NOT coalesce(lower(trim(x.State)) = 'running', false)),
      lambda x: {'n': coalesce(x.Name, ''), 's': coalesce(x.State, '')})), lambda x: x.n || ': ' || x.s), ', '), '') AS others"""


def ingest_status_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per container in each status snapshot; bad payloads flagged."""
    status = read_table(spark, base_dir, "service_status").select("snapshot_id", "run_id", "payload")
    return parse_status(status).select("snapshot_id", "run_id", "element", "name", "state", "valid")


INGEST_STATUS_JSON_SQL = "WITH" + _PARSED_SQL.format(source="service_status") + """,
el AS (SELECT snapshot_id, run_id, arr, unnest(generate_series(1, len(arr))) AS i FROM parsed WHERE arr IS NOT NULL)
SELECT snapshot_id, run_id, CAST(i AS INTEGER) AS element, arr[i].Name AS name, arr[i].State AS state, true AS valid FROM el
UNION ALL
SELECT snapshot_id, run_id, NULL, NULL, NULL, false FROM parsed WHERE arr IS NULL
"""


def readiness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per status snapshot: running and total containers and the others."""
    status = read_table(spark, base_dir, "service_status").select("snapshot_id", "run_id", "payload")
    return ops.readiness(parse_status(status, keep_empty=True), ["snapshot_id"]).select("snapshot_id", "running", "total", "others")


READINESS_SUMMARY_SQL = "WITH" + _PARSED_SQL.format(source="service_status") + """
SELECT snapshot_id,""" + _READINESS_COLUMNS_SQL + """
FROM parsed
"""


def readiness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, readiness from its latest snapshot (latest taken_at, then
    larger snapshot id); unparsable latest payloads are set aside."""
    status = read_table(spark, base_dir, "service_status")
    latest = ops.latest_per_key(
        status.select("run_id", F.struct("taken_at", "snapshot_id").alias("_at"), "snapshot_id", "payload"),
        ["run_id"], "_at",
    ).drop("_at")
    path = work_path(spark, "readiness_report")
    write_table(latest, f"{path}/latest")
    latest = spark.read.parquet(f"{path}/latest")
    parsed = parse_status(latest, keep_empty=True)
    write_table(parsed.filter(~F.col("valid")).select("run_id", "snapshot_id").join(latest, ["run_id", "snapshot_id"]),
                f"{path}/quarantine")
    summary = ops.readiness(parsed, ["run_id", "snapshot_id"])
    return summary.select(
        "run_id", "snapshot_id", "valid", "running", "total",
        ((F.col("total") > 0) & (F.col("running") == F.col("total"))).alias("ready"), "others",
    )


READINESS_REPORT_SQL = "WITH latest AS (" + """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY taken_at DESC, snapshot_id DESC) AS rn
                 FROM service_status) WHERE rn = 1
),""" + _PARSED_SQL.format(source="latest") + """,
r AS (SELECT run_id, snapshot_id, arr IS NOT NULL AS valid,""" + _READINESS_COLUMNS_SQL + """ FROM parsed)
SELECT run_id, snapshot_id, valid, running, total, total > 0 AND running = total AS ready, others FROM r
"""


def build_retry_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which setup runs must build their images again without the build cache, and why."""
    return ops.build_retry_plan(_steps(spark, base_dir), _logs(spark, base_dir))


BUILD_RETRY_PLAN_SQL = f"""
WITH b AS (SELECT run_id, arg_max(status, seq) AS status FROM step_results WHERE step = 'Build images' GROUP BY run_id),
l AS (SELECT run_id, line_no, line, regexp_matches(line, '(?is)parent snapshot.*does not exist') AS fault,
        regexp_matches(line, '(?i)error|failed') AS error, regexp_matches(line, '(?i)cached|using cache') AS hit FROM service_logs),
e AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS rn FROM l WHERE fault OR error),
d AS (SELECT run_id, count(*) AS errors, count(*) FILTER (WHERE fault) AS faults,
        string_agg(CASE WHEN rn <= 4 THEN {_RSTRIP_SQL} END, '; ' ORDER BY line_no) AS digest FROM e GROUP BY run_id),
h AS (SELECT run_id, count(*) AS hits FROM l WHERE hit AND NOT fault AND NOT error GROUP BY run_id)
SELECT b.run_id, b.status AS build_status, coalesce(errors, 0) AS error_lines, coalesce(faults, 0) AS cache_faults, coalesce(hits, 0) AS cache_hits,
  coalesce(b.status = 'FAILED', false) OR coalesce(faults, 0) > 0 AS rebuild, CASE WHEN b.status = 'FAILED' THEN coalesce(digest, '') END AS errors
FROM b LEFT JOIN d USING (run_id) LEFT JOIN h USING (run_id)
"""
