"""Account jobs: lookups, the roster, approvals, registration merges, deletes
by either key, registration outcomes, request validation and identity
clusters.

Merging jobs write the next state of the account table under the session's
work area and return their per-request report, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import schemas
from carrel.functions.ordinals import assign_ordinals
from carrel.functions.text import strip_ws
from carrel.operators import accounts as ops
from carrel.operators.components import connected_components, star_edges
from carrel.operators.loads import largest_id
from carrel.plans.params import NOW
from carrel.session import work_path
from carrel.sources.sinks import write_table
from carrel.sources.tables import read_table

USER_COLUMNS = schemas.USERS.fieldNames()
# Account looked up by name: the shared kiosk synchronisation account.
KIOSK_ACCOUNT = "kiosk.sync"


def _users(spark, base_dir):
    return read_table(spark, base_dir, "users")


def _registrations(spark, base_dir):
    return read_table(spark, base_dir, "registrations")


def lookup_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account named exactly ``kiosk.sync``."""
    return ops.lookup_account(_users(spark, base_dir), KIOSK_ACCOUNT)


LOOKUP_ACCOUNT_SQL = """
SELECT id, username, email, role, pending_approval, restricted, rejected FROM users WHERE username = 'kiosk.sync'
"""


def needs_approval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with any approval flag set."""
    return ops.needs_approval(_users(spark, base_dir))


NEEDS_APPROVAL_SQL = """
SELECT id, username, role, pending_approval, restricted, rejected FROM users
WHERE coalesce(pending_approval, false) OR coalesce(restricted, false) OR coalesce(rejected, false)
"""


def existing_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested usernames that already belong to an account."""
    return ops.existing_accounts(_registrations(spark, base_dir), _users(spark, base_dir))


EXISTING_ACCOUNTS_SQL = """
SELECT r.username, u.id AS user_id, count(*) AS requests
FROM (SELECT trim(username) AS username FROM registrations) r JOIN users u ON u.username = r.username
GROUP BY r.username, u.id
"""


def account_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested accounts ordered by role (null last), then username, numbered."""
    listed = ops.requested_usernames(_registrations(spark, base_dir)).select("username")
    rows = _users(spark, base_dir).join(listed, "username", "left_semi").select(
        "username", "email", "role", "pending_approval"
    )
    numbered = assign_ordinals(
        rows, [F.col("role").asc_nulls_last(), F.col("username").asc()], name="position"
    )
    return numbered.select("position", "username", "email", "role", "pending_approval")


ACCOUNT_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY role ASC NULLS LAST, username) AS position, username, email, role, pending_approval
FROM users WHERE username IN (SELECT trim(username) FROM registrations)
"""


def approve_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clear the flags of every requested account; writes the updated table."""
    listed = ops.requested_usernames(_registrations(spark, base_dir)).select("username")
    updated = ops.approve(_users(spark, base_dir), listed, NOW)
    path = work_path(spark, "approve_accounts")
    write_table(updated.select(*USER_COLUMNS), path)
    return spark.read.schema(schemas.USERS).parquet(path).select(
        "id", "username", *ops.FLAGS, "updated_at"
    )


APPROVE_ACCOUNTS_SQL = """
SELECT id, username,
  CASE WHEN l THEN false ELSE pending_approval END AS pending_approval,
  CASE WHEN l THEN false ELSE restricted END AS restricted,
  CASE WHEN l THEN false ELSE rejected END AS rejected,
  CASE WHEN l THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM (SELECT *, username IN (SELECT trim(username) FROM registrations) AS l FROM users)
"""


def delete_by_any_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove accounts matching a 409-answered request by username or email;
    writes the remaining accounts."""
    victims = _registrations(spark, base_dir).filter(F.col("status_code") == 409)
    remaining = ops.delete_by_any_key(_users(spark, base_dir), victims)
    path = work_path(spark, "delete_by_any_key")
    write_table(remaining, path)
    return spark.read.schema(schemas.USERS).parquet(path).select("id", "username", "email")


DELETE_BY_ANY_KEY_SQL = """
WITH v AS (SELECT trim(username) AS username, lower(trim(email)) AS email_key FROM registrations WHERE status_code = 409)
SELECT id, username, email FROM users u
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.username = u.username)
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.email_key = lower(trim(u.email)))
"""


def provision_into(spark: SparkSession, users: DataFrame, registrations: DataFrame, path: str) -> DataFrame:
    """Run one create-or-approve merge: writes the next account state to
    ``path/users`` and the action tally to ``path/tally``; returns the
    per-request report."""
    requests = ops.first_requests(registrations)
    report_path = f"{path}/report"
    write_table(ops.provision_actions(requests, users), report_path)
    report = spark.read.parquet(report_path)
    approved = report.filter(F.col("action") == "APPROVED").select("username")
    created = report.filter(F.col("action") == "CREATED")
    kept = ops.approve(users, approved, NOW).select(*USER_COLUMNS)
    added = ops.new_account_rows(created, largest_id(users), NOW).select(*USER_COLUMNS)
    write_table(kept.unionByName(added), f"{path}/users")
    write_table(report.groupBy("action").agg(F.count(F.lit(1)).alias("requests")), f"{path}/tally")
    return report.select("seq", "username", "action", "user_id")


def provision_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-or-approve merge of the registration requests into the accounts."""
    return provision_into(spark, _users(spark, base_dir), _registrations(spark, base_dir), work_path(spark, "provision"))


_FIRST_REQUESTS_SQL = """
WITH r AS (
  SELECT trim(username) AS username, seq, email, lower(trim(email)) AS email_key, role,
         row_number() OVER (PARTITION BY trim(username) ORDER BY seq) AS rn
  FROM registrations
),
m AS (
  SELECT r.*, u.id AS user_id,
         coalesce(u.pending_approval, false) OR coalesce(u.restricted, false) OR coalesce(u.rejected, false) AS flag_set
  FROM r LEFT JOIN users u ON u.username = r.username WHERE rn = 1
),
c AS (
  SELECT m.*, m.user_id IS NULL AND m.email_key IS NOT NULL AND (
      m.email_key IN (SELECT lower(trim(email)) FROM users WHERE email IS NOT NULL)
      OR EXISTS (SELECT 1 FROM m m2 WHERE m2.user_id IS NULL AND m2.email_key = m.email_key AND m2.seq < m.seq)
  ) AS clash
  FROM m
)
"""

PROVISION_ACCOUNTS_SQL = _FIRST_REQUESTS_SQL + """
SELECT seq, username,
  CASE WHEN user_id IS NOT NULL AND flag_set THEN 'APPROVED' WHEN user_id IS NOT NULL THEN 'UNCHANGED'
       WHEN clash THEN 'CONFLICT' ELSE 'CREATED' END AS action,
  user_id
FROM c
"""


def recreate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace merge: existing usernames are deleted (with any account holding
    the request's email) and registered anew; writes the next account state."""
    users = _users(spark, base_dir)
    requests = ops.first_requests(_registrations(spark, base_dir))
    path = work_path(spark, "recreate")
    write_table(ops.recreate_plan(requests, users), f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")
    removed = ops.removed_accounts(plan, users)
    counts = removed.groupBy("username").agg(F.count(F.lit(1)).alias("deleted_rows"))
    gone = removed.select(F.col("removed_id").alias("_gone")).distinct()
    kept = users.join(gone, users["id"] == gone["_gone"], "left_anti").select(*USER_COLUMNS)
    registered = plan.filter(F.col("action").isin("REPLACED", "CREATED"))
    added = ops.new_account_rows(registered, largest_id(users), NOW).select(*USER_COLUMNS)
    write_table(kept.unionByName(added), f"{path}/users")
    report = plan.join(counts, "username", "left")
    return report.select(
        "seq", "username", "action", F.coalesce(F.col("deleted_rows"), F.lit(0)).cast("long").alias("deleted_rows")
    )


RECREATE_ACCOUNTS_SQL = _FIRST_REQUESTS_SQL + """
SELECT seq, username,
  CASE WHEN user_id IS NOT NULL THEN 'REPLACED' WHEN clash THEN 'CONFLICT' ELSE 'CREATED' END AS action,
  CASE WHEN user_id IS NOT NULL THEN (
    SELECT count(*) FROM users u
    WHERE u.username = c.username OR (c.email_key IS NOT NULL AND lower(trim(u.email)) = c.email_key)
  ) ELSE 0 END AS deleted_rows
FROM c
"""


def registration_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registration attempt classified by its HTTP answer."""
    out = ops.registration_outcomes(_registrations(spark, base_dir), _users(spark, base_dir))
    return out.drop("role", "email")


REGISTRATION_OUTCOMES_SQL = """
SELECT seq, username, status_code, e AS "exists", outcome, outcome <> 'FAILED' AS done FROM (
  SELECT *, CASE WHEN status_code IN (200, 201) THEN 'SUCCESS' WHEN status_code = 409 THEN 'ALREADY_EXISTS'
                 WHEN e THEN 'RECOVERED' ELSE 'FAILED' END AS outcome
  FROM (SELECT r.*, trim(r.username) IN (SELECT username FROM users) AS e FROM registrations r)
)
"""


def outcome_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful and failed attempts per requested role."""
    out = ops.registration_outcomes(_registrations(spark, base_dir), _users(spark, base_dir))
    return ops.outcome_tally(out, ["role"]).select("role", "attempts", "succeeded", "failed", "passed")


OUTCOME_TALLY_SQL = """
WITH o AS (""" + REGISTRATION_OUTCOMES_SQL + """), r AS (
  SELECT o.done, g.role FROM o JOIN registrations g USING (seq)
)
SELECT role, count(*) AS attempts, count(*) FILTER (WHERE done) AS succeeded,
       count(*) FILTER (WHERE NOT done) AS failed, count(*) FILTER (WHERE NOT done) = 0 AS passed
FROM r GROUP BY role
"""


def minimal_account_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approve every requested account that exists, whatever its flags, and register the
    others.  Writes the next accounts; the setup passes if every username is ok."""
    users = _users(spark, base_dir)
    path = work_path(spark, "minimal_setup")
    write_table(ops.setup_outcomes(_registrations(spark, base_dir), users), f"{path}/outcomes")
    outcomes = spark.read.parquet(f"{path}/outcomes")
    approved = outcomes.where("outcome = 'APPROVED'").select("username")
    created = outcomes.where("outcome = 'CREATED'").select("accepted.seq", "username", "accepted.email", "accepted.role")
    kept = ops.approve(users, approved, NOW).select(*USER_COLUMNS)
    added = ops.new_account_rows(created, largest_id(users), NOW).select(*USER_COLUMNS)
    write_table(kept.unionByName(added), f"{path}/users")
    return outcomes.select("username", "requests", "failed_requests", "outcome", (F.col("outcome") != "FAILED").alias("ok"))


MINIMAL_ACCOUNT_SETUP_SQL = r"""
SELECT username, requests, failed_requests, outcome, outcome <> 'FAILED' AS ok FROM (
  SELECT username, count(*) AS requests, count(*) FILTER (WHERE status_code IS NULL OR status_code NOT IN (200, 201, 409)) AS failed_requests,
    CASE WHEN username IN (SELECT username FROM users) THEN 'APPROVED' WHEN count(*) FILTER (WHERE status_code IN (200, 201)) > 0 THEN 'CREATED'
         WHEN count(*) FILTER (WHERE status_code = 409) > 0 THEN 'ALREADY_EXISTS' ELSE 'FAILED' END AS outcome
  FROM (SELECT regexp_replace(username, '^\s+|\s+$', '', 'g') AS username, status_code FROM registrations) GROUP BY username
)
"""


def validate_registrations(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Normalise the registration requests and split them into clean rows
    (``path/clean``) and a quarantine with reasons (``path/quarantine``);
    returns both, read back from what was written."""
    target = path or work_path(spark, "validate_registrations")
    checked = ops.validate_registrations(_registrations(spark, base_dir))
    write_table(checked.filter(F.col("valid")), f"{target}/clean")
    write_table(checked.filter(~F.col("valid")), f"{target}/quarantine")
    return spark.read.parquet(f"{target}/clean").unionByName(spark.read.parquet(f"{target}/quarantine"))


VALIDATE_REGISTRATIONS_SQL = r"""
WITH n AS (
  SELECT seq, regexp_replace(username, '^\s+|\s+$', '', 'g') AS username,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
         upper(regexp_replace(role, '^\s+|\s+$', '', 'g')) AS role
  FROM registrations
), r AS (
  SELECT n.*, CASE
    WHEN coalesce(username, '') = '' THEN 'empty_username'
    WHEN email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'bad_email'
    WHEN role IS NULL OR role NOT IN ('STUDENT', 'FACULTY', 'ADMIN') THEN 'bad_role'
    WHEN EXISTS (SELECT 1 FROM n p WHERE p.seq < n.seq AND p.username = n.username AND p.email = n.email
                 AND p.role = n.role) THEN 'repeat'
  END AS reason
  FROM n
)
SELECT seq, username, email, role, reason IS NULL AS valid, reason FROM r
"""


def account_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and registration requests grouped into identities linked,
    transitively, by an equal trimmed username or an equal normalised email."""
    nodes = ops.identity_nodes(_users(spark, base_dir), _registrations(spark, base_dir))
    edges = star_edges(nodes, "node", "name_key").unionByName(star_edges(nodes, "node", "email_key"))
    return ops.identity_clusters(nodes, connected_components(nodes, edges))


ACCOUNT_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT 'user' AS kind, id AS record_id, regexp_replace(username, '^\s+|\s+$', '', 'g') AS u,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM users
  UNION ALL
  SELECT 'request', seq, regexp_replace(username, '^\s+|\s+$', '', 'g'),
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM registrations
), links AS (
  SELECT a.kind AS ak, a.record_id AS ai, b.kind AS bk, b.record_id AS bi
  FROM nodes a JOIN nodes b ON a.u = b.u OR (a.e IS NOT NULL AND a.e = b.e)
), reach(ak, ai, bk, bi) AS (
  SELECT kind, record_id, kind, record_id FROM nodes
  UNION
  SELECT r.ak, r.ai, l.bk, l.bi FROM reach r JOIN links l ON l.ak = r.bk AND l.ai = r.bi
)
SELECT ak AS kind, ai AS record_id, min(bi) FILTER (WHERE bk = 'user') AS min_user_id,
       min(bi) FILTER (WHERE bk = 'request') AS min_seq, count(*) AS cluster_size
FROM reach GROUP BY ak, ai
"""
