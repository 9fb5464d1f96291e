"""Account operators: lookups, approval flags, registration requests merged
into the account table, key-based deletes and registration outcomes.

Usernames are case-sensitive and compared exactly after trimming the request;
emails are compared trimmed and lower-cased, and a null email never matches.
Every match is an equi-join (an OR of keys is split into one join per key), so
no nested-loop join appears.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.text import norm_email, strip_ws
from carrel.operators.loads import append_rows

FLAGS = ["pending_approval", "restricted", "rejected"]


def any_flag_set(prefix: str = "") -> Column:
    """True when any approval flag is true; a null flag counts as not set."""
    return F.greatest(*[F.coalesce(F.col(prefix + f), F.lit(False)) for f in FLAGS])


def lookup_account(users: DataFrame, username: str) -> DataFrame:
    return users.filter(F.col("username") == F.lit(username)).select(
        "id", "username", "email", "role", *FLAGS
    )


def needs_approval(users: DataFrame) -> DataFrame:
    return users.filter(any_flag_set()).select("id", "username", "role", *FLAGS)


def requested_usernames(registrations: DataFrame) -> DataFrame:
    """(username, requests): trimmed request usernames and how often each was sent."""
    return (
        registrations.select(strip_ws(F.col("username")).alias("username"))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def first_requests(registrations: DataFrame) -> DataFrame:
    """One row per trimmed username: its lowest-seq request, with the email
    as sent, its normalised form and the role."""
    trimmed = registrations.select(
        strip_ws(F.col("username")).alias("username"), "seq", "email", "role"
    )
    first = trimmed.groupBy("username").agg(F.min(F.struct("seq", "email", "role")).alias("_r"))
    return first.select(
        "username",
        F.col("_r.seq").alias("seq"),
        F.col("_r.email").alias("email"),
        norm_email(F.col("_r.email")).alias("email_key"),
        F.col("_r.role").alias("role"),
    )


def existing_accounts(registrations: DataFrame, users: DataFrame) -> DataFrame:
    requested = requested_usernames(registrations)
    accounts = users.select("username", F.col("id").alias("user_id"))
    return requested.join(accounts, "username", "inner").select("username", "user_id", "requests")


def taken_emails(users: DataFrame) -> DataFrame:
    return users.select(norm_email(F.col("email")).alias("email_key")).filter(F.col("email_key").isNotNull()).distinct()


def classify_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per first request: ``user_id`` and flags of the account holding the
    username (if any), and ``email_clash`` for a new username whose email is
    taken by an account or by a lower-seq new username's request."""
    accounts = users.select(
        "username", F.col("id").alias("user_id"), any_flag_set().alias("flag_set")
    )
    matched = requests.join(accounts, "username", "left")
    new = matched.filter(F.col("user_id").isNull() & F.col("email_key").isNotNull())
    first_claim = new.groupBy("email_key").agg(F.min("seq").alias("_first_seq"))
    taken = taken_emails(users).withColumn("_taken", F.lit(True))
    with_claims = matched.join(first_claim, "email_key", "left").join(taken, "email_key", "left")
    clash = F.col("user_id").isNull() & F.col("email_key").isNotNull() & (
        F.col("_taken").isNotNull() | (F.col("seq") > F.col("_first_seq"))
    )
    return with_claims.withColumn("email_clash", F.coalesce(clash, F.lit(False))).drop("_first_seq", "_taken")


def provision_actions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """(seq, username, action, user_id, email, role): CREATED, APPROVED,
    UNCHANGED or CONFLICT for each first request."""
    classified = classify_requests(requests, users)
    action = (
        F.when(F.col("user_id").isNotNull() & F.col("flag_set"), F.lit("APPROVED"))
        .when(F.col("user_id").isNotNull(), F.lit("UNCHANGED"))
        .when(F.col("email_clash"), F.lit("CONFLICT"))
        .otherwise(F.lit("CREATED"))
    )
    return classified.select("seq", "username", action.alias("action"), "user_id", "email", "role")


def approve(users: DataFrame, usernames: DataFrame, now: datetime) -> DataFrame:
    """Clear every flag and stamp ``updated_at`` on the listed usernames (a
    single-column frame; repeats are harmless); other rows stay as they are."""
    listed = usernames.select(F.col(usernames.columns[0]).alias("_listed")).distinct()
    joined = users.join(listed, users["username"] == listed["_listed"], "left")
    hit = F.col("_listed").isNotNull()
    changes = {f: F.when(hit, F.lit(False)).otherwise(F.col(f)) for f in FLAGS}
    changes["updated_at"] = F.when(hit, F.lit(now)).otherwise(F.col("updated_at"))
    return joined.withColumns(changes).drop("_listed")


def new_account_rows(requests: DataFrame, first_id: int, now: datetime) -> DataFrame:
    """Account rows for registered requests, approved, with ids after
    ``first_id`` in seq order."""
    rows = requests.select(
        "seq", "username", strip_ws(F.col("email")).alias("email"),
        F.lit(None).cast("string").alias("display_name"), "role",
        *[F.lit(False).alias(f) for f in FLAGS],
    )
    return append_rows(rows, [F.col("seq").asc()], first_id, now).drop("seq")


def delete_by_any_key(users: DataFrame, victims: DataFrame) -> DataFrame:
    """Users rows matching no victim by exact username nor by normalised email.
    Two chained anti-joins, one per key."""
    names = victims.select(strip_ws(F.col("username")).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    emails = victims.select(norm_email(F.col("email")).alias("_e")).filter(F.col("_e").isNotNull()).distinct()
    by_name = users.join(names, users["username"] == names["_v"], "left_anti")
    return by_name.join(emails, norm_email(by_name["email"]) == emails["_e"], "left_anti")


def recreate_plan(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per first request: action REPLACED, CONFLICT or CREATED and the ids of
    the accounts it removes (by username, or by its non-null email)."""
    classified = classify_requests(requests, users)
    action = (
        F.when(F.col("user_id").isNotNull(), F.lit("REPLACED"))
        .when(F.col("email_clash"), F.lit("CONFLICT"))
        .otherwise(F.lit("CREATED"))
    )
    return classified.withColumn("action", action)


def removed_accounts(plan: DataFrame, users: DataFrame) -> DataFrame:
    """(username, removed_id) for every account a REPLACED request deletes."""
    replaced = plan.filter(F.col("action") == "REPLACED")
    by_name = replaced.select("username", F.col("user_id").alias("removed_id"))
    keyed = users.select(F.col("id").alias("removed_id"), norm_email(F.col("email")).alias("email_key")).filter(
        F.col("email_key").isNotNull()
    )
    by_email = replaced.filter(F.col("email_key").isNotNull()).select("username", "email_key").join(
        keyed, "email_key"
    ).select("username", "removed_id")
    return by_name.unionByName(by_email).distinct()


def registration_outcomes(registrations: DataFrame, users: DataFrame, recheck: bool = True) -> DataFrame:
    """Every request with its outcome by its HTTP answer.  With ``recheck`` an error counts as
    recovered if the account exists afterwards."""
    accounts = users.select(F.col("username").alias("_u"), F.lit(True).alias("_exists")).distinct()
    trimmed = registrations.withColumn("_t", strip_ws(F.col("username")))
    joined = trimmed.join(accounts, F.col("_t") == F.col("_u"), "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    code = F.col("status_code")
    outcome = (
        F.when(code.isin(200, 201), F.lit("SUCCESS"))
        .when(code == 409, F.lit("ALREADY_EXISTS"))
        .when(exists & F.lit(recheck), F.lit("RECOVERED"))
        .otherwise(F.lit("FAILED"))
    )
    return joined.select(
        "seq", "username", "status_code", exists.alias("exists"), outcome.alias("outcome"),
        (outcome != F.lit("FAILED")).alias("done"), "role", "email",
    )


def setup_outcomes(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """Per requested username: its requests, how many failed, and what the minimal setup does:
    APPROVED (the account exists), CREATED, ALREADY_EXISTS or FAILED.  ``accepted`` is the
    first request that registered the account."""
    answers = registration_outcomes(registrations, users, recheck=False)
    worked = F.col("outcome") == "SUCCESS"
    grouped = answers.groupBy(strip_ws(F.col("username")).alias("username")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("done")).alias("failed_requests"),
        F.bool_or("exists").alias("exists"), F.bool_or(F.col("outcome") == "ALREADY_EXISTS").alias("refused"),
        F.min(F.when(worked, F.struct("seq", "email", "role"))).alias("accepted"))
    outcome = (F.when(F.col("exists"), "APPROVED").when(F.col("accepted").isNotNull(), "CREATED")
               .when(F.col("refused"), "ALREADY_EXISTS").otherwise("FAILED"))
    return grouped.select("username", "requests", "failed_requests", outcome.alias("outcome"), "accepted")


def outcome_tally(outcomes: DataFrame, by: list[str]) -> DataFrame:
    return outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("done")).alias("succeeded"),
        F.count_if(~F.col("done")).alias("failed"),
    ).withColumn("passed", F.col("failed") == 0)


# Roles a registration request may ask for.
VALID_ROLES = ["STUDENT", "FACULTY", "ADMIN"]
# Exactly one '@' with at least one character on either side.
_EMAIL_SHAPE = r"^[^@]+@[^@]+$"


def validate_registrations(registrations: DataFrame) -> DataFrame:
    """Normalise every request and give the first reason it is refused.

    Reasons, first match: empty_username, bad_email, bad_role, repeat (an
    earlier seq sent the same normalised username, email and role).  A repeat
    is found with a per-triple minimum seq joined back, not a window, so a
    triple sent a million times is pre-aggregated map-side and its join
    partition can be split by adaptive execution.
    """
    norm = registrations.select(
        "seq",
        strip_ws(F.col("username")).alias("username"),
        norm_email(F.col("email")).alias("email"),
        F.upper(strip_ws(F.col("role"))).alias("role"),
    )
    triple = ["username", "email", "role"]
    firsts = norm.filter(F.col("email").isNotNull() & F.col("role").isNotNull()).groupBy(*triple).agg(
        F.min("seq").alias("_first_seq")
    )
    joined = norm.join(firsts, triple, "left")
    reason = (
        F.when(F.coalesce(F.col("username"), F.lit("")) == "", F.lit("empty_username"))
        .when(F.col("email").isNull() | ~F.col("email").rlike(_EMAIL_SHAPE), F.lit("bad_email"))
        .when(~F.coalesce(F.col("role").isin(*VALID_ROLES), F.lit(False)), F.lit("bad_role"))
        .when(F.col("seq") > F.col("_first_seq"), F.lit("repeat"))
    )
    return joined.select(
        "seq", "username", "email", "role", reason.isNull().alias("valid"), reason.alias("reason")
    )


def identity_nodes(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Accounts and requests as graph nodes with their two identity keys.

    Node ids interleave the two id spaces (2 * users.id, 2 * seq + 1), so they
    are unique and stay ``bigint`` for ids below 2^62.
    """
    people = users.select(
        F.lit("user").alias("kind"),
        F.col("id").alias("record_id"),
        (F.col("id") * 2).alias("node"),
        strip_ws(F.col("username")).alias("name_key"),
        norm_email(F.col("email")).alias("email_key"),
    )
    requests = registrations.select(
        F.lit("request").alias("kind"),
        F.col("seq").alias("record_id"),
        (F.col("seq") * 2 + 1).alias("node"),
        strip_ws(F.col("username")).alias("name_key"),
        norm_email(F.col("email")).alias("email_key"),
    )
    return people.unionByName(requests)


def identity_clusters(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Per record: its cluster's smallest account id and seq, and its size."""
    labelled = nodes.select("kind", "record_id", "node").join(components, "node")
    stats = labelled.groupBy("component").agg(
        F.min(F.when(F.col("kind") == "user", F.col("record_id"))).alias("min_user_id"),
        F.min(F.when(F.col("kind") == "request", F.col("record_id"))).alias("min_seq"),
        F.count(F.lit(1)).alias("cluster_size"),
    )
    return labelled.join(stats, "component").select("kind", "record_id", "min_user_id", "min_seq", "cluster_size")
