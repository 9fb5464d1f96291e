"""Audit trail operators: newest rows, daily activity, heavy writers, and
audit rows derived from booking actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.sweeps import chunked_running_sum
from carrel.functions.time import micros, utc_date
from carrel.operators.relational import top_n

AUDIT_COLUMNS = ["id", "username", "action_type", "resource_type", "description", "success", "timestamp"]


def recent_audit(audit: DataFrame, k: int = 10) -> DataFrame:
    """The k newest rows: timestamp descending with nulls first, ties by larger id."""
    order = [F.col("timestamp").desc_nulls_first(), F.col("id").desc()]
    ranked = top_n(audit.select(*AUDIT_COLUMNS), order, k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *AUDIT_COLUMNS)


def audit_activity_daily(audit: DataFrame) -> DataFrame:
    """Per UTC day, account and action: actions, failures, unknown outcomes."""
    rows = audit.filter(F.col("timestamp").isNotNull())
    return rows.groupBy(
        utc_date(F.col("timestamp")).alias("day"), "username", "action_type"
    ).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"),
        F.count_if(F.col("success").isNull()).alias("unknown"),
    )


def heavy_hitters(df: DataFrame, key: str, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Keys holding more than ``min_share`` of all rows, with their row counts.

    Counts are exact: a hash aggregate combines on every partition before the
    shuffle, so one key holding a large share of the rows costs no more than
    any other key, and the exact count is within any approximation bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    if total_rows <= 0:
        return counts.limit(0).withColumn("share", F.lit(0.0))
    return (
        counts.filter(F.col("est_rows") > F.lit(min_share * total_rows))
        .withColumn("share", F.col("est_rows") / F.lit(float(total_rows)))
    )


def derive_audit(events: DataFrame, users: DataFrame) -> DataFrame:
    """Audit rows for booking actions, one per distinct event id.

    ``events`` must already hold one row per event id.
    """
    accounts = users.select(F.col("id").alias("_uid"), F.col("username"))
    joined = events.join(accounts, events["user_id"] == accounts["_uid"], "left")
    return joined.select(
        F.col("event_id").alias("id"),
        F.col("username"),
        F.col("kind").alias("action_type"),
        F.lit("BOOKING").alias("resource_type"),
        F.concat(
            F.lit("booking "), F.col("booking_id").cast("string"),
            F.lit(" on resource "), F.col("resource_id").cast("string"),
        ).alias("description"),
        F.lit(True).alias("success"),
        F.col("event_time").alias("timestamp"),
    )


def suspicious_logins(audit: DataFrame, least_failures: int = 3) -> DataFrame:
    """Successful logins directly after at least so many failed ones of the same account.

    A series is the failed logins between two successful ones, however long it took.  Its
    number is the count of successful logins before it; that running count is made day by
    day, so an account that logs in all the time is spread over many tasks.
    """
    logins = audit.where("action_type = 'LOGIN' and timestamp is not null and success is not null").select(
        "id", "username", "client_ip", "timestamp", F.col("success").cast("int").alias("worked"), micros("timestamp").alias("at"))
    counted = chunked_running_sum(logins, ["username"], "at", [F.col("id")], "worked", "so_far")
    failed = F.col("worked") == 0
    # First by address, so that the success can be compared with the addresses of its series.
    by_address = counted.groupBy("username", (F.col("so_far") - F.col("worked")).alias("series"), "client_ip").agg(
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("timestamp"))).alias("first_failure_at"),
        F.max(F.when(~failed, F.struct("id", "timestamp"))).alias("login"))
    login = F.max(F.when(F.col("login").isNotNull(), F.struct(
        "login.id", "login.timestamp", F.when(F.col("client_ip").isNotNull(), F.col("failures") == 0).alias("new_address"))))
    series = by_address.groupBy("username", "series").agg(
        login.alias("login"), F.sum("failures").alias("failures"), F.min("first_failure_at").alias("first_failure_at"),
        F.count_if((F.col("failures") > 0) & F.col("client_ip").isNotNull()).alias("addresses"))
    return series.where(F.col("login").isNotNull() & (F.col("failures") >= least_failures)).select(
        "login.id", "username", F.col("login.timestamp").alias("logged_in_at"), "failures", "first_failure_at", "addresses",
        "login.new_address")
