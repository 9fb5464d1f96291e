import math
import os

import duckdb
import pandas as pd
import pytest

from carrel.operators import forecasts as ops
from carrel.plans import forecasts as plans
from carrel.plans.params import AS_OF
from carrel.plans.policies import resolved_bookings

HOUR = 3_600_000_000
WEEK = 168 * HOUR


def table_sets():
    return [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.01", "odd")]


@pytest.mark.parametrize("sf_dir", table_sets(), ids=["sf0.01", "odd"])
def test_demand_forecast_matches_brute_force(spark, sf_dir):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT r.type, epoch_us(b.start_time) AS s FROM '{os.path.join(sf_dir, "bookings.parquet")}' b
        JOIN '{os.path.join(sf_dir, "resources.parquet")}' r ON r.id = b.resource_id
    """).fetchall()
    types = {t for (t,) in con.execute(f"SELECT DISTINCT type FROM '{os.path.join(sf_dir, 'resources.parquet')}'").fetchall()}
    latest, first = con.execute(
        f"SELECT max(epoch_us(created_at)), min(epoch_us(start_time)) FROM '{os.path.join(sf_dir, 'bookings.parquet')}'"
    ).fetchone()
    origin = latest - latest % HOUR + HOUR
    counts = {}
    for t, s in rows:
        counts[(t, s - s % HOUR)] = counts.get((t, s - s % HOUR), 0) + 1
    weights = [plans.FORECAST_DECAY ** k for k in range((origin - first) // WEEK)]
    expected = {}
    for t in types:
        for slot in range(168):
            total = sum(w * counts.get((t, origin - (k + 1) * WEEK + slot * HOUR), 0) for k, w in enumerate(weights))
            expected[(t, origin + slot * HOUR)] = total / sum(weights)
    got = {
        (r["type"], int(pd.Timestamp(r["hour"]).value // 1000)): r["forecast_bookings"]
        for r in plans.booking_demand_forecast(spark, sf_dir).collect()
    }
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in expected)
    assert sum(expected.values()) > 0


@pytest.mark.parametrize("sf_dir", table_sets(), ids=["sf0.01", "odd"])
def test_no_show_risk_matches_brute_force(spark, sf_dir):
    strength = plans.RISK_PRIOR_STRENGTH
    resolved = resolved_bookings(spark, sf_dir).select(
        "id", "user_id", "role", "created_at", "start_time", "cancelled_at", "checked_in_at", "grace_period_minutes"
    ).toPandas()
    as_of = pd.Timestamp(AS_OF).tz_localize(None)
    live = resolved["cancelled_at"].isna() | (resolved["cancelled_at"] > as_of)
    deadline = resolved["start_time"] + pd.to_timedelta(resolved["grace_period_minutes"], unit="m")
    settled = resolved[live & (deadline < as_of)].copy()
    sd = deadline[live & (deadline < as_of)]
    settled["miss"] = (settled["checked_in_at"].isna() | (settled["checked_in_at"] > sd)).astype(int)
    settled["hour"] = settled["start_time"].dt.hour
    base = settled["miss"].mean()

    def smooth(k, n, prior):
        return (k + strength * prior) / (n + strength)

    no_role = "<none>"
    settled["role"] = settled["role"].fillna(no_role)
    role_rate = {r: smooth(g["miss"].sum(), len(g), base) for r, g in settled.groupby("role")}
    hour_rate = {h: smooth(g["miss"].sum(), len(g), base) for h, g in settled.groupby("hour")}
    user = {u: (len(g), g["miss"].sum()) for u, g in settled.groupby("user_id")}
    upcoming = resolved[live & (resolved["created_at"] <= as_of) & (resolved["start_time"] > as_of)]
    expected = {}
    for row in upcoming.itertuples():
        n, k = user.get(row.user_id, (0, 0))
        prior = role_rate.get(row.role if isinstance(row.role, str) else no_role, base)
        rate = smooth(k, n, prior) * hour_rate.get(row.start_time.hour, base) / base
        expected[row.id] = min(max(rate, 0.0), 1.0)
    got = {r["booking_id"]: r["risk"] for r in plans.no_show_risk(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    bad = [(b, got[b], expected[b]) for b in expected if not math.isclose(got[b], expected[b], rel_tol=1e-9, abs_tol=1e-12)]
    assert not bad, (len(bad), bad[:5])


def test_new_user_gets_role_rate(spark):
    rows = [
        (1, 10, "STUDENT", "2024-01-01 10:00:00", None, None, 15),
        (2, 11, "STUDENT", "2024-01-02 10:00:00", None, "2024-01-02 10:05:00", 15),
        (3, 12, "STUDENT", "2024-03-01 10:00:00", None, None, 15),
        (4, 12, "STUDENT", "2024-03-02 10:00:00", None, None, 15),  # made after the reference instant
    ]
    df = spark.createDataFrame(
        rows, "id long, user_id long, role string, start_time string, cancelled_at string, checked_in_at string, "
              "grace_period_minutes int",
    ).selectExpr("id", "user_id", "role", "CAST(start_time AS timestamp) AS start_time",
                 "CAST(cancelled_at AS timestamp) AS cancelled_at", "CAST(checked_in_at AS timestamp) AS checked_in_at",
                 "grace_period_minutes",
                 "CASE WHEN id = 4 THEN TIMESTAMP '2024-02-20 10:00:00' ELSE TIMESTAMP '2024-01-01 09:00:00' END AS created_at")
    (row,) = ops.no_show_risk(df, AS_OF, 20.0).collect()
    assert row["booking_id"] == 3 and row["past_bookings"] == 0
    assert math.isclose(row["risk"], 0.5)


def test_forecast_keeps_resources_without_type(spark):
    resources = spark.createDataFrame([(1, None), (2, "SEAT")], "id long, type string")
    t = pd.Timestamp("2024-03-04 10:00:00")
    bookings = spark.createDataFrame(
        [(1, t.to_pydatetime()), (2, (t + pd.Timedelta(hours=1)).to_pydatetime())],
        "resource_id long, start_time timestamp",
    )
    starts = ops.hourly_starts(bookings, resources)
    bookings = bookings.selectExpr("*", "start_time AS created_at")
    rows = ops.seasonal_forecast(starts, resources, ops.forecast_span(bookings)[0], 1, 0.5).collect()
    demand = {r["type"]: sum(x["forecast_bookings"] for x in rows if x["type"] == r["type"]) for r in rows}
    assert demand == {None: 1.0, "SEAT": 1.0}


def test_forecast_of_a_known_week(spark, sf_dir):
    from pyspark.sql import functions as F

    from carrel.sources.tables import read_table

    bookings, resources = (read_table(spark, sf_dir, name) for name in ("bookings", "resources"))
    cut = F.lit("2024-03-18 00:00:00").cast("timestamp")
    origin, weeks = ops.forecast_span(bookings.where(F.col("created_at") < cut))
    starts = ops.hourly_starts(bookings, resources)
    week = F.col("hour_us").between(origin, origin + WEEK - 1)
    actual = starts.where(week).agg(F.sum("bookings")).first()[0]
    earlier = ops.hourly_starts(bookings.where(F.col("created_at") < cut), resources)
    expected = ops.seasonal_forecast(earlier, resources, origin, weeks, plans.FORECAST_DECAY)
    assert expected.agg(F.sum("forecast_bookings")).first()[0] == pytest.approx(actual, rel=0.2)
    assert ops.forecast_span(bookings.limit(0)) == (0, 0)
