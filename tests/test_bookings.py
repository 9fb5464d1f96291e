import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carrel.operators import usage
from carrel.plans import bookings as plans
from carrel.sources.tables import read_table
from tests.oracle import assert_same, duck_rows

CASES = [
    (plans.booking_state, plans.BOOKING_STATE_SQL),
    (plans.availability, plans.AVAILABILITY_SQL),
    (plans.usage_statistics, plans.USAGE_STATISTICS_SQL),
    (plans.top_resources_by_minutes, plans.TOP_RESOURCES_BY_MINUTES_SQL),
    (plans.dedupe_booking_events, plans.DEDUPE_BOOKING_EVENTS_SQL),
    (plans.reconcile_booking_state, plans.RECONCILE_BOOKING_STATE_SQL),
    (plans.late_event_report, plans.LATE_EVENT_REPORT_SQL),
    (plans.double_bookings, plans.DOUBLE_BOOKINGS_SQL),
    (plans.user_booking_summary, plans.USER_BOOKING_SUMMARY_SQL),
    (plans.referential_integrity, plans.REFERENTIAL_INTEGRITY_SQL),
]


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql):
    assert_same(job(spark, odd_dir()), odd_dir(), sql)


def test_build_usage_statistics_rerun_replaces_days(spark, sf_dir, tmp_path):
    path = str(tmp_path / "usage")
    first = plans.build_usage_statistics(spark, sf_dir, path)
    assert_same(first, sf_dir, plans.BUILD_USAGE_STATISTICS_SQL)
    first_count = first.count()
    again = plans.build_usage_statistics(spark, sf_dir, path)
    assert again.count() == first_count
    assert again.groupBy("resource_id", "hour").count().filter("count > 1").count() == 0
    assert again.filter((F.col("occupied_minutes") <= 0) | (F.col("occupied_minutes") > 60)).count() == 0


def test_approx_distinct_bookers_within_five_percent(spark, sf_dir):
    est = {r["resource_id"]: r["est_users"] for r in plans.approx_distinct_bookers(spark, sf_dir).collect()}
    _, exact = duck_rows(sf_dir, "SELECT resource_id, count(DISTINCT user_id) FROM bookings GROUP BY resource_id")
    assert set(est) == {r for r, _ in exact}
    for rid, n in exact:
        assert abs(est[rid] - n) <= 0.05 * n


def test_duration_quantiles_rank_within_one_percent(spark, sf_dir):
    got = {r["type"]: r for r in plans.booking_duration_quantiles(spark, sf_dir).collect()}
    _, rows = duck_rows(sf_dir, """
        SELECT r.type, list((epoch_us(b.end_time) - epoch_us(b.start_time)) / 60000000.0) FROM bookings b
        JOIN resources r ON r.id = b.resource_id WHERE b.cancelled_at IS NULL AND b.end_time > b.start_time
        GROUP BY r.type""")
    assert set(got) == {t for t, _ in rows}
    for rtype, values in rows:
        values = sorted(values)
        n = len(values)
        assert got[rtype]["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[rtype][name]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (rtype, name, v)


def test_double_bookings_edges(spark):
    from datetime import datetime

    from carrel.operators.bookings import double_bookings

    t = lambda h, m=0: datetime(2024, 1, 1, h, m)
    rows = [
        (1, 7, t(9), t(10), None),      # back-to-back with 2: no overlap
        (2, 7, t(10), t(11), None),
        (3, 7, t(10), t(11), None),     # identical to 2: overlaps
        (4, 7, t(10, 30), t(13), None),  # spans several hours
        (5, 7, t(12), t(12, 30), t(8)),  # cancelled: ignored
        (6, 8, t(10), t(11), None),     # other resource
    ]
    df = spark.createDataFrame(rows, "id long, resource_id long, start_time timestamp, end_time timestamp, cancelled_at timestamp")
    got = sorted(tuple(r) for r in double_bookings(df).collect())
    assert got == [(7, 2, 3, 60), (7, 2, 4, 30), (7, 3, 4, 30)]


def test_double_bookings_long_and_tied_intervals_match_brute_force(spark):
    from datetime import datetime, timedelta, timezone

    from carrel.operators.bookings import double_bookings

    t0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
    spans = [
        (1, 0, 72 * 60),   # three days
        (2, 60, 90),
        (3, 60, 120),      # same start as 2
        (4, 120, 180),     # touches 3 end-to-start: no overlap
        (5, 30 * 60, 31 * 60),
        (6, 80 * 60, 81 * 60),  # after booking 1 ends
    ]
    rows = [
        (i, 7, 1, t0 + timedelta(minutes=s), t0 + timedelta(minutes=e), None, None, t0, t0)
        for i, s, e in spans
    ]
    df = spark.createDataFrame(
        rows,
        "id long, user_id long, resource_id long, start_time timestamp, end_time timestamp, "
        "cancelled_at timestamp, checked_in_at timestamp, created_at timestamp, updated_at timestamp",
    )
    got = sorted(tuple(r) for r in double_bookings(df).select("first_id", "second_id", "overlap_minutes").collect())
    expected = sorted(
        (a, b, min(ea, eb) - max(sa, sb))
        for a, sa, ea in spans for b, sb, eb in spans
        if a < b and sa < eb and sb < ea
    )
    assert got == expected


def test_refresh_rewrites_changed_days_only_and_equals_a_new_table(spark, sf_dir, tmp_path):
    path = str(tmp_path / "usage")
    bookings, resources = read_table(spark, sf_dir, "bookings"), read_table(spark, sf_dir, "resources")
    after = usage.known_bookings(bookings, plans.AS_OF + timedelta(days=7))
    report = {r.day: r for r in plans.refresh_usage_statistics(spark, sf_dir, path).collect()}
    table = lambda: {(r.resource_id, r.hour): (r.day, r.bookings, r.users, round(r.occupied_minutes, 6)) for r in spark.read.parquet(path).collect()}
    new = {(r.resource_id, r.hour): (r.day, r.bookings, r.users, round(r.occupied_minutes, 6)) for r in usage.hourly_usage(after, resources).collect()}
    assert table() == new and report
    written = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}
    files = written()
    assert plans.refresh_usage(spark, path, after, after, resources).count() == 0 and written() == files
    # Back to a state without any booking of one day, which empties that day.
    day = min(report)
    fewer = after.where((F.to_date("start_time") != day) & (F.to_date("end_time") != day))
    changed = plans.refresh_usage(spark, path, after, fewer, resources).collect()
    assert spark.read.parquet(path).where(F.col("day") == day).count() == 0
    days = {f"day={r.day}" for r in changed}
    assert {f for f in files if not any(d in f for d in days)} == {f for f in written() if not any(d in f for d in days)}
