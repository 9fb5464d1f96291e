"""Scheduling jobs against SQL where it can state them, else against one-by-one versions."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from carrel.operators import scheduling as ops
from carrel.operators import usage
from carrel.operators.audit import suspicious_logins
from carrel.plans import audit
from carrel.plans import scheduling as plans
from carrel.plans.params import AS_OF
from carrel.schemas import TABLES
from carrel.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (plans.availability_over_range, plans.AVAILABILITY_OVER_RANGE_SQL),
    (plans.peak_occupancy, plans.PEAK_OCCUPANCY_SQL),
    (plans.utilisation_by_floor, plans.UTILISATION_BY_FLOOR_SQL),
    (audit.suspicious_logins, audit.SUSPICIOUS_LOGINS_SQL),
]
MIDNIGHT = datetime(2024, 2, 14, tzinfo=timezone.utc)


def hour(n):
    return MIDNIGHT + timedelta(hours=n)


def booking_rows(spark, rows):
    """Bookings from (id, resource_id, created, start, end) in hours after midnight."""
    names = TABLES["bookings"].fieldNames()
    full = [{"id": i, "user_id": 1, "resource_id": r, "created_at": hour(c), "start_time": hour(s), "end_time": hour(e),
             "updated_at": hour(c)} for i, r, c, s, e in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in full], TABLES["bookings"])


def resource_rows(spark, rows):
    """Resources from dictionaries; what they leave out is null."""
    return spark.createDataFrame([tuple(row.get(name) for name in TABLES["resources"].fieldNames()) for row in rows], TABLES["resources"])


def room(number, status="AVAILABLE", **more):
    return {"id": number, "name": f"r{number}", "type": "SEAT", "status": status, "created_at": hour(0), "updated_at": hour(0)} | more


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, tables):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(job(spark, base_dir), base_dir, sql)


def test_longest_gap_with_overlaps_and_bookings_across_both_ends(spark):
    rows = [(1, 1, 0, 0, 10), (2, 1, 0, 9, 11), (3, 1, 0, 13, 14), (4, 1, 0, 16, 30), (5, 2, 0, 0, 40), (6, 4, 0, 10, 11)]
    found = ops.availability_over_range(
        resource_rows(spark, [room(1), room(2), room(3), room(4, "UNAVAILABLE")]), booking_rows(spark, rows), hour(8), hour(20)).collect()
    naive = lambda t: t and t.astimezone(timezone.utc)
    assert {r.id: (r.state, r.bookings, r.free_minutes, naive(r.gap_start), naive(r.gap_end)) for r in found} == {
        1: ("BOOKED", 4, 240.0, hour(11), hour(13)), 2: ("BOOKED", 1, 0.0, None, None),
        3: ("FREE", 0, 720.0, hour(8), hour(20)), 4: ("UNAVAILABLE", 1, 0.0, None, None)}


def test_peak_is_carried_over_midnight(spark):
    rows = [(1, 1, 0, 20, 55), (2, 2, 0, 23, 25), (3, 2, 0, 24, 26), (4, 3, 0, 50, 51)]
    found = ops.peak_occupancy(booking_rows(spark, rows), resource_rows(spark, [room(n) for n in (1, 2, 3)])).orderBy("day").collect()
    assert [(r.peak, r.peak_start.astimezone(timezone.utc), r.peak_minutes) for r in found] == [
        (2, hour(23), 60.0), (2, hour(24), 120.0), (2, hour(50), 60.0)]


def test_utilisation_by_hour_and_resource_adds_up(spark, sf_dir):
    tables = read_table(spark, sf_dir, "bookings"), read_table(spark, sf_dir, "resources")
    sums = {(by, grain): usage.utilisation(*tables, by=by, grain=grain).agg({"occupied_minutes": "sum"}).first()[0]
            for by, grain in [("floor", "day"), ("resource_id", "hour"), ("type", "hour")]}
    assert max(sums.values()) - min(sums.values()) < 1e-3


def one_by_one(rows):
    standing, found = [], {}
    for i, r, c, s, e in sorted(rows, key=lambda row: (row[2], row[0])):
        blockers = [b for b in standing if b[1] == r and b[3] < e and b[4] > s]
        found[i] = (r, not blockers, blockers[0][0] if blockers else None)
        if not blockers:
            standing.append((i, r, c, s, e))
    return found


def test_first_come_first_served_matches_one_by_one(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        start = rng.randrange(0, 240)
        rows.append((i, rng.randrange(4), rng.randrange(50), start, start + rng.choice([1, 1, 2, 3, 8, 30])))
    # A chain in which every booking overlaps the next across midnight, made in this order.
    rows += [(2000 + i, 9, i, 20 * i, 20 * i + 22) for i in range(12)]
    found = ops.resolve_double_bookings(booking_rows(spark, rows)).collect()
    assert {r.id: (r.resource_id, r.stands, r.blocked_by) for r in found} == one_by_one(rows)


def test_busy_resources_are_judged_day_by_day(spark, monkeypatch):
    monkeypatch.setattr(ops, "BUSY", 100)
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        start = rng.randrange(0, 240)
        rows.append((i, min(rng.randrange(20), 5), rng.randrange(50), start, start + rng.choice([1, 1, 2, 3, 8, 30])))
    # A chain in which every booking overlaps the next across midnight, among many short ones.
    rows += [(2000 + i, 9, i, 20 * i, 20 * i + 22) for i in range(6)] + [(3000 + i, 9, 99, 200 + i, 201 + i) for i in range(100)]
    found = ops.resolve_double_bookings(booking_rows(spark, rows)).collect()
    assert {r.id: (r.resource_id, r.stands, r.blocked_by) for r in found} == one_by_one(rows)


def test_a_chain_over_many_days_takes_one_pass(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ops, "work_path", lambda spark, name: str(tmp_path / name))
    rows = [(i, 9, i, 20 * i, 20 * i + 22) for i in range(6)]
    found = ops.resolve_double_bookings(booking_rows(spark, rows)).collect()
    assert {r.id: (r.resource_id, r.stands, r.blocked_by) for r in found} == one_by_one(rows)
    assert not list(tmp_path.glob("*/crossing-*"))


def moved_one_by_one(bookings, resources):
    live = [b for b in bookings if b.created_at <= AS_OF and (b.cancelled_at is None or b.cancelled_at > AS_OF) and b.end_time > b.start_time]
    known, busy, found = {r.id: r for r in resources}, {}, {}
    for b in live:
        busy.setdefault(b.resource_id, []).append((b.start_time, b.end_time))
    for b in sorted(live, key=lambda b: (b.created_at, b.id)):
        old = known.get(b.resource_id)
        if b.start_time < AS_OF or old is None or old.status != "UNAVAILABLE":
            continue
        fits = []
        for r in resources:
            free = all(s >= b.end_time or e <= b.start_time for s, e in busy.get(r.id, []))
            if r.status == "AVAILABLE" and (r.type, r.floor) == (old.type, old.floor) and (r.capacity or 0) >= (old.capacity or 0) and free:
                places = [old.location_x, old.location_y, r.location_x, r.location_y]
                far = None if None in places else round(abs(places[0] - places[2]) + abs(places[1] - places[3]) + 1e-9, 1)
                fits.append((far is None, far or 0, r.id, far))
        best = min(fits, default=(None, None, None, None))
        found[b.id] = (b.resource_id, best[2], best[3])
        busy.setdefault(best[2], []).append((b.start_time, b.end_time))
    return found


def test_moves_match_one_by_one(spark, sf_dir):
    utc = lambda rows: [row.asDict() | {k: v.astimezone(timezone.utc) for k, v in row.asDict().items() if isinstance(v, datetime)} for row in rows]
    row = lambda values: type("Row", (), values)
    bookings, resources = ([row(r) for r in utc(read_table(spark, sf_dir, name).collect())] for name in ("bookings", "resources"))
    found = plans.relocate_bookings(spark, sf_dir).collect()
    assert {r.booking_id: tuple(r)[1:] for r in found} == moved_one_by_one(bookings, resources) and found


def test_series_of_failed_logins_over_many_days(spark):
    # Made-up logins: eleven failed ones on eleven days, then one that works.
    rows = [(i, "a", "LOGIN", i == 11, hour(24 * i), f"10.0.0.{i % 2}") for i in range(12)]
    rows += [(20 + i, "b", "LOGIN", i == 2, hour(i), None) for i in range(3)] + [(30, "a", "VIEW", True, hour(30), None)]
    logs = spark.createDataFrame(rows, "id long, username string, action_type string, success boolean, timestamp timestamp, client_ip string")
    assert [(r.id, r.failures, r.addresses, r.new_address) for r in suspicious_logins(logs).collect()] == [(11, 11, 2, False)]
