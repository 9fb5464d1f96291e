from datetime import datetime, timezone

from carrel import schemas
from carrel.plans.feed import merge_event_batch, read_events_table


def ts(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


def utc(value):
    """Collected timestamps are naive UTC (the session zone is UTC)."""
    return value.replace(tzinfo=timezone.utc)


def events(spark, rows):
    full = [(e, 1, k, t, i, 1, 1, ts(20), ts(20, 1), "web") for e, k, t, i in rows]
    return spark.createDataFrame(full, schemas.BOOKING_EVENTS)


def test_merge_keeps_first_arrival_and_reruns_change_nothing(spark, tmp_path):
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    first = events(spark, [(1, "CREATE", ts(1), ts(1, 5)), (2, "CANCEL", ts(2), ts(2, 5)), (3, "create", ts(2), ts(2))])
    counts = merge_event_batch(spark, table, quarantine, first, "a")
    assert counts["loadable"] == 2 and counts["rejected"] == 1
    # Event 1 again, arriving earlier and stamped a day later; event 2 redelivered later.
    second = events(spark, [(1, "CREATE", ts(3), ts(1, 1)), (2, "CANCEL", ts(2), ts(4)), (4, "CHECK_IN", ts(3), ts(3))])
    assert merge_event_batch(spark, table, quarantine, second, "b")["rewritten"] > 0
    rows = read_events_table(spark, table).collect()
    got = {r["event_id"]: (utc(r["event_time"]), utc(r["ingested_at"]), r["day"]) for r in rows}
    assert got == {
        1: (ts(3), ts(1, 1), ts(3).date()),
        2: (ts(2), ts(2, 5), ts(2).date()),
        4: (ts(3), ts(3), ts(3).date()),
    }
    # Day 1 held only the superseded copy of event 1 and is now empty.
    assert read_events_table(spark, table).filter("day = DATE'2024-03-01'").count() == 0
    assert merge_event_batch(spark, table, quarantine, second, "b")["rewritten"] == 0
    assert read_events_table(spark, table).count() == 3
    bad = spark.read.parquet(quarantine).collect()
    assert [(r["event_id"], r["reason"]) for r in bad] == [(3, "unknown_kind")]


def test_merge_leaves_days_alone_whose_events_are_stored(spark, tmp_path):
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    files = lambda: {day: sorted(f.name for f in (tmp_path / "events" / f"day=2024-03-0{day}").glob("*.parquet")) for day in (1, 2)}
    first = [(1, "CREATE", ts(1), ts(1)), (2, "CREATE", ts(2), ts(2))]
    merge_event_batch(spark, table, quarantine, events(spark, first), "a")
    before = files()
    # Both events again, and a new one on the second day.
    counts = merge_event_batch(spark, table, quarantine, events(spark, [*first, (3, "CANCEL", ts(2), ts(3))]), "b")
    after = files()
    assert counts == {"loadable": 3, "rejected": 0, "rewritten": 2}
    assert before[1] == after[1] and before[2] != after[2]
    assert sorted(r["event_id"] for r in read_events_table(spark, table).collect()) == [1, 2, 3]
    assert spark.read.parquet(quarantine).count() == 0


def test_merge_keeps_one_copy_of_repeated_events_and_of_those_without_id(spark, tmp_path):
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    late, early = (None, "CREATE", ts(1), ts(4)), (None, "CREATE", ts(2), ts(3))
    twice = (5, "CREATE", ts(1), ts(1))
    assert merge_event_batch(spark, table, quarantine, events(spark, []), "none")["rewritten"] == 0
    merge_event_batch(spark, table, quarantine, events(spark, [late, twice, twice]), "a")
    merge_event_batch(spark, table, quarantine, events(spark, [early, twice, twice]), "b")
    merge_event_batch(spark, table, quarantine, events(spark, [early, twice, twice]), "b")
    rows = sorted((r["event_id"] or 0, utc(r["event_time"])) for r in read_events_table(spark, table).collect())
    assert rows == [(0, ts(2)), (5, ts(1))]
