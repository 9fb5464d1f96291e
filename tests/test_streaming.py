from datetime import datetime, timedelta, timezone

from carrel import schemas
from carrel.streaming import feed
from carrel.streaming.sinks import append_new_keys, run_to_end

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def write_part(spark, folder, rows):
    """Append made-up feed rows as one file: (event_id, booking_id, kind, hour, start, end)."""
    full = [
        (e, b, k, at(h), at(h), 7, 70 + b, at(s), at(e_), "web")
        for e, b, k, h, s, e_ in rows
    ]
    spark.createDataFrame(full, schemas.BOOKING_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, start):
    stream = spark.readStream.schema(schemas.BOOKING_EVENTS).option("maxFilesPerTrigger", 1).parquet(folder)
    run_to_end(start(stream))


def test_intervals_survive_restart_and_late_cancels(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    start = lambda s: feed.start_availability(s, sink, ckpt)
    write_part(spark, folder, [
        (1, 1, "CREATE", 0, 100, 102),
        (2, 2, "CANCEL", 1, 100, 101),  # cancel before its create
        (3, 3, "CREATE", 1, 50, 50),    # empty interval, never reserved
        (4, 4, "CREATE", 1, 5, 6),      # ends long before the feed does
    ])
    run(spark, folder, start)
    write_part(spark, folder, [
        (5, 2, "CREATE", 2, 100, 101),
        (1, 1, "CREATE", 2, 100, 102),  # redelivery
        (6, 5, "CREATE", 3, 120, 130),
        (7, 5, "CANCEL", 400, 120, 130),
        (8, 6, "CREATE", 400, 500, 510),
    ])
    run(spark, folder, start)
    got = {r["booking_id"]: (r["resource_id"], r["start_time"].hour) for r in feed.availability_table(
        spark, sink, at(400)).collect()}
    assert got == {6: (76, at(500).hour)}


def test_availability_takes_events_however_late(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    start = lambda s: feed.start_availability(s, sink, ckpt)
    write_part(spark, folder, [(1, 1, "CREATE", 0, 900, 902), (2, 9, "CREATE", 400, 900, 901)])
    run(spark, folder, start)
    # Sixteen days after they happened: a cancel and a create.
    write_part(spark, folder, [(3, 1, "CANCEL", 2, 900, 902), (4, 3, "CREATE", 3, 910, 911)])
    run(spark, folder, start)
    assert {r["booking_id"] for r in feed.availability_table(spark, sink, at(400)).collect()} == {3, 9}


def test_only_changes_are_written_and_ended_bookings_are_forgotten(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    start = lambda s: feed.start_availability(s, sink, ckpt)
    batches = [
        [(1, 1, "CREATE", 0, 10, 12), (2, 2, "CREATE", 0, 50, 52)],
        [(2, 2, "CREATE", 0, 50, 52), (3, 3, "CREATE", 20, 60, 61), (4, 2, "CHECK_IN", 20, 50, 52)],
        [(5, 3, "CANCEL", 21, 60, 61)],
    ]
    for rows in batches:
        write_part(spark, folder, rows)
        run(spark, folder, start)
    changes = sorted((r.batch_id, r.booking_id, r.reserved is not None) for r in feed.availability_changes(spark, sink).collect())
    assert changes == [(0, 1, True), (0, 2, True), (1, 3, True), (2, 3, False)]
    # Booking 1 ended before the second batch did.
    kept = spark.read.parquet(f"{sink}/reservations/turn=0").where("booking_id is not null")
    assert {r.booking_id for r in kept.collect()} == {2, 3}


def test_notifications_once_per_event_across_restart(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # A made-up account for the test.
    users = spark.createDataFrame([(7, "ann", "ann@example.org")], "id bigint, username string, email string")
    start = lambda s: feed.start_notifications(s, users, sink, ckpt)
    write_part(spark, folder, [(1, 1, "CREATE", 0, 1, 2), (2, 1, "CHECK_IN", 1, 1, 2)])
    run(spark, folder, start)
    write_part(spark, folder, [(1, 1, "CREATE", 5, 1, 2), (3, 1, "CANCEL", 6, 1, 2)])
    run(spark, folder, start)
    rows = sorted((r["notification_id"], r["message"], r["username"]) for r in feed.notifications_table(
        spark, sink).collect())
    assert rows == [(1, "Booking 1 created", "ann"), (3, "Booking 1 cancelled", "ann")]
    assert {r["kind"] for r in spark.read.parquet(sink).collect()} == {"CREATE", "CANCEL"}


def test_only_rows_with_new_keys_are_completed(spark, tmp_path):
    sink, completed = str(tmp_path / "sink"), []

    def complete(new):
        completed.append(sorted((r["id"] or 0, r["n"]) for r in new.collect()))
        return new

    batches = [
        [(1, 5), (1, 4), (2, 7), (None, 3)],
        [(2, 1), (3_000_000, 2), (None, 9), (None, 8)],  # rows without a key are new in every batch
        [(1, 1), (3_000_000, 1)],                        # nothing new
    ]
    for batch_id in (0, 1, 1, 2):  # the second batch is repeated, as after a restart
        rows = spark.createDataFrame(batches[batch_id], "id long, n long")
        append_new_keys(spark, rows, batch_id, sink, "id", ["n"], complete)
    again = [(0, 8), (3_000_000, 2)]
    assert completed == [[(0, 3), (1, 4), (2, 7)], again, again, []]
    rows = spark.read.parquet(sink).select("id", "n").collect()
    assert sorted((r["id"] or 0, r["n"]) for r in rows) == [(0, 3), (0, 8), (1, 4), (2, 7), (3_000_000, 2)]


def test_notification_of_an_account_listed_twice_or_unknown(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Made-up accounts and events for the test.
    users = spark.createDataFrame([(7, "bob", "a@example.org"), (7, "ann", "b@example.org"), (7, "ann", "b@example.org")],
                                  "id bigint, username string, email string")
    rows = [(1, 1, "CREATE", at(0), at(0), 7, 71, at(1), at(2), "web"), (2, 2, "CREATE", at(0), at(0), 8, 71, at(1), at(2), "web"),
            # Two copies of one event: the check-in arrived first.
            (3, 3, "CREATE", at(0), at(2), 7, 71, at(1), at(2), "web"), (3, 3, "CHECK_IN", at(0), at(1), 7, 71, at(1), at(2), "web")]
    spark.createDataFrame(rows, schemas.BOOKING_EVENTS).coalesce(1).write.parquet(folder)
    run(spark, folder, lambda s: feed.start_notifications(s, users, sink, ckpt))
    got = feed.notifications_table(spark, sink).collect()
    assert sorted((r["notification_id"], r["username"], r["email"]) for r in got) == [(1, "ann", "b@example.org"), (2, None, None)]


def test_audit_landing_quarantines_and_lands_each_id_once(spark, tmp_path):
    from carrel.streaming import audit

    folder = str(tmp_path / "queue")
    landed, quarantine, ckpt = str(tmp_path / "landed"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")

    def write_messages(rows):
        # Made-up queue messages for the test; some bodies are broken on purpose.
        full = [(tag, "audit.create", False, at(tag), body) for tag, body in rows]
        spark.createDataFrame(full, schemas.AUDIT_QUEUE).coalesce(1).write.mode("append").parquet(folder)

    def run_once():
        stream = spark.readStream.schema(schemas.AUDIT_QUEUE).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(audit.start_landing(stream, landed, quarantine, ckpt))

    write_messages([
        (1, '{"id": 10, "username": "ann", "actionType": "LOGIN", "success": true,'
            ' "timestamp": "2024-03-01T10:00:00+01:00"}'),
        (2, '{"id": 11, "username": "bob"'),
        (3, ""),
        (4, '{"id": "12", "username": "cy"}'),
        (5, '[{"id": 13}]'),
    ])
    run_once()
    write_messages([
        (6, '{"id": 10, "username": "ann", "actionType": "LOGIN", "success": true,'
            ' "timestamp": "2024-03-01T10:00:00+01:00"}'),
        (7, '{"id": 14, "timestamp": "not a time"}'),
    ])
    run_once()
    rows = {r["id"]: r for r in audit.audit_table(spark, landed).collect()}
    assert sorted(rows) == [10, 14]
    assert rows[10]["action_type"] == "LOGIN" and rows[10]["success"] is True
    assert rows[10]["timestamp"].replace(tzinfo=timezone.utc) == datetime(2024, 3, 1, 9, tzinfo=timezone.utc)
    assert rows[14]["timestamp"] is None and rows[14]["username"] is None
    assert sorted(r["delivery_tag"] for r in audit.quarantine_table(spark, quarantine).collect()) == [2, 3, 4, 5]


def test_usage_counts_survive_restart_and_late_events(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    resources = spark.createDataFrame([(71, "SEAT"), (72, "STUDY_ROOM")], "id long, type string")
    start = lambda s: feed.start_usage(s, resources, sink, ckpt)
    # resource_id is 70 + booking_id in the made-up rows.
    write_part(spark, folder, [
        (1, 1, "CREATE", 0, 10, 11),
        (2, 2, "CREATE", 0, 10, 11),
        (3, 1, "CHECK_IN", 0, 10, 11),
        (4, 3, "CREATE", 1, 10, 11),  # resource 73 has no type
    ])
    run(spark, folder, start)
    write_part(spark, folder, [
        (1, 1, "CREATE", 0, 10, 11),   # redelivery after the restart
        (5, 2, "CANCEL", 100, 10, 11),
    ])
    run(spark, folder, start)
    # A cancel that happened in hour 0 but arrives four days later.
    late = [(6, 1, "CANCEL", at(0), at(100), 7, 71, at(10), at(11), "web")]
    spark.createDataFrame(late, schemas.BOOKING_EVENTS).coalesce(1).write.mode("append").parquet(folder)
    run(spark, folder, start)
    got = sorted(
        (r["window_start"].hour, r["window_start"].day, r["type"], r["creates"], r["cancels"])
        for r in feed.usage_table(spark, sink).collect()
    )
    assert got == sorted([
        (0, 1, "SEAT", 1, 1),
        (0, 1, "STUDY_ROOM", 1, 0),
        (1, 1, None, 1, 0),
        (at(100).hour, at(100).day, "STUDY_ROOM", 0, 1),
    ])
