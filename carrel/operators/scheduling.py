"""Free time, peaks and conflicts of booked resources.

Times are epoch microseconds inside the operators.  Work is divided by resource and
stretch of time, so a resource that is booked all the time is spread over many tasks.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.sweeps import merge_intervals
from carrel.functions.time import MICROS_PER_DAY, floor_micros, micros, utc_date
from carrel.operators.bookings import active_bookings
from carrel.operators.usage import hourly_pieces, known_active, to_minutes
from carrel.session import work_path

# Resources with more active bookings than this are judged day by day, to spread their work.
BUSY = 100_000


def occupied_stretches(active: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, hour_us, piece_start, piece_end): when bookings occupy a resource, overlaps
    merged, cut at full hours."""
    return merge_intervals(hourly_pieces(active), [*keys, "hour_us"], "piece_start", "piece_end")


def availability_over_range(resources: DataFrame, bookings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per resource of the catalogue, for the half-open range from start to end: its
    bookings, UNAVAILABLE, BOOKED or FREE, its free minutes and its longest free stretch
    (the earliest of equally long ones)."""
    first, last = micros(F.lit(start)), micros(F.lit(end))
    inside = active_bookings(bookings).where((F.col("start_time") < F.lit(end)) & (F.col("end_time") > F.lit(start)))
    inside = inside.select("id", "resource_id", F.greatest("start_time", F.lit(start)).alias("start_time"),
                           F.least("end_time", F.lit(end)).alias("end_time"))
    counts = inside.groupBy("resource_id").agg(F.count("id").alias("bookings"))
    taken = occupied_stretches(inside, ["resource_id"]).select("resource_id", "piece_start", "piece_end")
    # The end of the range closes the last free stretch, or the only one.
    closing = resources.select(F.col("id").alias("resource_id"), last.alias("piece_start"), last.alias("piece_end")).distinct()
    order = Window.partitionBy("resource_id").orderBy("piece_start", "piece_end")
    gaps = taken.unionByName(closing).select(
        "resource_id", F.coalesce(F.lag("piece_end").over(order), first).alias("from"), F.col("piece_start").alias("to"))
    length = F.col("to") - F.col("from")
    free = gaps.where(length > 0).groupBy("resource_id").agg(
        to_minutes(F.sum(length)).alias("free_minutes"), F.min(F.struct((-length).alias("less"), "from", "to")).alias("gap"))
    closed = F.col("status") == "UNAVAILABLE"
    n_bookings = F.coalesce("bookings", F.lit(0)).cast("long")
    state = F.when(closed, "UNAVAILABLE").when(n_bookings > 0, "BOOKED").otherwise("FREE")
    joined = resources.select(F.col("id").alias("resource_id"), "status").join(counts, "resource_id", "left").join(
        free, "resource_id", "left")
    return joined.select(
        F.col("resource_id").alias("id"), state.alias("state"), n_bookings.alias("bookings"),
        F.when(closed | F.col("free_minutes").isNull(), 0.0).otherwise(F.col("free_minutes")).alias("free_minutes"),
        F.when(~closed, F.timestamp_micros("gap.from")).alias("gap_start"),
        F.when(~closed, F.timestamp_micros("gap.to")).alias("gap_end"))


def peak_occupancy(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """Per UTC day and floor: the most resources in use at one instant, the first instant
    with so many and the total time with so many.

    Levels are counted hour by hour: what is in use when an hour starts enters it there, so
    no count is carried over and a floor's hours are independent.
    """
    active = known_active(bookings, resources).select("id", "resource_id", "floor", "start_time", "end_time")
    used = occupied_stretches(active, ["resource_id", "floor"])
    changes = used.select("floor", "hour_us", F.inline(F.array(
        F.struct(F.col("piece_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("piece_end").alias("at"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("floor", "hour_us", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("floor", "hour_us").orderBy("at")
    levels = changes.select(
        "floor", "at", F.sum("change").over(order).alias("peak"), (F.lead("at").over(order) - F.col("at")).alias("length"))
    at_level = levels.where("peak > 0").groupBy(utc_date(F.timestamp_micros("at")).alias("day"), "floor", "peak").agg(
        F.min("at").alias("at"), F.sum("length").alias("length"))
    best = at_level.groupBy("day", "floor").agg(F.max(F.struct("peak", "at", "length")).alias("best"))
    return best.select("day", "floor", F.col("best.peak").cast("long").alias("peak"),
                       F.timestamp_micros("best.at").alias("peak_start"),
                       to_minutes(F.col("best.length")).alias("peak_minutes"))


class TakenTime:
    """The union of half-open intervals, kept as sorted disjoint ones."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlaps(self, start: int, end: int) -> bool:
        after = bisect_right(self.ends, start)
        return after < len(self.starts) and self.starts[after] < end

    def add(self, start: int, end: int) -> None:
        first, last = bisect_left(self.ends, start), bisect_right(self.starts, end)
        if first < last:
            start, end = min(start, self.starts[first]), max(end, self.ends[last - 1])
        self.starts[first:last], self.ends[first:last] = [start], [end]


def resolve_double_bookings(bookings: DataFrame) -> DataFrame:
    """First come, first served: (id, resource_id, stands, blocked_by) of active bookings.

    On each resource bookings are judged by creation, then id.  One stands unless it overlaps
    a standing one judged before it; `blocked_by` is the earliest judged of those.

    A resource is judged in one pass unless it has more than `BUSY` bookings.  Then every day
    is judged by itself, and a booking that crosses midnight stands if it does in all its days.
    """
    folder = work_path(bookings.sparkSession, "double-bookings")
    timed = active_bookings(bookings).select(
        "id", "resource_id", micros("created_at").alias("made"), micros("start_time").alias("start"), micros("end_time").alias("end"))
    counts = timed.groupBy("resource_id").agg(F.count("*").alias("n"))
    counts.where(F.col("n") > BUSY).select("resource_id").write.parquet(f"{folder}/busy")
    busy = bookings.sparkSession.read.parquet(f"{folder}/busy")
    verdicts = _judged(timed.join(busy, "resource_id", "left_anti").select(
        "*", F.lit(1).alias("n_days"), F.lit(0).cast("long").alias("day"), F.lit(None).cast("boolean").alias("known")))
    if not busy.isEmpty():
        verdicts = verdicts.unionByName(_judged_by_day(timed.join(busy, "resource_id", "left_semi"), folder))
    first = F.min(F.when(F.col("blocker").isNotNull(), F.struct("blocker_made", "blocker"))).alias("first")
    return verdicts.groupBy("id", "resource_id").agg(F.bool_and("stands").alias("stands"), first).select(
        "id", "resource_id", "stands", F.col("first.blocker").alias("blocked_by"))


def _judged_by_day(timed: DataFrame, folder: str) -> DataFrame:
    """Verdicts for each booking and day.

    Bookings that cross midnight are settled first, in rounds: those that depend on another
    open one wait for the next round.  Each round settles at least the earliest open one of
    every resource, so the rounds end.
    """
    spark = timed.sparkSession
    days = _days("start", "end")
    timed.select("*", F.size(days).alias("n_days"), F.explode(days).alias("day")).write.parquet(f"{folder}/days")
    by_day = spark.read.parquet(f"{folder}/days")
    crossing = by_day.where("n_days > 1").select("id", F.lit(None).cast("boolean").alias("known")).distinct()
    number = 0
    while True:
        crossing.write.parquet(f"{folder}/crossing-{number}")
        crossing = spark.read.parquet(f"{folder}/crossing-{number}")
        verdicts = _judged(by_day.join(crossing, "id", "left"))
        if crossing.where("known is null").isEmpty():
            return verdicts
        number += 1
        crossing = verdicts.where("n_days > 1").groupBy("id").agg(
            F.when(F.bool_or(~F.col("stands")), False).when(F.count("stands") == F.max("n_days"), True).alias("known"))


def _judged(rows: DataFrame) -> DataFrame:
    """Verdicts on the bookings of each resource and day.  Sorted rows pass through a task one
    after another, so many small groups cost no more than a large one."""
    order = [F.asc_nulls_last(name) for name in ("resource_id", "day", "made", "id")]
    return rows.repartition("resource_id", "day").sortWithinPartitions(*order).mapInArrow(
        _judge, "id long, resource_id long, n_days int, stands boolean, blocker_made long, blocker long")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether bookings stand as far as their resource and day go: null if that depends on a
    booking that crosses midnight and is not settled (`known`)."""
    group = None
    standing: list[tuple[int, int, int, int]] = []  # start, end, made, id; disjoint
    open_time = TakenTime()
    for rows in batches:
        names = ("resource_id", "day", "id", "made", "start", "end", "n_days", "known")
        stands, blockers = [], []
        for resource, day, number, made, start, end, n_days, known in zip(*(rows[name].to_pylist() for name in names)):
            if group != (resource, day):
                group, standing, open_time = (resource, day), [], TakenTime()
            last = bisect_left(standing, (end,))
            first = last
            while first and standing[first - 1][1] > start:
                first -= 1
            blocker = min((entry[2:] for entry in standing[first:last]), default=(None, None))
            if known is None:
                verdict = False if first < last else None if open_time.overlaps(start, end) else True
            else:
                verdict = known
            if verdict and (n_days == 1 or known):
                standing.insert(first, (start, end, made, number))
            elif verdict is not False:
                open_time.add(start, end)
            stands.append(verdict)
            blockers.append((None, None) if verdict else blocker)
        yield pa.RecordBatch.from_pydict({
            "id": rows["id"], "resource_id": rows["resource_id"], "n_days": rows["n_days"], "stands": pa.array(stands, pa.bool_()),
            "blocker_made": pa.array([made for made, _ in blockers], pa.int64()),
            "blocker": pa.array([number for _, number in blockers], pa.int64())})


def relocate_bookings(bookings: DataFrame, resources: DataFrame, as_of: datetime) -> DataFrame:
    """New places for upcoming bookings of closed resources: (booking_id, from_resource_id,
    to_resource_id, distance), the last two null if nothing fits.

    Bookings are placed by creation, then id, each on the nearest available resource of the
    same type and floor that is large enough and free; see `_place_bookings`.  Only bookings
    that overlap, directly or through others, can be in each other's way, so each stretch of
    time between moments when nothing has to move is placed by itself.
    """
    at = F.lit(as_of)
    live = bookings.where((F.col("created_at") <= at) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > at))
                          & (F.col("end_time") > F.col("start_time")))
    places = resources.select(F.col("id").alias("resource_id"), "type", "floor", "status",
                              F.coalesce("capacity", F.lit(0)).alias("capacity"), F.col("location_x").alias("x"), F.col("location_y").alias("y"))
    booked = live.select("id", "resource_id", micros("created_at").alias("made"), micros("start_time").alias("start"),
                         micros("end_time").alias("end"), (F.col("start_time") >= at).alias("upcoming")).join(places, "resource_id")

    # A booking opens a new stretch if it starts when all earlier ones have ended.
    order = Window.partitionBy("type", "floor").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    moving = booked.where("upcoming and status = 'UNAVAILABLE'").withColumn(
        "opens", F.when(F.coalesce(F.col("start") >= reach, F.lit(True)), F.col("start"))).withColumn(
        "stretch", F.max("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = moving.groupBy("type", "floor", "stretch").agg(F.max("end").alias("until"))

    # Bookings of available resources meet the stretches that they overlap in the first day both touch.
    taken = booked.where("status = 'AVAILABLE'").withColumn("day", F.explode(_days("start", "end"))).alias("taken")
    by_day = stretches.withColumn("day", F.explode(_days("stretch", "until"))).alias("stretches")
    taken = taken.join(by_day, F.expr(
        "taken.day = stretches.day and taken.type <=> stretches.type and taken.floor <=> stretches.floor"
        " and taken.start < until and taken.end > stretch")).where(
        F.col("taken.day") == floor_micros(F.greatest("taken.start", "stretch"), MICROS_PER_DAY)).select("taken.*", "stretch")
    free = places.where("status = 'AVAILABLE'").alias("places").join(
        stretches.alias("stretches"), F.expr("places.type <=> stretches.type and places.floor <=> stretches.floor")).select(
        "places.*", "stretch")
    rows = free.unionByName(taken, allowMissingColumns=True).unionByName(moving, allowMissingColumns=True)
    return rows.select(
        "type", "floor", "stretch", "status", "resource_id", "capacity", "x", "y", "id", "made", "start", "end",
    ).groupBy("type", "floor", "stretch").applyInArrow(
        _place_bookings, "booking_id long, from_resource_id long, to_resource_id long, distance double")


def _days(start: str, end: str) -> Column:
    """The starts of all days that a half-open interval touches."""
    return F.sequence(floor_micros(F.col(start), MICROS_PER_DAY), floor_micros(F.col(end) - 1, MICROS_PER_DAY), F.lit(MICROS_PER_DAY))


def _place_bookings(rows: pa.Table) -> pa.Table:
    """Place the bookings of one stretch, type and floor.

    Distance is how far the resources' positions differ in x plus in y, to one decimal.
    Resources at an unknown distance come last, equally near ones by id.
    """
    rows = rows.sort_by([("made", "ascending"), ("id", "ascending")]).to_pylist()
    places = [row for row in rows if row["id"] is None]
    taken = {row["resource_id"]: TakenTime() for row in places}
    moving = []
    for row in rows:
        if row["id"] is not None and row["status"] == "AVAILABLE":
            taken[row["resource_id"]].add(row["start"], row["end"])
        elif row["id"] is not None:
            moving.append(row)

    @functools.cache
    def nearest(x: float | None, y: float | None, capacity: int) -> list[tuple[bool, float, int]]:
        found = []
        for place in places:
            if place["capacity"] >= capacity:
                known = None not in (x, y, place["x"], place["y"])
                far = abs(x - place["x"]) + abs(y - place["y"]) if known else 0.0
                found.append((not known, math.floor(round(far * 10, 6) + 0.5) / 10, place["resource_id"]))
        return sorted(found)

    placed = []
    for row in moving:
        target = next((place for place in nearest(row["x"], row["y"], row["capacity"])
                       if not taken[place[2]].overlaps(row["start"], row["end"])), None)
        if target:
            taken[target[2]].add(row["start"], row["end"])
        unknown, far, place = target or (True, None, None)
        placed.append((row["id"], row["resource_id"], place, None if unknown else far))
    columns = zip(*placed) if placed else [()] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, types)],
                    names=["booking_id", "from_resource_id", "to_resource_id", "distance"])
