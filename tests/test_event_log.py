"""The event log keeps every row through compactions, also interrupted ones."""

import os

import pytest
from pyspark.sql import functions as F

from carrel.plans import event_log
from carrel.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(event_log.compact_event_log(spark, base_dir), base_dir, event_log.COMPACT_EVENT_LOG_SQL)


def test_every_row_is_read_once_before_during_and_after(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    events = read_table(spark, small_dir, "booking_events").withColumn("part", F.pmod("booking_id", F.lit(3)).cast("string"))
    same = lambda read, given: read.exceptAll(given.select(read.columns)).isEmpty() and read.count() == given.count()
    event_log.append_batches(events.where("part != '2'"), log, "part")
    assert same(event_log.read_event_log(spark, log), events.where("part != '2'"))
    # What a compaction leaves that was cut off while it wrote its portions.
    events.limit(5).select(*event_log.EVENTS.fieldNames(), F.lit("2024-01-01").alias("day")).write.partitionBy("day").parquet(
        f"{log}/days/portion=1")
    assert same(event_log.read_event_log(spark, log), events.where("part != '2'"))
    assert event_log.compact(spark, log) == 2 and event_log.compact(spark, log) == 0
    assert same(event_log.read_event_log(spark, log), events.where("part != '2'"))
    event_log.append_batches(events.where("part = '2'"), log, "part")
    assert same(event_log.read_event_log(spark, log), events)
    assert event_log.compact(spark, log) == 1
    assert same(event_log.read_event_log(spark, log), events)
