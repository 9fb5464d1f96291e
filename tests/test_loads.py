from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from carrel import schemas
from carrel.plans import loads as plans
from carrel.session import work_path
from carrel.sources.sinks import write_table
from tests.oracle import assert_same

CASES = [
    (plans.insert_ignore, plans.INSERT_IGNORE_SQL),
    (plans.full_refresh, plans.FULL_REFRESH_SQL),
    (plans.seed_catalog, plans.SEED_CATALOG_SQL),
    (plans.refresh_catalog, plans.REFRESH_CATALOG_SQL),
    (plans.cascade_delete, plans.CASCADE_DELETE_SQL),
]

NOW = datetime(2024, 5, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_append_ids_follow_order_and_ignore_partitioning(spark):
    rows = [(None, f"n{i % 7}", "SEAT", 1, 1, None, None, "AVAILABLE", None, None) for i in range(50)]
    batch = spark.createDataFrame(rows, schemas.RESOURCES).withColumn("_k", F.monotonically_increasing_id())
    target = spark.createDataFrame([(40, "x", "SEAT", 1, 1, None, None, "AVAILABLE", NOW, NOW)], schemas.RESOURCES)
    results = []
    for parts in (1, 5):
        path = work_path(spark, "append_test")
        write_table(target, path)
        out = plans.append_batch(
            spark, path, schemas.RESOURCES, batch.select("_k", "name").repartition(parts).join(batch, ["_k", "name"]),
            [F.col("name"), F.col("_k")], NOW,
        )
        results.append(sorted((r.id, r.name) for r in out.collect()))
    assert results[0] == results[1]
    ids = [i for i, _ in results[0]]
    assert ids == list(range(40, 91))
    names = [n for _, n in results[0][1:]]
    assert names == sorted(names)


def test_seed_blocks_on_any_row(spark):
    batch = spark.createDataFrame([(1, "a", "SEAT", 1, 1, None, None, "AVAILABLE", NOW, NOW)], schemas.RESOURCES)
    path = work_path(spark, "seed_test")
    write_table(spark.createDataFrame([], schemas.RESOURCES), path)
    assert plans.seed_table_if_empty(spark, path, schemas.RESOURCES, batch).count() == 1
    assert plans.seed_table_if_empty(spark, path, schemas.RESOURCES, batch).count() == 1


def test_insert_ignore_null_keys_never_conflict(spark):
    cols = "source string, id bigint, seq bigint, username string, email string, role string"
    target = spark.createDataFrame([("target", 1, None, "ann", None, None)], cols)
    batch = spark.createDataFrame(
        [("batch", None, 1, "ann", None, None), ("batch", None, 2, None, None, None),
         ("batch", None, 3, None, None, None), ("batch", None, 4, "bob", "b", None),
         ("batch", None, 5, "bob", "c", None), ("batch", None, 6, "Ann", None, None)], cols)
    path = work_path(spark, "ignore_test")
    write_table(target, path)
    out = plans.insert_ignore_into(spark, path, batch, "username", [F.col("seq")])
    again = plans.insert_ignore_into(spark, path, batch, "username", [F.col("seq")])
    assert sorted(r.seq or 0 for r in out.collect()) == [0, 2, 3, 4, 6]
    assert again.count() == 7  # the two null keys load again on every run
