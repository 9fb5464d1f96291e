import json
import os

import pytest

from carrel import schemas
from carrel.operators import records as ops
from carrel.plans import records as plans
from carrel.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (plans.export_delimited, plans.EXPORT_DELIMITED_SQL),
    (plans.ingest_delimited, plans.INGEST_DELIMITED_SQL),
    (plans.validate_counts, plans.VALIDATE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


def test_json_round_trip(spark, sf_dir):
    users = read_table(spark, sf_dir, "users")
    out = plans.export_json(spark, sf_dir).join(users.select("id", "username", "email", "role"), "id")
    for row in out.collect():
        parsed = json.loads(row.json)
        assert list(parsed) == [k for k in ("username", "email", "role") if row[k] is not None]
        for key, value in parsed.items():
            assert value == row[key]


def test_delimited_round_trip_law(spark):
    # made-up accounts for the test
    rows = [(1, "ann", "a@x.org", None, "STUDENT", True, False, None, None, None),
            (2, "b|ob", None, None, None, None, None, True, None, None),
            (3, "", " pad ", None, "ADMIN", False, False, False, None, None)]
    users = spark.createDataFrame(rows, schemas.USERS)
    back = {r.id: r for r in ops.ingest_delimited(ops.export_delimited(users)).collect()}
    assert (back[1].username, back[1].email, back[1].role, back[1].pending_approval, back[1].rejected, back[1].valid) \
        == ("ann", "a@x.org", "STUDENT", True, None, True)
    assert back[2].valid is False
    assert back[3].valid is False and back[3].email == "pad"


def test_count_labels(spark):
    texts = ["rows: 12", "0", "count -5", "x 1.5", "n ٣", "big 99999999999999999999", "", "  7  \r", "007"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [(r.label, r.value) for r in ops.validate_counts(df, "line").collect()]
    assert got == [("positive", 12), ("zero", 0), ("invalid", None), ("invalid", None), ("invalid", None),
                   ("invalid", None), ("invalid", None), ("positive", 7), ("positive", 7)]


def test_only_exactly_one_json_value_is_a_status(spark):
    # Made-up payloads, some broken on purpose.
    from carrel.operators.records import ingest_status_json

    texts = ['[{"Name": "a", "State": "running"}]', '{"Name": "a"} {"Name": "b"}', '{"Name": "a"} junk', "[]", "", None, '{"Name": "a"}, "x": 1']
    rows = ingest_status_json(spark.createDataFrame(list(enumerate(texts)), "id int, payload string")).collect()
    assert [(r.id, r.valid) for r in rows] == [(0, True), (1, False), (2, False), (4, False), (5, False), (6, False)]
