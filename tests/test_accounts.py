import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from carrel import schemas
from carrel.operators import accounts as ops
from carrel.plans import accounts as plans
from carrel.session import work_path
from tests.oracle import assert_same

CASES = [
    (plans.lookup_account, plans.LOOKUP_ACCOUNT_SQL),
    (plans.needs_approval, plans.NEEDS_APPROVAL_SQL),
    (plans.existing_accounts, plans.EXISTING_ACCOUNTS_SQL),
    (plans.account_roster, plans.ACCOUNT_ROSTER_SQL),
    (plans.approve_accounts, plans.APPROVE_ACCOUNTS_SQL),
    (plans.delete_by_any_key, plans.DELETE_BY_ANY_KEY_SQL),
    (plans.provision_accounts, plans.PROVISION_ACCOUNTS_SQL),
    (plans.recreate_accounts, plans.RECREATE_ACCOUNTS_SQL),
    (plans.registration_outcomes, plans.REGISTRATION_OUTCOMES_SQL),
    (plans.outcome_tally, plans.OUTCOME_TALLY_SQL),
    (plans.validate_registrations, plans.VALIDATE_REGISTRATIONS_SQL),
    (plans.account_identity_clusters, plans.ACCOUNT_IDENTITY_CLUSTERS_SQL),
    (plans.minimal_account_setup, plans.MINIMAL_ACCOUNT_SETUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


T = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _users(spark, rows):
    full = [(i, u, e, None, r, p, None, None, T, T) for i, u, e, r, p in rows]
    return spark.createDataFrame(full, schemas.USERS)


def _requests(spark, rows):
    return spark.createDataFrame([(s, u, e, r, 201, T) for s, u, e, r in rows], schemas.REGISTRATIONS)


def test_provision_actions_and_rerun(spark):
    # made-up accounts and requests for the test
    users = _users(spark, [(1, "ann", "ann@x.org", "STUDENT", True), (2, "bob", " BOB@x.org", "FACULTY", None)])
    requests = _requests(spark, [
        (1, " ann ", None, "STUDENT"), (2, "bob", None, "FACULTY"), (3, "cy", "bob@x.org ", "STUDENT"),
        (4, "dee", "d@x.org", "STUDENT"), (5, "eve", "D@x.org", "ADMIN"), (6, "Ann", None, "STUDENT"),
        (7, "dee", "other@x.org", "STUDENT"),
    ])
    path = work_path(spark, "provision_test")
    report = {r.username: r.action for r in plans.provision_into(spark, users, requests, path).collect()}
    assert report == {"ann": "APPROVED", "bob": "UNCHANGED", "cy": "CONFLICT", "dee": "CREATED",
                      "eve": "CONFLICT", "Ann": "CREATED"}
    state = spark.read.parquet(f"{path}/users")
    assert state.count() == 4
    assert state.filter(F.col("username") == "ann").first().pending_approval is False
    again = plans.provision_into(spark, state, requests, work_path(spark, "provision_test2"))
    assert {r.action for r in again.collect()} <= {"UNCHANGED", "CONFLICT"}


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.validate_registrations, plans.VALIDATE_REGISTRATIONS_SQL),
        (plans.account_identity_clusters, plans.ACCOUNT_IDENTITY_CLUSTERS_SQL),
    ],
    ids=["validate_registrations", "account_identity_clusters"],
)
def test_odd_tables(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


def test_validation_reasons_first_match(spark, tmp_path):
    # Made-up registration requests for the test, malformed on purpose.
    rows = [
        (1, "  ", "a@b.c", "STUDENT"),
        (2, "ann", "no-at-sign", "STUDENT"),
        (3, "ann", "a@@b", "STUDENT"),
        (4, "ann", " Ann@X.org ", "janitor"),
        (5, "ann", "ann@x.org", " student "),
        (6, " ann ", "ANN@x.org", "STUDENT"),
        (7, "bob", None, "ADMIN"),
        (8, "bob", "@x.org", "ADMIN"),
    ]
    regs = spark.createDataFrame(
        [(s, u, e, r, 201, T) for s, u, e, r in rows],
        "seq bigint, username string, email string, role string, status_code int, requested_at timestamp",
    )
    got = {r["seq"]: (r["reason"], r["valid"]) for r in ops.validate_registrations(regs).collect()}
    assert got == {
        1: ("empty_username", False),
        2: ("bad_email", False),
        3: ("bad_email", False),
        4: ("bad_role", False),
        5: (None, True),
        6: ("repeat", False),
        7: ("bad_email", False),
        8: ("bad_email", False),
    }
