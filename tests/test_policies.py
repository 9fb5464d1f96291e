import os

import pytest

from carrel.plans import policies as plans
from tests.oracle import assert_same

CASES = [
    (plans.resolve_policy, plans.RESOLVE_POLICY_SQL),
    (plans.check_duration, plans.CHECK_DURATION_SQL),
    (plans.check_advance, plans.CHECK_ADVANCE_SQL),
    (plans.check_concurrency, plans.CHECK_CONCURRENCY_SQL),
    (plans.detect_no_shows, plans.DETECT_NO_SHOWS_SQL),
    (plans.policy_compliance, plans.POLICY_COMPLIANCE_SQL),
    (plans.enforce_booking_policies, plans.ENFORCE_BOOKING_POLICIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[3:5], ids=[c[0].__name__ for c in CASES[3:5]])
def test_odd_tables(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)
