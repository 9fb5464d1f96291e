import pytest

from carrel.plans import audit as plans
from tests.oracle import assert_same

CASES = [
    (plans.recent_audit, plans.RECENT_AUDIT_SQL),
    (plans.audit_smoke_check, plans.AUDIT_SMOKE_CHECK_SQL),
    (plans.scan_table, plans.SCAN_TABLE_SQL),
    (plans.row_count, plans.ROW_COUNT_SQL),
    (plans.audit_activity_daily, plans.AUDIT_ACTIVITY_DAILY_SQL),
    (plans.audit_heavy_hitters, plans.AUDIT_HEAVY_HITTERS_SQL),
    (plans.derive_audit, plans.DERIVE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
