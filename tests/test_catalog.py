import pytest

from carrel.plans import catalog as plans
from tests.oracle import assert_same

CASES = [
    (plans.filter_in, plans.FILTER_IN_SQL),
    (plans.collect_ids, plans.COLLECT_IDS_SQL),
    (plans.array_pick, plans.ARRAY_PICK_SQL),
    (plans.project_columns, plans.PROJECT_COLUMNS_SQL),
    (plans.preview, plans.PREVIEW_SQL),
    (plans.union_all, plans.UNION_ALL_SQL),
    (plans.table_census, plans.TABLE_CENSUS_SQL),
    (plans.stamp_rows, plans.STAMP_ROWS_SQL),
    (plans.missing_amenities, plans.MISSING_AMENITIES_SQL),
    (plans.attach_values, plans.ATTACH_VALUES_SQL),
    (plans.assign_amenities, plans.ASSIGN_AMENITIES_SQL),
    (plans.resource_catalog, plans.RESOURCE_CATALOG_SQL),
    (plans.amenity_coverage, plans.AMENITY_COVERAGE_SQL),
    (plans.catalog_smoke_check, plans.CATALOG_SMOKE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
