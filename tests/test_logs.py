import pytest

from carrel.plans import logs as plans
from tests.oracle import assert_same

CASES = [
    (plans.grep_lines, plans.GREP_LINES_SQL),
    (plans.classify_lines, plans.CLASSIFY_LINES_SQL),
    (plans.build_log_triage, plans.BUILD_LOG_TRIAGE_SQL),
    (plans.error_digest, plans.ERROR_DIGEST_SQL),
    (plans.tail_per_key, plans.TAIL_PER_KEY_SQL),
    (plans.latest_per_key, plans.LATEST_PER_KEY_SQL),
    (plans.number_errors, plans.NUMBER_ERRORS_SQL),
    (plans.run_summary, plans.RUN_SUMMARY_SQL),
    (plans.setup_run_report, plans.SETUP_RUN_REPORT_SQL),
    (plans.ingest_status_json, plans.INGEST_STATUS_JSON_SQL),
    (plans.readiness_summary, plans.READINESS_SUMMARY_SQL),
    (plans.readiness_report, plans.READINESS_REPORT_SQL),
    (plans.build_retry_plan, plans.BUILD_RETRY_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[9:], ids=[c[0].__name__ for c in CASES[:3] + CASES[9:]])
def test_odd_tables(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


def test_number_rows_across_chunks_matches_row_numbers(spark):
    from carrel.operators.logs import number_rows

    # One hot key over many chunks, with a repeated order value, and a small key.
    rows = [(1, s) for s in range(1, 40)] + [(1, 7)] + [(2, s) for s in (5, 100, 3)]
    df = spark.createDataFrame(rows, "run_id long, seq long")
    got = sorted((r["run_id"], r["seq"], r["n"]) for r in number_rows(df, "run_id", "seq", "n", chunk=3).collect())
    expected = []
    for key in (1, 2):
        ordered = sorted(s for k, s in rows if k == key)
        expected += [(key, s, i + 1) for i, s in enumerate(ordered)]
    assert got == sorted(expected)
