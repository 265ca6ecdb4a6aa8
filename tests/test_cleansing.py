"""Plan-file cleansing queries against their result SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from skein.plans import cleansing as c
from skein.plans import cleansing_sql as q
from tests.oracle import assert_same

CASES = [
    (c.strip_plan_file_frame, q.STRIP_PLAN_FILE_FRAME_SQL),
    (c.merged_plan_records, q.MERGED_PLAN_RECORDS_SQL),
    (c.quarantine_plan_rejects, q.QUARANTINE_PLAN_REJECTS_SQL),
    (c.reject_field_count_summary, q.REJECT_FIELD_COUNT_SUMMARY_SQL),
    (c.cleansing_stage_counts, q.CLEANSING_STAGE_COUNTS_SQL),
    (c.reconcile_plan_counts, q.RECONCILE_PLAN_COUNTS_SQL),
    (c.count_duplicate_plans, q.COUNT_DUPLICATE_PLANS_SQL),
    (c.duplicate_records_across_files, q.DUPLICATE_RECORDS_ACROSS_FILES_SQL),
    (c.cleanse_plan_files, q.CLEANSE_PLAN_FILES_SQL),
    (c.split_plans_by_business_date, q.SPLIT_PLANS_BY_BUSINESS_DATE_SQL),
    (c.unsplit_business_dates, q.UNSPLIT_BUSINESS_DATES_SQL),
    (c.plan_file_boundaries, q.PLAN_FILE_BOUNDARIES_SQL),
    (c.plan_file_quality_report, q.PLAN_FILE_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)
