"""Member routing, typed plan read, curation, enrichment and KPI queries against result SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.plans import curation as cu
from skein.plans import curation_sql as cq
from skein.plans import members as m
from skein.plans import members_sql as mq
from tests.oracle import assert_same, duck

CASES = [
    (m.route_member_lines_by_nulls, mq.ROUTE_MEMBER_LINES_BY_NULLS_SQL),
    (m.route_member_lines_by_arity, mq.ROUTE_MEMBER_LINES_BY_ARITY_SQL),
    (m.customer_age_by_profession, mq.CUSTOMER_AGE_BY_PROFESSION_SQL),
    (m.customer_dimension_conflicts, mq.CUSTOMER_DIMENSION_CONFLICTS_SQL),
    (m.member_file_quality_report, mq.MEMBER_FILE_QUALITY_REPORT_SQL),
    (cu.read_plans_typed, cq.READ_PLANS_TYPED_SQL),
    (cu.typed_plan_rejects, cq.TYPED_PLAN_REJECTS_SQL),
    (cu.recover_plan_rejects, cq.RECOVER_PLAN_REJECTS_SQL),
    (cu.select_columns_by_type, cq.SELECT_COLUMNS_BY_TYPE_SQL),
    (cu.network_name_catalog, cq.NETWORK_NAME_CATALOG_SQL),
    (cu.issuer_network_summary, cq.ISSUER_NETWORK_SUMMARY_SQL),
    (cu.plan_state_date_coverage, cq.PLAN_STATE_DATE_COVERAGE_SQL),
    (cu.enrich_plans, cq.ENRICH_PLANS_SQL),
    (cu.age_kpi, cq.AGE_KPI_SQL),
    (cu.run_curate_and_report, cq.AGE_KPI_SQL),
    (cu.kpi_with_protocol_seqno, cq.KPI_WITH_PROTOCOL_SEQNO_SQL),
    (cu.second_oldest_profession, cq.SECOND_OLDEST_PROFESSION_SQL),
    (cu.protocol_share_by_state, cq.PROTOCOL_SHARE_BY_STATE_SQL),
    (cu.orphan_plan_references, cq.ORPHAN_PLAN_REFERENCES_SQL),
    (cu.plans_per_customer, cq.PLANS_PER_CUSTOMER_SQL),
]

AS_OF = dt.datetime(2024, 1, 1, 12, 30, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_curate_plans_with_fixed_load_time(spark, request, which):
    root = request.getfixturevalue(which)
    sql = cq.CURATE_PLANS_SQL_TEMPLATE.replace("{as_of}", "2024-01-01 12:30:00")
    assert_same(cu.curate_plans(spark, root, as_of=AS_OF), root, sql)


def test_one_load_time_per_run(spark, small):
    rows = cu.curate_plans(spark, small).select("sysdt", "systs").distinct().collect()
    assert len(rows) == 1


def test_round_trip_keeps_rows_and_reruns_replace(spark, small):
    expected = cu.curate(cu.read_plans_typed(spark, small), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    first = sorted(map(tuple, cu.curated_table_round_trip(spark, small).collect()), key=str)
    second = sorted(map(tuple, cu.curated_table_round_trip(spark, small).collect()), key=str)
    want = sorted(map(tuple, expected.collect()), key=str)
    assert first == want
    assert second == want


def test_quantiles_within_rank_error(spark, small):
    got = {r["statedesc"]: r for r in cu.approx_age_quantiles_by_state(spark, small).collect()}
    con = duck(small)
    rows = con.sql(cq.BASE + "SELECT statedesc, " + mq.DECIMAL_AGE + " AS a FROM enriched").fetchall()
    by_state: dict = {}
    for s, a in rows:
        if a is not None:
            by_state.setdefault(s, []).append(a)
    assert set(got) == set(by_state)
    for s, ages in by_state.items():
        ages.sort()
        n = len(ages)
        assert got[s]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            import math

            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ages) if v == got[s][col]]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(0.01 * n, 0) + 1e-9 or any(
                abs(r - want_rank) <= 0.01 * n for r in ranks
            )


def test_distinct_customers_estimate(spark, small):
    got = {r["statedesc"]: r for r in cu.approx_distinct_customers_per_state(spark, small).collect()}
    exact = dict(duck(small).sql(cq.BASE + "SELECT statedesc, count(DISTINCT custid) FROM enriched GROUP BY 1").fetchall())
    for s, n in exact.items():
        est = got[s]["approx_customers"]
        assert abs(est - n) <= (0.05 * n if n >= 100 else 5)
