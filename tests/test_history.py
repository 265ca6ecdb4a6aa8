"""Changes over time, keywords, search documents and column profiles against result SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.plans import chat, chat_sql, cleansing, cleansing_sql, history, history_sql
from skein.plans.curation import enriched_of
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (history.customer_history, history_sql.CUSTOMER_HISTORY_SQL),
    (history.plan_record_changes, history_sql.PLAN_RECORD_CHANGES_SQL),
    (lambda spark, root: history.kpi_daily_history(spark, root), history_sql.KPI_DAILY_HISTORY_SQL),
    (chat.chat_keywords, chat_sql.CHAT_KEYWORDS_SQL),
    (cleansing.plan_column_profile, cleansing_sql.PLAN_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=["customers", "networks", "daily_kpi", "keywords", "profile"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, load_date date")


def test_versions_start_with_each_change_and_late_lines_of_a_day_win(spark):
    first, second, third = (dt.date(2019, 10, d) for d in (1, 2, 3))
    # Made-up customer lines for the test.
    rows = [
        ("b", 0, "7,Ann,Ode,40,pilot", first),
        ("a", 9, "7,Ann,Ode,40,baker", first),
        ("c", 0, "7,Ann,Ode,40,pilot", second),
        ("d", 0, "7,Ann,Ode,41,pilot", third),
        ("z", 0, "7,Ann,Ode,39,pilot", None),
    ]
    got = sorted(history.versions_of(deliveries(spark, rows)).collect(), key=lambda r: r["age"])
    assert [(r["age"], r["profession"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        ("39", "pilot", None, first, False),
        ("40", "pilot", first, third, False),
        ("41", "pilot", third, None, True),
    ]


def test_plans_take_the_customer_of_their_date(spark, small):
    rows = history.plans_customer_as_of(spark, small)
    assert rows.where("valid_from > BusinessDate").isEmpty()
    assert not rows.isEmpty()


def test_a_rerun_adds_no_date_twice(spark, small, scratch):
    from skein.plans.curation import KPI_KEYS, kpi_of

    daily = kpi_of(enriched_of(spark, small), ["BusinessDate", *KPI_KEYS]).persist()
    last = daily.agg({"BusinessDate": "max"}).first()[0]
    history.append_daily_kpi(daily.where(daily["BusinessDate"] < last), "daily_kpi_rerun", scratch)
    for _ in range(2):
        history.append_daily_kpi(daily, "daily_kpi_rerun", scratch)
    assert rows_of_spark(spark.table("daily_kpi_rerun")) == rows_of_spark(daily)


def test_search_documents_equal_the_word_counts(spark, small):
    assert rows_of_spark(chat.chat_index_documents(spark, small).drop("doc_id")) == rows_of_spark(chat.counts(spark, small))
