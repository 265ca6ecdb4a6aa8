"""Schema migration and trending words on small made-up rows, and against result SQL on the generated tables."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.operators.frame import PLAN_FIELDS
from skein.plans import chat_sql, curation_sql, migration, trends
from tests.oracle import assert_same


def test_unfit_values_are_kept_apart(spark, scratch):
    records = [
        ("1", "2", "2019-10-01", "TX", " s ", "", "u", "7", "m", "n"),
        ("1", " 2", "2019-02-30", "", "s", '"N"', "u", "", "m", "n"),
        ("1", "2", "2019-10-1", "TX", "s", "N", "u", '"7"', "m", "n"),
    ]
    columns = ", ".join(f"{f} string" for f in PLAN_FIELDS)
    archive = spark.createDataFrame([("f.csv", i, *r) for i, r in enumerate([*records, records[0]])], f"source_file string, line_no long, {columns}")
    rows = {r["line_no"]: r for r in migration.migrate_records(archive, scratch).collect()}
    assert [rows[i]["unfit"] for i in range(4)] == [[], ["IssuerId2", "BusinessDate"], ["custnum"], []]
    assert (rows[0]["NetworkName"], rows[0]["SourceName"], rows[0]["custnum"]) == (None, " s ", 7)
    assert rows[1]["custnum"] is None and rows[1]["StateCode"] is None and rows[2]["BusinessDate"] == dt.date(2019, 10, 1)
    apart = {tuple(r) for r in spark.read.parquet(f"{scratch}/unfit").collect()}
    assert apart == {("f.csv", 1, "IssuerId2", " 2"), ("f.csv", 1, "BusinessDate", "2019-02-30"), ("f.csv", 2, "custnum", '"7"')}


def test_trending_words(spark):
    used = {1: ["bill"] * 8 + ["late"] * 2, 3: ["bill"] * 4 + ["outage"] * 5 + ["late", ""], 11: ["bill"]}
    rows = [(dt.datetime(2021, 6, day, 12), word) for day, words in used.items() for word in words]
    found = trends.trending_words(spark.createDataFrame(rows, "produced_at timestamp, chat_splits string")).collect()
    # On the 3rd 10 words: 8 times "bill" and 2 times "late" were to be expected; the 11th has no week before it.
    assert [tuple(r) for r in found] == [(dt.date(2021, 6, 3), 1, "outage", 5, 0.0, 5.0)]


@pytest.mark.parametrize("place", ["small", "odd"])
def test_results_equal_the_sql(spark, place, request):
    root = request.getfixturevalue(place)
    assert_same(trends.trending_chat_words(spark, root), root, chat_sql.TRENDING_CHAT_WORDS_SQL)
    assert_same(migration.migrate_plan_schema(spark, root), root, curation_sql.MIGRATE_PLAN_SCHEMA_SQL)
