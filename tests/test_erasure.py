"""Erasure of customers from stored tables: what goes, what stays, and what later loads leave out."""

from __future__ import annotations

from collections import Counter

from skein.plans import erasure
from skein.session import run_dir


def ids(spark, database, name, column):
    return Counter(r[0] for r in spark.table(f"{database}.{name}").select(column).collect())


def test_erased_customers_are_gone_and_stay_away(spark, odd):
    folder = run_dir(spark, "test_erasure")
    database = f"skein_erasure_{folder.rpartition('/')[2]}"
    erasure.create_database(spark, database, folder)
    erasure.load_customer_tables(spark, odd, database)
    tables = erasure.CUSTOMER_COLUMNS | {erasure.CURRENT: "custid"}
    before = {name: ids(spark, database, name, column) for name, column in tables.items()}
    # Made-up requests: one twice and padded with a zero, one unknown, and two that are no ids.
    asked = spark.createDataFrame([("1",), ("01",), ("2000000000",), ("x",), (None,)], "custid string")
    report = {r["table_name"]: r for r in erasure.erase_customers(spark, database, asked).collect()}
    assert set(report) == set(erasure.CUSTOMER_COLUMNS)
    for name, column in tables.items():
        left = Counter({i: n for i, n in before[name].items() if str(i) != "1"})
        assert ids(spark, database, name, column) == left
        if name in report:
            assert report[name]["rows_before"] == report[name]["rows_erased"] + report[name]["rows_left"]
            assert report[name]["rows_left"] == left.total()
    assert report["customer_history"]["rows_erased"] > 0

    assert {r["rows_erased"] for r in erasure.erase_customers(spark, database, asked).collect()} == {0}
    assert spark.table(f"{database}.{erasure.REQUESTS}").count() == 2

    erasure.load_customer_tables(spark, odd, database)
    assert all("1" not in map(str, ids(spark, database, name, column)) for name, column in tables.items())
