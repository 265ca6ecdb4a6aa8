"""Alerts for waiting customers while made-up chat records come in, late and repeated ones included."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skein.plans import chat_sql
from skein.session import table
from skein.streaming.sources import RECORD_SCHEMA, file_records
from skein.streaming.waiting import MARKS, alerts_raised, run_waiting_alerts, waits_of
from tests.oracle import assert_same

T0 = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)


def record(offset, chat, speaker, minute):
    value = f'{{"id": {chat}, "chattext": "made up", "agentcustind": "{speaker}"}}'
    return 0, offset, str(chat), value, T0 + dt.timedelta(minutes=minute)


def test_alerts_are_raised_corrected_and_withdrawn(spark, scratch):
    def arrives(*records):
        spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        sent = []
        run_waiting_alerts(
            spark, file_records(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint", "waits_test",
            publish=lambda alerts, _: sent.extend((r["id"], r["customer_messages"], r["withdrawn"]) for r in alerts.collect()),
        )
        standing = {(r["id"], r["customer_messages"], r["wait_seconds"]) for r in alerts_raised(spark, f"{scratch}/out").collect()}
        return sorted(sent), standing

    assert arrives(record(0, 1, "c", 0), record(1, 2, "c", 1), record(2, 2, "a", 10)) == ([], set())
    # Time passes in another chat: the first customer still waits. Fifteen minutes sharp would not do.
    assert arrives(record(3, 3, "c", 15)) == ([], set())
    assert arrives(record(4, 3, "x", 16)) == ([(1, 1, False)], {(1, 1, 960)})
    assert arrives(record(4, 3, "x", 16), record(3, 3, "c", 15)) == ([], {(1, 1, 960)})
    assert arrives(record(5, 1, "c", 70), record(6, 3, "a", 20)) == ([(1, 2, False)], {(1, 2, 4200)})
    # Late answers: one in time, which takes the alert back and begins a new wait, then one to that.
    assert arrives(record(7, 1, "a", 5)) == ([(1, 2, True)], set())
    assert arrives(record(8, 4, "a", 90), record(9, 1, "a", 86)) == ([(1, 1, False)], {(1, 1, 960)})


@pytest.mark.parametrize("place", ["small", "odd"])
def test_alerts_equal_the_sql(spark, place, request, scratch):
    root = request.getfixturevalue(place)
    table(spark, root, "chat_messages").repartition(3).write.parquet(f"{scratch}/landing")
    run_waiting_alerts(
        spark, file_records(spark, f"{scratch}/landing", files_per_trigger=1), f"{scratch}/out", f"{scratch}/checkpoint", f"waits_{place}"
    )
    assert_same(alerts_raised(spark, f"{scratch}/out"), root, chat_sql.WAITING_CUSTOMER_ALERTS_SQL)


def test_a_batch_reads_its_messages_once_and_keeps_no_texts(spark, scratch):
    records = spark.createDataFrame([record(0, 1, "c", 0), record(1, 1, "a", 20), record(0, 1, "c", 0)], RECORD_SCHEMA)
    records.write.parquet(f"{scratch}/landing")
    run_waiting_alerts(spark, file_records(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint", "waits_once")
    assert [r["customer_messages"] for r in alerts_raised(spark, f"{scratch}/out").collect()] == [1]
    assert not os.path.exists(f"{scratch}/checkpoint/state")

    marks = spark.read.schema(MARKS).parquet(f"{scratch}/out/marks")
    plan = waits_of(marks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan
