"""Streaming jobs on small made-up record files: restarts, redeliveries and invalid batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skein.sources.chat import customer_tokens, word_counts
from skein.streaming import chat_jobs as jobs
from skein.streaming.keyed_store import append_version, newest_rows
from skein.streaming.sources import RECORD_SCHEMA, file_records
from skein.streaming.token_history import append_tokens, create_history_table, fold_days, read_history

T0 = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)

# Made-up chat records for the test; batch 2 holds nothing valid, batch 4 repeats batch 3.
BATCHES = [
    [
        (0, 0, "1", '{"id": 1, "chattext": "the bill is late", "agentcustind": "c"}', 0),
        (0, 1, "1", '{"id": 1, "chattext": "checking the bill", "agentcustind": "a"}', 60),
        (1, 0, "2", '{"id": 2, "chattext": "The  bill", "agentcustind": "c"}', 120),
        (1, 1, "3", '{"id": 3, "chattext":', 180),
    ],
    [(0, 2, None, "not json", 240)],
    [
        (0, 3, "1", '{"id": "1", "chattext": "bill bill, late", "agentcustind": "c"}', 7200),
        (1, 2, "2", '{"id": 2, "chattext": null, "agentcustind": "c"}', 30),
    ],
]


def land(spark, folder, rows):
    data = [(p, o, k, v, T0 + dt.timedelta(seconds=s)) for p, o, k, v, s in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark):
    rows = [r for b in BATCHES for r in b]
    data = [(p, o, k, v, T0 + dt.timedelta(seconds=s)) for p, o, k, v, s in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_chat_job_survives_restart_and_redelivery(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    stops = spark.createDataFrame([("the",), ("is",)], "stopword string")
    history, counts = "history_restart_test", "counts_restart_test"
    for batch in BATCHES + [BATCHES[2]]:
        land(spark, landing, batch)
        jobs.run_chat_word_counts(
            spark,
            file_records(spark, landing, files_per_trigger=1),
            stops,
            out,
            ckpt,
            trigger=jobs.Trigger(available_now=True),
            run_seconds=None,
            history_table=history,
            counts_table=counts,
        )
    got = {(r["id"], r["chat_splits"]): r["cnt"] for r in newest_rows(spark, counts, ["id", "chat_splits"]).collect()}
    assert got == {(1, "bill"): 2, (1, "late"): 2, (1, "bill,"): 1, (2, "The"): 1, (2, ""): 1, (2, "bill"): 1}
    expected = {(r["id"], r["chat_splits"]): r["cnt"] for r in word_counts(customer_tokens(all_rows(spark), stops)).collect()}
    assert got == expected
    hist = sorted((r["id"], r["chat_splits"]) for r in read_history(spark, history).collect())
    assert len(hist) == sum(expected.values())


def test_raw_landing_is_exactly_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    for batch in BATCHES + [BATCHES[0]]:
        land(spark, landing, batch)
        jobs.run_raw_landing(file_records(spark, landing, files_per_trigger=1), out, ckpt)
    got = jobs.read_batches(spark, out)
    assert got.count() == sum(len(b) for b in BATCHES)
    assert got.select("kafka_partition", "kafka_offset").distinct().count() == got.count()


def test_windowed_counts_accept_late_records(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    stops = spark.createDataFrame([("the",)], "stopword string")
    for batch in BATCHES:
        land(spark, landing, batch)
        jobs.run_windowed_word_counts(
            file_records(spark, landing, files_per_trigger=1), stops, out, ckpt, store_table="windowed_test"
        )
    got = {(r["window_start"], r["chat_splits"]): r["cnt"] for r in newest_rows(spark, "windowed_test", ["window_start", "chat_splits"]).collect()}
    first = dt.datetime(2021, 6, 1, 0, 0)
    assert got[(first, "bill")] == 2
    assert got[(first, "is")] == 1
    assert got[(dt.datetime(2021, 6, 1, 2, 0), "bill")] == 1
    assert got[(dt.datetime(2021, 6, 1, 2, 0), "bill,")] == 1


def test_keyed_store_keeps_newest_version(spark, scratch):
    schema = "id int, chat_splits string, cnt long"
    v1 = spark.createDataFrame([(1, "a", 1), (None, "b", 1)], schema)
    v2 = spark.createDataFrame([(1, "a", 5), (None, "b", 3), (2, "c", 1)], schema)
    name = "store_version_test"
    append_version(v1, name, scratch, 1)
    append_version(v2, name, scratch, 2)
    append_version(v1, name, scratch, 1)
    got = sorted(map(tuple, newest_rows(spark, name, ["id", "chat_splits"]).collect()), key=str)
    assert got == sorted([(1, "a", 5), (None, "b", 3), (2, "c", 1)], key=str)


def test_daily_active_chats_stream_equals_batch(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    for batch in BATCHES + [BATCHES[0]]:
        land(spark, landing, batch)
        jobs.run_daily_active_chats(file_records(spark, landing, files_per_trigger=1), out, ckpt, "daily_test")
    got = {r["day"]: (r["messages"], r["approx_chats"]) for r in newest_rows(spark, "daily_test", ["day"]).collect()}
    assert got == {dt.date(2021, 6, 1): (5, 2)}


def test_stream_sessions_merge_on_late_record_and_skip_replays(spark, scratch):
    from skein.plans.chat import sessionize
    from skein.sources.chat import parse_messages

    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    # Made-up messages of chat 7: two sessions 50 minutes apart, then a late
    # message in between that joins them into one.
    waves = [
        [(0, 0, "7", '{"id": 7, "chattext": "hi", "agentcustind": "c"}', 0),
         (0, 1, "7", '{"id": 7, "chattext": "hello", "agentcustind": "a"}', 600)],
        [(0, 2, "7", '{"id": 7, "chattext": "again", "agentcustind": "c"}', 3600),
         (0, 1, "7", '{"id": 7, "chattext": "hello", "agentcustind": "a"}', 600)],
        [(0, 3, "7", '{"id": 7, "chattext": "late", "agentcustind": "c"}', 2000)],
    ]
    seen = []
    for wave in waves:
        land(spark, landing, wave)
        seen += wave
        jobs.run_chat_sessions(file_records(spark, landing, files_per_trigger=1), out, ckpt, "sessions_test")
        got = sorted(map(tuple, jobs.stored_sessions(spark, "sessions_test").collect()))
        data = [(p, o, k, v, T0 + dt.timedelta(seconds=s)) for p, o, k, v, s in seen]
        msgs = parse_messages(spark.createDataFrame(data, RECORD_SCHEMA)).where("id IS NOT NULL")
        assert got == sorted(map(tuple, sessionize(msgs).collect()))
    assert len(got) == 1 and got[0][3] == 4 and got[0][4] == 3


def test_versions_repeat_and_come_late_without_effect(spark, scratch):
    name, schema = "store_versions_test", "id int, cnt long"
    for version in (0, 1, 2, 5, 5, 3, 4, 0):
        append_version(spark.createDataFrame([(version % 3, version), (None, version)], schema), name, scratch, version)
    assert sorted(map(tuple, newest_rows(spark, name, ["id"]).collect()), key=str) == [(0, 3), (1, 4), (2, 5), (None, 5)]
    assert sorted(map(tuple, newest_rows(spark, name, ["id"], before=3).collect()), key=str) == [(0, 0), (1, 1), (2, 2), (None, 2)]


def test_folded_days_lose_and_double_nothing(spark, scratch):
    name = "history_fold_test"
    create_history_table(spark, name, scratch)
    # Made-up tokens of three days; batch 3 brings one for the first day late.
    batches = [[(0, 0, "a, b"), (0, 1, "")], [(0, 2, 'say "x"\n'), (1, 3, "c")], [(1, 4, "a, b"), (2, 5, "d")], [(0, 6, "late"), (2, 7, "e")]]

    def append(number):
        rows = [(0, offset, 0, 0, None, text, T0 + dt.timedelta(days=day, hours=23)) for day, offset, text in batches[number]]
        tokens = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, pos int, token_no int, id int, chat_splits string, produced_at timestamp")
        append_tokens(tokens, name, number)

    def stored():
        return sorted((r["day"], r["kafka_offset"], r["chat_splits"]) for r in read_history(spark, name).collect())

    def expected(n):
        return sorted((T0.date() + dt.timedelta(days=day), offset, text) for batch in batches[:n] for day, offset, text in batch)

    for number in range(3):
        append(number)
        assert stored() == expected(number + 1)
    assert fold_days(spark, name, scratch, T0.date() + dt.timedelta(days=2)) == 2
    assert stored() == expected(3)
    append(2)  # written again after its day was folded
    assert stored() == expected(3)
    append(3)
    append(3)
    assert stored() == expected(4)
    assert fold_days(spark, name, scratch) == 2 and fold_days(spark, name, scratch) == 0
    assert stored() == expected(4)
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 3


def test_a_new_checkpoint_over_old_output_is_refused(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land(spark, landing, BATCHES[0])
    records = file_records(spark, landing, files_per_trigger=1)
    jobs.run_raw_landing(records, out, os.path.join(scratch, "first"))
    jobs.run_raw_landing(records, out, os.path.join(scratch, "first"))
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.run_raw_landing(records, out, os.path.join(scratch, "second"))
    assert jobs.read_batches(spark, out).count() == len(BATCHES[0])


def test_counts_can_go_to_another_sink(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, BATCHES[0])
    sent = []
    jobs.run_chat_word_counts(
        spark,
        file_records(spark, landing),
        spark.createDataFrame([("the",)], "stopword string"),
        f"{scratch}/out",
        f"{scratch}/checkpoint",
        trigger=jobs.Trigger(available_now=True),
        history_table="history_other_sink",
        copies=False,
        publish=lambda counts, batch: sent.extend(counts.collect()),
    )
    assert {(r["id"], r["chat_splits"]): r["cnt"] for r in sent}[(1, "bill")] == 1
    assert not spark.catalog.tableExists("chat_word_counts_store")
