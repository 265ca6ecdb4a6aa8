"""Steps that must not get slower or larger than their input grows."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml.feature import IDF

from skein.plans import chat, classifier
from skein.streaming.chat_jobs import run_windowed_word_counts, token_stream, window_counts
from skein.streaming.keyed_store import append_version, newest_rows
from skein.streaming.sources import RECORD_SCHEMA, file_records
from skein.streaming.token_history import append_tokens, create_history_table, fold_days, read_history

NOON = dt.datetime(2021, 6, 1, 12)


def _records(spark, messages):
    """Chat records made up for the tests, one for each (id, text, speaker)."""
    rows = [
        (0, n, str(i), json.dumps({"id": i, "chattext": text, "agentcustind": who}), NOON) for n, (i, text, who) in enumerate(messages)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _name() -> str:
    return f"growth_{uuid.uuid4().hex[:10]}"


def test_newest_counts_need_no_sort(spark, tmp_path):
    name = _name()
    for version, cnt in ((1, 2), (2, 5)):
        rows = spark.createDataFrame([(1, "bill", cnt), (None, "late", cnt)], "id int, word string, cnt long")
        append_version(rows, name, f"{tmp_path}/store", version)
    newest = newest_rows(spark, name, ["id", "word"])
    assert {tuple(r) for r in newest.collect()} == {(1, "bill", 5), (None, "late", 5)}
    assert "SortAggregate" not in newest._jdf.queryExecution().executedPlan().toString()


def test_days_are_folded_together(spark, tmp_path):
    name, folder = _name(), f"{tmp_path}/history"
    create_history_table(spark, name, folder)
    days = [NOON + dt.timedelta(days=n) for n in range(3)]
    tokens = [(0, n, 0, 0, 1, f"word{n}", day) for n, day in enumerate(days)]
    columns = "kafka_partition int, kafka_offset long, pos int, token_no int, id int, chat_splits string, produced_at timestamp"
    for batch in (0, 1):
        append_tokens(spark.createDataFrame(tokens, columns), name, batch)
    assert fold_days(spark, name, folder) == 3
    assert read_history(spark, name).count() == 6
    assert len([*(tmp_path / "history").glob("folded-*")]) == 1


def test_window_counts_add_up_without_state(spark, tmp_path):
    stops = spark.createDataFrame([("my",)], "stopword string")
    landing, checkpoint, name = f"{tmp_path}/landing", tmp_path / "checkpoint", _name()

    def run():
        records = file_records(spark, landing)
        run_windowed_word_counts(records, stops, f"{tmp_path}/out", str(checkpoint), store_table=name, copies=False)
        newest = sorted(tuple(r) for r in newest_rows(spark, name, ["window_start", "chat_splits"]).collect())
        assert newest == sorted(tuple(r) for r in window_counts(spark, name).collect())
        return newest

    for text in ("my bill bill", "late bill"):  # made up; the second comes late for the same window
        _records(spark, [(1, text, "c")]).write.mode("append").parquet(landing)
        counts = run()
    end = NOON + dt.timedelta(minutes=10)
    assert counts == [(NOON, end, "bill", 3), (NOON, end, "late", 1)]
    for commit in (checkpoint / "commits").glob("*1*"):  # as if the job had failed before the end of its second batch
        commit.unlink()
    assert run() == counts
    assert not (checkpoint / "state").exists()


def test_only_customer_messages_are_remembered(spark, tmp_path):
    messages = [(1, "my bill", "c"), (1, "which bill", "a"), (2, None, "c"), (2, "late again", "c")]
    _records(spark, messages).write.parquet(f"{tmp_path}/records")
    stops = spark.createDataFrame([("my",)], "stopword string")
    name = _name()
    query = (
        token_stream(file_records(spark, f"{tmp_path}/records"), stops)
        .writeStream.format("memory").queryName(name).trigger(availableNow=True)
        .option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    )
    query.awaitTermination()
    assert {r["chat_splits"] for r in spark.table(name).collect()} == {"bill", "late", "again"}
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 2


def test_text_features_are_made_once(spark, monkeypatch):
    fits = []
    fit = IDF._fit
    monkeypatch.setattr(IDF, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    columns = "kafka_partition int, kafka_offset long, pos int, id int, chattext string, agentcustind string"
    rows = [(0, n, 0, 1, "my bill" if n % 2 else "your bill", "c" if n % 2 else "a") for n in range(60)]  # made up for the test
    classifier.fit(spark.createDataFrame(rows, columns))
    assert len(fits) == 1


def test_chats_of_few_words_have_small_sketches(spark, tmp_path):
    _records(spark, [(n, "my  bill", "c") for n in range(40)]).write.parquet(f"{tmp_path}/chat_messages.parquet")
    spark.createDataFrame([("my",)], "stopword string").write.parquet(f"{tmp_path}/stop_words.parquet")
    words = chat.approx_distinct_words_per_chat(spark, str(tmp_path))
    assert {(r["id"], r["approx_words"]) for r in words.collect()} == {(n, 2) for n in range(40)}  # "" is a word, too
    assert "hll_sketch_agg" in words._jdf.queryExecution().optimizedPlan().toString().lower().replace("hllsketchagg", "hll_sketch_agg")
