"""Malformed values, very wide lines, second runs and failing streams. All input is made up."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from skein.plans import cleansing, curation, members
from skein.sources.chat import parse_messages
from skein.sources.csv_lines import read_positional_csv
from skein.streaming.chat_jobs import await_queries, run_daily_active_chats
from skein.streaming.sources import file_records

RECORDS = "kafka_partition int, kafka_offset long, msg_key string, value string, produced_at timestamp"
LINES = "source_file string, line_no long, line string"
RECORD = "1,2,2019-10-01,TX,s,Net,http://a,{},m,n"


def test_text_after_the_value_is_no_message_and_repeated_names_are(spark):
    values = ['{"id":1} xyz', '{"id":1}{"id":2}', '[{"id":1}] ]', '{"id":1,"id":2,"chattext":"a"}', '[{"id":"3","id":"4"}]', '{"id":6}', None]
    rows = [(0, i, None, v, dt.datetime(2021, 6, 1)) for i, v in enumerate(values)]
    found = {(r["kafka_offset"], r["id"], r["chattext"]) for r in parse_messages(spark.createDataFrame(rows, RECORDS)).collect()}
    assert found == {(3, 2, "a"), (4, 4, None), (5, 6, None)}


def test_lines_of_very_many_fields(spark):
    plans = spark.createDataFrame([("f.csv", 0, "h"), ("f.csv", 1, "," * 30_000), ("f.csv", 2, RECORD.format(7))], LINES)
    assert curation.typed_of(plans).count() == 1
    lines = spark.createDataFrame([("m.csv", 0, "7,A,B,30,Pilot" + "," * 30_000)], LINES)
    assert [r["custid"] for r in members.customers_of(lines).collect()] == ["7"]


def test_other_fields_and_keys(spark, scratch):
    fields = ["a", "b", "BusinessDate", "c"]
    lines = [("f.csv", i, line) for i, line in enumerate(["a,b,BusinessDate,c", "1,2,2019-10-01,x", "1,2,2019-10-01,", "1,2", "footer count is 3"])]
    found = cleansing.cleanse_files(spark.createDataFrame(lines, LINES), f"{scratch}/out", fields, keys=["c"])
    assert [tuple(r) for r in found.collect()] == [("1", "2", "2019-10-01", "x")]
    with pytest.raises(ValueError, match="no such fields"):
        cleansing.cleanse_files(spark.createDataFrame(lines, LINES), f"{scratch}/out", fields, keys=["d"])


def test_two_curation_runs_keep_their_own_tables(spark, scratch):
    members_of = spark.createDataFrame([("m.csv", 0, "7,A,B,30,Pilot"), ("m.csv", 1, "TX,Texas")], LINES)
    for name, n in (("one", 1), ("two", 2)):
        plans = spark.createDataFrame([("f.csv", i, RECORD.format(7)) for i in range(n)], LINES)
        curation.curate_and_report(spark, plans, members_of, f"{scratch}/{name}")
    for name, n in (("one", 1), ("two", 2)):
        assert len(spark.read.text(f"{scratch}/{name}/curated_table").collect()) == n
    with pytest.raises(ValueError, match="lies in"):
        curation.curate_and_report(spark, plans, members_of, f"{scratch}/three", database="default")


def test_a_new_checkpoint_over_an_existing_store_is_refused(spark, scratch):
    rows = [(0, 0, None, '{"id": 1, "chattext": "made up", "agentcustind": "c"}', dt.datetime(2021, 6, 1))]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{scratch}/landing")

    def run(checkpoint):
        run_daily_active_chats(file_records(spark, f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/{checkpoint}", "old_store")

    run("first")
    run("first")
    with pytest.raises(ValueError, match="another checkpoint"):
        run("second")
    assert spark.table("old_store").count() == 1


def test_member_files_with_very_wide_lines(spark, scratch):
    os.makedirs(f"{scratch}/members")
    with open(f"{scratch}/members/m.csv", "w", encoding="utf-8", newline="") as file:
        file.write("7,A,B,30,Pilot" + ",x" * 30_000 + "\nTX,Texas\n \t\n8,\"A, B\",,41,\n")
    rows = read_positional_csv(spark, f"{scratch}/members", 5).collect()
    assert [tuple(r) for r in rows] == [("7", "A", "B", "30", "Pilot"), ("TX", "Texas", None, None, None), ("8", "A, B", None, "41", None)]


def test_padded_customer_ids_are_no_integers(spark):
    members_of = spark.createDataFrame([("m.csv", 0, " 13,A,B,30,Pilot"), ("m.csv", 1, "14,A,B,30,Pilot"), ("m.csv", 2, "TX,Texas")], LINES)
    plans = spark.createDataFrame([("f.csv", i, RECORD.format(i)) for i in (13, 14)], LINES)
    curated = curation.curate(curation.typed_of(plans), dt.datetime(2021, 6, 1), scrub=False)
    found = curation.enrich(curated, members.states_of(members_of), members.customers_of(members_of))
    assert [r["custid"] for r in found.collect()] == ["14"]


def test_a_failed_stream_ends_the_others(spark):
    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    ticks = spark.readStream.format("rate").load()
    queries = [ticks.writeStream.format("noop").start(), ticks.writeStream.foreachBatch(fail).start()]
    began = time.monotonic()
    with pytest.raises(Exception, match="made to fail"):
        await_queries(queries, 120)
    assert time.monotonic() - began < 60 and not queries[0].isActive


def test_rejects_recovered_by_quotes_and_surplus_commas(spark, scratch):
    lines = {
        1: '1,2,2019-10-01,TX,s,"Gold, Inc",http://a,7,m,n',
        2: RECORD.format(7) + ",,",
        3: '1,2,,TX,"a, b",Net,http://a,,,,"",',
        4: "1,2,2019-10-01,TX,s,Net,http://a,b,7,m,n",
        5: RECORD.format(7) + "," * 30_000,
        6: ',2,2019-10-01,TX,s,"Gold, Inc",http://a,7,m,n',
        7: "1,2,2019-10-01",
        8: RECORD.format(7) + ",,x",
    }
    rejects = spark.createDataFrame(
        [("f", no, 0, line.split(",")[0], line) for no, line in lines.items()],
        "source string, line_no long, field_count int, first_field string, raw_line string",
    )
    found = {r["line_no"]: r for r in curation.recover_rejects(rejects, f"{scratch}/out").collect()}
    assert sorted(found) == [1, 2, 3, 5]
    assert found[1]["NetworkName"] == "Gold, Inc" and found[2]["DentalOnlyPlan"] == "n"
    assert tuple(found[3])[2:] == ("1", "2", "", "TX", "a, b", "Net", "http://a", "", "", "")
    assert {r["line_no"] for r in spark.read.json(f"{scratch}/out/lost").collect()} == {4, 6, 7, 8}
