"""Cleansing, routing and parsing on small hand-written inputs with known answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skein.operators.frame import PLAN_FIELDS
from skein.plans import cleansing
from skein.plans.curation import parse_plan_lines, typed_of
from skein.plans.members import route_by_nulls
from skein.sources.chat import customer_tokens, parse_messages, word_counts
from skein.sources.text_files import read_lines

HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"

# Made-up plan file for the test, with deliberately malformed lines.
PLAN_FILE = [
    HEADER,
    "101,201,2019-10-01,AK,SRC,Blue Net-1 (East),https://example.com/a,13,Individual,Yes",
    "102,202,2019-10-02,AL,SRC,Red_Net,http://example.com/b,14,,",
    "101,201,2019-10-01,AK,SRC,Blue Net-1 (East),https://example.com/a,13,Individual,Yes",
    "",
    HEADER,
    ",203,2019-10-01,AK,SRC,Green,www.example.com,13,Group,No",
    '104,204,2019-10-01,AK,SRC,"Gold, Inc",https://example.com/c,13,Group,No',
    "105,205,2019-10-01",
    "106,206,02-10-2019,AK,SRC,Teal,https://example.com/d,15,Group,No",
    "footer count is 7",
]


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_plan_file_stages(spark):
    lines = lines_df(spark, {"planfeed_a.csv": PLAN_FILE})
    counts = cleansing.stage_counts_of(lines).first().asDict()
    assert counts == {
        "source_file": "planfeed_a.csv",
        "lines_read": 11,
        "after_header": 9,
        "after_footer": 8,
        "after_blank": 7,
        "records": 5,
        "rejects": 2,
        "kept": 4,
        "lines_removed": 6,
    }
    split = cleansing.records_of(lines)
    rejects = sorted((r["field_count"], r["first_field"]) for r in cleansing.rejects_of(split).collect())
    assert rejects == [(3, "105"), (11, "104")]
    merged = cleansing.merged_of(split)
    assert merged.count() == 4
    distinct = merged.select(*PLAN_FIELDS).distinct()
    assert distinct.count() == 3
    dates = sorted(r[0] for r in distinct.where(F.col("BusinessDate").isin("2019-10-01", "2019-10-02")).select("IssuerId").collect())
    assert dates == ["101", "102"]


def test_frame_variants(spark):
    # Made-up plan files for the test: no footer, header only, blank after footer, CR LF endings.
    files = {
        "empty_footerless.csv": [HEADER, "1,2,2019-10-01,AK,S,N,u,3,M,D", "4,5,2019-10-01,AK,S,N,u,6,M,D"],
        "header_only.csv": [HEADER],
        "blank_after_footer.csv": [HEADER, "1,2,2019-10-01,AK,S,N,u,3,M,D", "footer count is 1", " \t"],
        "crlf.csv": [HEADER + "\r", "1,2,2019-10-01,AK,S,N,u,3,M,D\r", "\r", "footer count is 1\r"],
    }
    kept = {(r["source_file"], r["line"]) for r in cleansing.strip_frame_of(lines_df(spark, files)).collect()}
    assert kept == {
        ("empty_footerless.csv", "1,2,2019-10-01,AK,S,N,u,3,M,D"),
        ("blank_after_footer.csv", "1,2,2019-10-01,AK,S,N,u,3,M,D"),
        ("blank_after_footer.csv", "footer count is 1"),
        ("crlf.csv", "1,2,2019-10-01,AK,S,N,u,3,M,D"),
    }


def test_cleanse_job_writes_and_reruns(spark, scratch):
    lines = lines_df(spark, {"planfeed_a.csv": PLAN_FILE, "planfeed_b.csv": [HEADER, PLAN_FILE[1], "footer count is 1"]})
    out = os.path.join(scratch, "cleanse")
    for _ in range(2):
        distinct = cleansing.cleanse_files(lines, out)
        assert distinct.count() == 3
        merged = spark.read.text(f"{out}/merged").collect()
        assert len(merged) == 5
        by_date = spark.read.text(f"{out}/by_date")
        assert sorted(str(r["BusinessDate"]) for r in by_date.select("BusinessDate").collect()) == [
            "2019-10-01",
            "2019-10-02",
        ]
        sources = {r["source"] for r in spark.read.json(f"{out}/rejects").select("source").distinct().collect()}
        assert sources == {"planfeed_a"}


def test_typed_read_and_reasons(spark):
    lines = lines_df(spark, {"p.csv": PLAN_FILE + ["107,207,2019-2-3,AK,SRC,x,u,+8,M,D", "108,208,2019-02-30,AK,S,N,u,9,M,D"]})
    reasons = {r["line_no"]: r["reason"] for r in parse_plan_lines(lines).collect()}
    assert reasons[0] == "bad_integer"
    assert reasons[7] is None
    assert reasons[8] == "field_count"
    assert reasons[9] == "bad_date"
    assert reasons[10] == "field_count"
    assert reasons[11] is None
    assert reasons[12] == "bad_date"
    typed = {r["line_no"]: r for r in typed_of(lines).collect()}
    assert typed[7]["NetworkName"] == "Gold, Inc"
    assert typed[11]["custnum"] == 8
    assert typed[6]["IssuerId"] is None


def test_member_routing(spark):
    # Made-up member lines for the test, some deliberately malformed.
    rows = ["13,Ada,Lee,40,Pilot", "AK,Alaska", "14,Bo,Kim,35,", "15,,Roy,50,Chef", "16,Cy,Fox,n/a,Pilot", "ZZ", " \t", ""]
    routed = {r["line_no"]: r for r in route_by_nulls(lines_df(spark, {"m.csv": rows})).collect()}
    assert {k: v["kind"] for k, v in routed.items()} == {0: "customer", 1: "state", 4: "customer", 5: "state"}
    assert routed[5]["stated"] == "ZZ" and routed[5]["statedesc"] is None


def test_text_reader_numbers_lines_across_small_splits(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    expected = []
    for f in range(3):
        name = f"file_{f}.csv"
        lines = [f"line {i} of {name}" + ("\r" if i % 7 == 0 else "") for i in range(3000 + f * 500)]
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        expected += [(name, i, line) for i, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(map(tuple, read_lines(spark, folder).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(expected)


def test_chat_batch_semantics(spark):
    # Made-up chat records for the test, including malformed ones.
    values = [
        '{"id": 1, "chattext": "the bill is late", "agentcustind": "c"}',
        '{"id": 1, "chattext": "checking the bill", "agentcustind": "a"}',
        '{"id": 2, "chattext": "The  bill", "agentcustind": "c"}',
        '{"id": 3, "chattext":',
        "not json",
        '{"id": "1", "chattext": "bill bill, late", "agentcustind": "c"}',
        '{"id": 2, "chattext": null, "agentcustind": "c"}',
    ]
    records = spark.createDataFrame(
        [(0, i, None, v, None) for i, v in enumerate(values)] + [(0, 0, None, values[0], None)],
        "kafka_partition int, kafka_offset long, msg_key string, value string, produced_at timestamp",
    )
    stops = spark.createDataFrame([("the",), ("is",)], "stopword string")
    counts = {(r["id"], r["chat_splits"]): r["cnt"] for r in word_counts(customer_tokens(records, stops)).collect()}
    assert counts == {
        (1, "bill"): 2,
        (1, "late"): 2,
        (1, "bill,"): 1,
        (2, "The"): 1,
        (2, ""): 1,
        (2, "bill"): 1,
    }
    assert parse_messages(records).count() == 5


def test_cleanse_job_from_file_paths(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, lines in {"planfeed_a.csv": PLAN_FILE, "planfeed_b.csv": [HEADER, PLAN_FILE[1], "footer count is 1"]}.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    distinct = cleansing.cleanse_plan_file_paths(spark, folder, os.path.join(scratch, "out"))
    assert distinct.count() == 3


def test_chat_parsing_edge_cases(spark, scratch):
    from skein.plans import chat
    from skein.sources.chat import parse_messages

    # Made-up topic records covering each parsing rule.
    values = [
        '[{"id": 1}, 5, "x", {"id": "2", "chattext": null}]',
        "{}",
        "null",
        "[]",
        "5",
        "ping",
        "",
        '{"id": 1, "ch',
        '{"id": 12.0, "chattext": "a", "agentcustind": "c"}',
        '{"id": "-4", "chattext": "b"}',
        '{\n  "id": 9,\n  "chattext": "multi\\nline",\n  "agentcustind": "C"\n}',
        '{"id": 99999999999}',
    ]
    records = spark.createDataFrame(
        [(0, i, None, v, None) for i, v in enumerate(values)],
        "kafka_partition int, kafka_offset long, msg_key string, value string, produced_at timestamp",
    )
    got = sorted(
        ((r["kafka_offset"], r["pos"], r["id"], r["chattext"], r["agentcustind"]) for r in parse_messages(records).collect()),
        key=str,
    )
    assert got == sorted(
        [
            (0, 0, 1, None, None),
            (0, 3, 2, None, None),
            (1, 0, None, None, None),
            (8, 0, None, "a", "c"),
            (9, 0, None, "b", None),
            (10, 0, 9, "multi\nline", "C"),
            (11, 0, None, None, None),
        ],
        key=str,
    )
    root = os.path.join(scratch, "chat_root")
    os.makedirs(root)
    records.write.parquet(os.path.join(root, "chat_messages.parquet"))
    reasons = sorted(
        ((r["kafka_offset"], r["pos"], r["reason"]) for r in chat.quarantine_bad_chat_messages(spark, root).collect()),
        key=str,
    )
    assert reasons == sorted(
        [
            (1, 0, "bad_id"),
            (2, None, "no_message"),
            (3, None, "no_message"),
            (4, None, "no_message"),
            (5, None, "invalid_json"),
            (6, None, "invalid_json"),
            (7, None, "invalid_json"),
            (8, 0, "bad_id"),
            (9, 0, "bad_id"),
            (11, 0, "bad_id"),
        ],
        key=str,
    )
