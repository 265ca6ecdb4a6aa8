"""Physical-plan properties the row checks cannot see: no Python UDFs, broadcast anti join, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from skein.plans import chat, cleansing, curation, members


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = [
    cleansing.strip_plan_file_frame,
    cleansing.cleansing_stage_counts,
    curation.read_plans_typed,
    curation.age_kpi,
    members.route_member_lines_by_nulls,
    chat.chat_word_counts,
    chat.chat_sessions,
    chat.late_chat_records,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udfs(spark, small, query):
    text = plan_text(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_stop_words_removed_by_broadcast_anti_join(spark, small):
    text = plan_text(chat.customer_chat_tokens(spark, small))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_frame_lookups_are_broadcast_and_no_single_partition_window(spark, small):
    text = plan_text(cleansing.strip_plan_file_frame(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SinglePartition" not in text
    assert "Window" not in text


def test_chat_scan_reads_only_needed_columns(spark, small):
    text = plan_text(chat.topic_delivery_audit(spark, small))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("value" not in line for line in scan)


def test_header_lookup_pushes_its_filter_to_the_scan(spark, small):
    from skein.operators.frame import mark_frame

    lines = spark.read.parquet(f"{small}/plan_lines.parquet")
    headers = lines.where("line_no = 0")
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)]" in plan_text(headers)
    assert mark_frame(lines) is not None


def test_enrichment_joins_are_broadcast(spark, small):
    text = plan_text(curation.enriched_of(spark, small))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_chat_dedup_is_a_hash_aggregate(spark, small):
    text = plan_text(chat.parse_chat_messages(spark, small))
    assert "HashAggregate" in text
    assert "SortAggregate" not in text


def test_typed_read_parses_each_line_once(spark, small):
    text = plan_text(curation.read_plans_typed(spark, small))
    # One step holds the usual parser and the one for very long lines; each line goes to either.
    parsing = [line for line in text.splitlines() if "from_csv(" in line]
    assert len(parsing) == 1 and parsing[0].count("from_csv(") == 2 and "CASE WHEN (length(" in parsing[0]


def test_message_texts_stay_out_of_the_shuffle_when_unused(spark, small):
    text = plan_text(chat.agent_customer_turns(spark, small))
    grouped = [line for line in text.splitlines() if line.startswith(("Keys", "Arguments: hashpartitioning"))]
    assert grouped and not any("chattext" in line or "value" in line for line in grouped)


def test_file_boundaries_sort_no_lines_but_those_wanted(spark, small):
    text = plan_text(cleansing.plan_file_boundaries(spark, small))
    assert "min_by" not in text and "max_by" not in text
