"""Chat queries against result SQL, plus error bounds of the estimating queries."""

from __future__ import annotations

import pytest

from skein.plans import chat as c
from skein.plans import chat_sql as q
from tests.oracle import assert_same, duck

CASES = [
    (c.parse_chat_messages, q.PARSE_CHAT_MESSAGES_SQL),
    (c.quarantine_bad_chat_messages, q.QUARANTINE_BAD_CHAT_MESSAGES_SQL),
    (c.customer_chat_tokens, q.CUSTOMER_CHAT_TOKENS_SQL),
    (c.chat_word_counts, q.CHAT_WORD_COUNTS_SQL),
    (c.top_chat_words, q.TOP_CHAT_WORDS_SQL),
    (c.chat_metrics, q.CHAT_METRICS_SQL),
    (c.word_share, q.WORD_SHARE_SQL),
    (c.user_word_totals, q.USER_WORD_TOTALS_SQL),
    (c.stop_word_hit_rate, q.STOP_WORD_HIT_RATE_SQL),
    (c.chat_vocabulary_growth, q.CHAT_VOCABULARY_GROWTH_SQL),
    (c.chat_text_length_stats, q.CHAT_TEXT_LENGTH_STATS_SQL),
    (c.agent_customer_turns, q.AGENT_CUSTOMER_TURNS_SQL),
    (c.chat_activity_by_hour, q.CHAT_ACTIVITY_BY_HOUR_SQL),
    (c.chat_sessions, q.CHAT_SESSIONS_SQL),
    (c.late_chat_records, q.LATE_CHAT_RECORDS_SQL),
    (c.topic_delivery_audit, q.TOPIC_DELIVERY_AUDIT_SQL),
    (c.approx_heavy_hitter_words, q.HEAVY_HITTER_WORDS_SQL),
    (c.chat_response_times, q.CHAT_RESPONSE_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


def test_sessions_do_not_depend_on_chunk_width(spark, small):
    msgs = c.messages(spark, small).where("id IS NOT NULL")
    a = sorted(map(tuple, c.sessionize(msgs, 1800, 3600).collect()))
    b = sorted(map(tuple, c.sessionize(msgs, 1800, 600).collect()))
    d = sorted(map(tuple, c.sessionize(msgs, 1800, 86400 * 30).collect()))
    assert a == b == d


def test_response_times_do_not_depend_on_chunk_width(spark, small):
    msgs = c.messages(spark, small).where("id IS NOT NULL")
    a = sorted(map(tuple, c.response_times(msgs, 3600).collect()))
    b = sorted(map(tuple, c.response_times(msgs, 300).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    assert all(x[3] is None and y[3] is None or abs(x[3] - y[3]) < 1e-6 for x, y in zip(a, b))


def test_late_records_do_not_depend_on_block_size(spark, small):
    recs = spark.read.parquet(f"{small}/chat_messages.parquet")
    a = sorted(map(tuple, c.late_records(recs, 3600, 100_000).collect()))
    b = sorted(map(tuple, c.late_records(recs, 3600, 7).collect()))
    assert a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_words_estimate_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["id"]: r["approx_words"] for r in c.approx_distinct_words_per_chat(spark, root).collect()}
    exact = dict(duck(root).sql(q.CHAT_CTE + "SELECT id, count(*) FROM wc GROUP BY id").fetchall())
    assert set(got) == set(exact)
    bad = [i for i, n in exact.items() if abs(got[i] - n) > (0.05 * n if n >= 40 else 2)]
    assert len(bad) <= 0.01 * len(exact)
    assert all(v >= 0 for v in got.values())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_active_chats_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["day"]: r for r in c.approx_daily_active_chats(spark, root).collect()}
    exact = duck(root).sql(
        q.CHAT_CTE + "SELECT CAST(produced_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT id) "
        "FROM msg WHERE id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, n, chats in exact:
        assert got[day]["messages"] == n
        assert abs(got[day]["approx_chats"] - chats) <= (0.05 * chats if chats >= 40 else 2)
