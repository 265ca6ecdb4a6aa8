"""Result SQL (DuckDB dialect) stating what the chat queries return.

``produced_at`` is a UTC instant; hours, days and windows are taken in UTC.
"""

# Distinct records, their JSON elements, messages, customer tokens and word counts.
CHAT_CTE = r"""
WITH rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, msg_key, value, produced_at FROM chat_messages
), v AS (
  SELECT *, coalesce(json_valid(value), false) AS ok FROM rec
), el AS (
  SELECT kafka_partition, kafka_offset, produced_at, value, 0 AS pos, CAST(value AS JSON) AS e
  FROM v WHERE ok AND json_type(CAST(value AS JSON)) = 'OBJECT'
  UNION ALL
  SELECT kafka_partition, kafka_offset, produced_at, value, pos, arr[pos + 1] AS e FROM (
    SELECT kafka_partition, kafka_offset, produced_at, value, CAST(value AS JSON[]) AS arr,
           unnest(range(CAST(json_array_length(CAST(value AS JSON)) AS BIGINT))) AS pos
    FROM v WHERE ok AND json_type(CAST(value AS JSON)) = 'ARRAY'
  )
), msg AS (
  SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(e, '$.id') AS INTEGER)
              WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) END AS id,
         json_extract_string(e, '$.chattext') AS chattext,
         json_extract_string(e, '$.agentcustind') AS agentcustind,
         produced_at, value
  FROM el WHERE json_type(e) = 'OBJECT'
), stops AS (
  SELECT DISTINCT stopword FROM stop_words WHERE regexp_matches(stopword, '[^\x00-\x20]')
), all_tok AS (
  SELECT kafka_partition, kafka_offset, pos, CAST(t.token_no - 1 AS INTEGER) AS token_no, id,
         t.chat_splits, produced_at
  FROM msg, LATERAL (SELECT unnest(string_split(chattext, ' ')) AS chat_splits,
                            generate_subscripts(string_split(chattext, ' '), 1) AS token_no) t
  WHERE agentcustind = 'c' AND chattext IS NOT NULL
), tok AS (
  SELECT * FROM all_tok WHERE chat_splits NOT IN (SELECT stopword FROM stops)
), wc AS (
  SELECT id, chat_splits, count(*) AS cnt FROM tok GROUP BY id, chat_splits
)
"""

PARSE_CHAT_MESSAGES_SQL = CHAT_CTE + """
SELECT kafka_partition, kafka_offset, pos, id, chattext, agentcustind, produced_at FROM msg
"""

QUARANTINE_BAD_CHAT_MESSAGES_SQL = CHAT_CTE + """
SELECT kafka_partition, kafka_offset, CAST(NULL AS INTEGER) AS pos,
       CASE WHEN ok THEN 'no_message' ELSE 'invalid_json' END AS reason, value
FROM v
WHERE NOT ok OR NOT EXISTS (SELECT 1 FROM msg m WHERE m.kafka_partition = v.kafka_partition
                                                 AND m.kafka_offset = v.kafka_offset)
UNION ALL
SELECT kafka_partition, kafka_offset, pos, 'bad_id' AS reason, value FROM msg WHERE id IS NULL
"""

CUSTOMER_CHAT_TOKENS_SQL = CHAT_CTE + "SELECT * FROM tok"

CHAT_WORD_COUNTS_SQL = CHAT_CTE + "SELECT * FROM wc"

TOP_CHAT_WORDS_SQL = CHAT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, id ASC NULLS LAST, chat_splits ASC) AS INTEGER) AS rank,
       id, chat_splits, cnt
FROM wc ORDER BY cnt DESC, id ASC NULLS LAST, chat_splits ASC LIMIT 5
"""

CHAT_METRICS_SQL = CHAT_CTE + """
SELECT count(DISTINCT id) AS chats, count(DISTINCT chat_splits) AS distinct_words,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS tokens
FROM wc
"""

WORD_SHARE_SQL = CHAT_CTE + """
, t AS (SELECT chat_splits, CAST(sum(cnt) AS BIGINT) AS total FROM wc GROUP BY chat_splits)
SELECT chat_splits, total, total / (SELECT sum(total) FROM t) AS share
FROM t ORDER BY total DESC, chat_splits ASC LIMIT 10
"""

USER_WORD_TOTALS_SQL = CHAT_CTE + """
SELECT id, CAST(sum(cnt) AS BIGINT) AS tokens, count(*) AS distinct_words FROM wc GROUP BY id
"""

STOP_WORD_HIT_RATE_SQL = CHAT_CTE + """
, h AS (SELECT chat_splits, count(*) AS n FROM all_tok GROUP BY chat_splits)
SELECT s.stopword, CAST(coalesce(h.n, 0) AS BIGINT) AS removed,
       coalesce(h.n, 0) / (SELECT count(*) FROM all_tok) AS share
FROM stops s LEFT JOIN h ON h.chat_splits = s.stopword
"""

CHAT_VOCABULARY_GROWTH_SQL = CHAT_CTE + """
, d AS (SELECT CAST(produced_at AT TIME ZONE 'UTC' AS DATE) AS day, chat_splits FROM tok),
f AS (SELECT chat_splits, min(day) AS first_day FROM d GROUP BY chat_splits)
SELECT d.day, count(*) AS tokens, count(DISTINCT d.chat_splits) AS distinct_words,
       (SELECT count(*) FROM f WHERE f.first_day = d.day) AS new_words
FROM d GROUP BY d.day
"""

CHAT_TEXT_LENGTH_STATS_SQL = CHAT_CTE + """
, m AS (
  SELECT id, CASE WHEN chattext IS NULL THEN 0 ELSE len(string_split(chattext, ' ')) END AS n
  FROM msg WHERE agentcustind = 'c' AND id IS NOT NULL
)
SELECT id, count(*) AS messages, CAST(sum(n) AS BIGINT) AS total_tokens, avg(n) AS avg_tokens,
       CAST(max(n) AS INTEGER) AS max_tokens
FROM m GROUP BY id
"""

AGENT_CUSTOMER_TURNS_SQL = CHAT_CTE + """
SELECT id,
       count(*) FILTER (WHERE agentcustind = 'c') AS customer_messages,
       count(*) FILTER (WHERE agentcustind = 'a') AS agent_messages,
       count(*) FILTER (WHERE agentcustind IS NULL OR agentcustind NOT IN ('c', 'a')) AS other_messages,
       min(produced_at) AS first_at, max(produced_at) AS last_at
FROM msg WHERE id IS NOT NULL GROUP BY id
"""

CHAT_ACTIVITY_BY_HOUR_SQL = CHAT_CTE + """
SELECT date_trunc('hour', produced_at AT TIME ZONE 'UTC') AS hour, agentcustind,
       count(*) AS messages, count(DISTINCT id) AS chats
FROM msg GROUP BY 1, 2
"""

CHAT_SESSIONS_SQL = CHAT_CTE + """
, o AS (
  SELECT id, produced_at, agentcustind,
         CASE WHEN lag(produced_at) OVER (PARTITION BY id ORDER BY produced_at) IS NULL
                OR produced_at - lag(produced_at) OVER (PARTITION BY id ORDER BY produced_at) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new
  FROM msg WHERE id IS NOT NULL
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY id ORDER BY produced_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM o
)
SELECT id, min(produced_at) AS session_start, max(produced_at) AS session_end, count(*) AS messages,
       count(*) FILTER (WHERE agentcustind = 'c') AS customer_messages
FROM s GROUP BY id, sn
"""

LATE_CHAT_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, produced_at FROM chat_messages),
m AS (
  SELECT *, max(produced_at) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM r
)
SELECT kafka_partition, kafka_offset, produced_at, max_seen,
       CAST(floor((epoch_us(max_seen) - epoch_us(produced_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE produced_at < max_seen - INTERVAL 1 HOUR
"""

TOPIC_DELIVERY_AUDIT_SQL = """
SELECT kafka_partition, count(*) AS records, count(DISTINCT kafka_offset) AS offsets,
       count(*) - count(DISTINCT kafka_offset) AS redelivered,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       min(produced_at) AS min_time, max(produced_at) AS max_time
FROM chat_messages GROUP BY kafka_partition
"""

HEAVY_HITTER_WORDS_SQL = CHAT_CTE + """
, t AS (SELECT chat_splits, count(*) AS est_count FROM tok GROUP BY chat_splits)
SELECT * FROM t WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM t)
"""

CHAT_TOKEN_HISTORY_SQL = CHAT_CTE + "SELECT id, chat_splits FROM tok"

CHAT_HISTORY_BY_DAY_SQL = CHAT_CTE + "SELECT CAST(produced_at AT TIME ZONE 'UTC' AS DATE) AS day, id, chat_splits FROM tok"

CHAT_RAW_LANDING_SQL = "SELECT DISTINCT kafka_partition, kafka_offset, msg_key, value, produced_at FROM chat_messages"

STREAM_STOP_WORD_FILTER_SQL = CHAT_CTE + """
SELECT kafka_partition, kafka_offset, pos, token_no, id, chat_splits FROM tok
"""

WINDOWED_WORD_COUNTS_SQL = CHAT_CTE + """
, w AS (SELECT epoch_us(produced_at) - (epoch_us(produced_at) % 600000000) AS s, chat_splits FROM tok)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, chat_splits,
       count(*) AS cnt
FROM w GROUP BY s, chat_splits
"""

CHAT_RESPONSE_TIMES_SQL = CHAT_CTE + """
, c AS (SELECT id, produced_at AS t FROM msg WHERE id IS NOT NULL AND agentcustind = 'c'),
a AS (SELECT id, produced_at AS t FROM msg WHERE id IS NOT NULL AND agentcustind = 'a'),
w AS (
  SELECT c.id, (epoch_us((SELECT min(a.t) FROM a WHERE a.id = c.id AND a.t > c.t)) - epoch_us(c.t)) / 1000000.0 AS wait
  FROM c
)
SELECT id, count(*) AS customer_messages, count(wait) AS answered, avg(wait) AS avg_response_seconds,
       max(wait) AS max_response_seconds
FROM w GROUP BY id
"""

CHAT_KEYWORDS_SQL = f"""
WITH words AS (
  SELECT * FROM ({CHAT_WORD_COUNTS_SQL}) WHERE id IS NOT NULL AND chat_splits <> ''
), spread AS (
  SELECT chat_splits, count(*) AS df, (SELECT count(DISTINCT id) FROM words) AS chats FROM words GROUP BY 1
), scored AS (
  SELECT id, chat_splits, cnt, round(cnt * ln(chats / df), 6) AS score
  FROM words JOIN spread USING (chat_splits) WHERE df < chats
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, chat_splits) AS INTEGER) AS rank, chat_splits, cnt, score
FROM scored QUALIFY rank <= 10"""

TRENDING_CHAT_WORDS_SQL = CHAT_CTE + """
, daily AS (
  SELECT CAST(produced_at AT TIME ZONE 'UTC' AS DATE) AS day, chat_splits, count(*) AS cnt FROM tok WHERE chat_splits <> '' GROUP BY ALL
), total AS (SELECT day, sum(cnt) AS all_cnt FROM daily GROUP BY day
), past AS (
  SELECT t.day, sum(d.cnt) AS all_used FROM total t JOIN daily d ON d.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY t.day
), used AS (
  SELECT t.day, d.chat_splits, sum(d.cnt) AS used FROM total t JOIN daily d ON d.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY ALL
), expected AS (
  SELECT day, chat_splits, cnt, CAST(all_cnt * coalesce(used, 0) AS DOUBLE) / CAST(all_used AS DOUBLE) AS expected
  FROM daily JOIN total USING (day) JOIN past USING (day) LEFT JOIN used USING (day, chat_splits)
), scored AS (SELECT *, round((cnt - expected) / sqrt(expected + 1), 6) AS score FROM expected)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, chat_splits) AS INTEGER) AS rank, chat_splits, cnt, expected, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

# Waits of more than 15 minutes.
WAITING_CUSTOMER_ALERTS_SQL = CHAT_CTE + """
, turn AS (
  SELECT *, count(*) FILTER (agentcustind = 'a') OVER (
    PARTITION BY id ORDER BY produced_at, kafka_partition, kafka_offset, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS answers
  FROM msg WHERE id IS NOT NULL AND agentcustind IN ('a', 'c')
), wait AS (
  SELECT id, min(produced_at) FILTER (agentcustind = 'c') AS waiting_since,
         count(*) FILTER (agentcustind = 'c') AS customer_messages, min(produced_at) FILTER (agentcustind = 'a') AS answered_at
  FROM turn GROUP BY id, answers
), timed AS (
  SELECT *, epoch_us(coalesce(answered_at, (SELECT max(produced_at) FROM chat_messages))) - epoch_us(waiting_since) AS waited
  FROM wait WHERE customer_messages > 0
)
SELECT id, waiting_since, customer_messages, answered_at, waited // 1000000 AS wait_seconds FROM timed WHERE waited > 900000000
"""

SUGGEST_CHAT_REPLIES_SQL = CHAT_CTE + """
, said AS (
  SELECT *, row_number() OVER (ORDER BY produced_at, kafka_partition, kafka_offset, pos) AS place FROM msg WHERE id IS NOT NULL
), answer AS (
  SELECT id, place, chattext FROM said WHERE agentcustind = 'a' AND regexp_matches(chattext, '[^\\x00-\\x20]')
), bag AS (
  SELECT kafka_partition, kafka_offset, pos, list(DISTINCT chat_splits) AS words FROM tok WHERE chat_splits <> '' GROUP BY ALL
), question AS (
  SELECT q.*, words, a.chattext AS reply
  FROM said q JOIN bag USING (kafka_partition, kafka_offset, pos) ASOF LEFT JOIN answer a ON a.id = q.id AND a.place > q.place
), pair AS (
  SELECT o.place, r.reply, r.place AS other, len(list_intersect(o.words, r.words)) AS shared,
         shared / (len(o.words) + len(r.words) - shared) AS similarity
  FROM question o, question r WHERE o.reply IS NULL AND r.reply IS NOT NULL
), best AS (
  SELECT * FROM pair WHERE similarity >= 0.5
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY similarity DESC, other DESC) = 1
)
SELECT kafka_partition, kafka_offset, pos, id, chattext, best.reply AS reply, similarity
FROM question LEFT JOIN best USING (place) WHERE question.reply IS NULL
"""
