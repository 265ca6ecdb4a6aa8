"""Chat analytics over the message topic: word counts, dashboards, activity and delivery audits.

Customer words are the tokens of messages whose speaker indicator is
exactly 'c', split at single spaces, minus an exact-match stop list. The
batch queries here compute over the whole topic what the streaming job
maintains incrementally (see ``skein.streaming``).

Queries take ``(spark, root)`` where ``root`` holds ``chat_messages`` and
``stop_words``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import tokenize, utc_date, utc_hour
from skein.operators.joins import lookup_join
from skein.operators.relational import cache_shared
from skein.session import run_dir, table
from skein.sinks.files import read_bulk_documents, write_bulk_documents, write_parquet
from skein.sources.chat import (
    AGENT,
    CUSTOMER,
    RECORD_KEY,
    TOKEN_COLUMNS,
    all_customer_tokens,
    distinct_records,
    messages_of_parsed,
    parse_messages,
    parsed_values,
    remove_stop_words,
    stop_list,
    word_counts,
)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "chat_messages")


def _stops(spark: SparkSession, root: str) -> DataFrame:
    return stop_list(table(spark, root, "stop_words"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_messages(_records(spark, root))


def turns(spark: SparkSession, root: str) -> DataFrame:
    """Who wrote when in which chat, without the texts."""
    return parse_messages(_records(spark, root), ["id", "agentcustind", "produced_at"])


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return remove_stop_words(all_customer_tokens(messages(spark, root)), _stops(spark, root))


def counts(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(tokens(spark, root))


# ---------------------------------------------------------------- parsing and words


def parse_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the chat topic, each delivered record counted once, malformed JSON dropped."""
    return messages(spark, root)


def quarantine_bad_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records or messages the job cannot use, with a reason; written apart from good messages.

    'invalid_json': the value does not parse; 'no_message': valid JSON with
    no object in it; 'bad_id': a message whose id is not an integer.
    """
    # Parsed records feed both outputs: keep them instead of parsing twice.
    parsed = cache_shared(parsed_values(distinct_records(_records(spark, root))))
    has_object = F.exists(
        F.col("elements"), lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull()
    )
    record_level = parsed.where(F.col("doc").isNull() | ~F.coalesce(has_object, F.lit(False))).select(
        *RECORD_KEY,
        F.lit(None).cast("int").alias("pos"),
        F.when(F.col("doc").isNull(), F.lit("invalid_json")).otherwise(F.lit("no_message")).alias("reason"),
        "value",
    )
    msgs = messages_of_parsed(parsed, "value")
    bad_ids = msgs.where(F.col("id").isNull()).select(*RECORD_KEY, "pos", F.lit("bad_id").alias("reason"), "value")
    quarantine = record_level.unionByName(bad_ids)
    out = run_dir(spark, "quarantine_bad_chat_messages")
    write_parquet(msgs.where(F.col("id").isNotNull()).drop("value"), f"{out}/messages")
    write_parquet(quarantine, f"{out}/quarantine")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/quarantine")


def customer_chat_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Kept customer tokens: customer messages split on single spaces, stop words removed."""
    return tokens(spark, root).select(*TOKEN_COLUMNS)


def chat_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time count of each customer word per chat id (the chat job in batch form)."""
    return counts(spark, root)


def top_chat_words(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent (chat, word) pairs, ranked with ties broken by id then word.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n, never a full sort.
    """
    order = [F.col("cnt").desc(), F.col("id").asc_nulls_last(), F.col("chat_splits").asc()]
    top = counts(spark, root).orderBy(*order).limit(n)
    # The rank window runs over the n rows left after the limit, never over all counts.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "chat_splits", "cnt"
    )


def chat_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard metrics: chats, distinct customer words and counted tokens."""
    c = counts(spark, root)
    return c.agg(
        F.count_distinct("id").alias("chats"),
        F.count_distinct("chat_splits").alias("distinct_words"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tokens"),
    )


def word_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` words over all chats and their share of all counted tokens."""
    totals = counts(spark, root).groupBy("chat_splits").agg(F.sum("cnt").cast("bigint").alias("total"))
    grand = totals.agg(F.sum("total")).scalar()
    top = totals.orderBy(F.col("total").desc(), F.col("chat_splits").asc()).limit(n)
    return top.select("chat_splits", "total", (F.col("total") / grand).alias("share"))


def user_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counted tokens and distinct words per chat id."""
    return counts(spark, root).groupBy("id").agg(
        F.sum("cnt").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


def stop_word_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Tokens each stop word removes and its share of all customer tokens before removal."""
    words = all_customer_tokens(messages(spark, root)).groupBy("chat_splits").agg(F.count(F.lit(1)).alias("removed"))
    stops = _stops(spark, root)
    total = words.agg(F.sum("removed")).scalar()
    hits = lookup_join(words.withColumnRenamed("chat_splits", "stopword"), stops, "stopword", "left_semi")
    per_word = stops.join(hits, "stopword", "left").select(
        "stopword", F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed")
    )
    return per_word.select("stopword", "removed", F.try_divide(F.col("removed"), total).alias("share"))


def chat_vocabulary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: customer tokens, distinct words, and words seen for the first time."""
    per_day_word = (
        tokens(spark, root)
        .select(utc_date("produced_at").alias("day"), "chat_splits")
        .groupBy("day", "chat_splits")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_day_word.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    first_seen = per_day_word.groupBy("chat_splits").agg(F.min("day").alias("day"))
    new_words = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    return per_day.join(new_words, "day", "left").select(
        "day", "tokens", "distinct_words", F.coalesce(F.col("new_words"), F.lit(0)).alias("new_words")
    )


def chat_text_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per chat: customer messages and their length in tokens, stop words included."""
    msgs = messages(spark, root).where((F.col("agentcustind") == CUSTOMER) & F.col("id").isNotNull())
    length = F.when(F.col("chattext").isNull(), F.lit(0)).otherwise(F.size(tokenize("chattext")))
    return (
        msgs.select("id", length.alias("n"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("n").cast("bigint").alias("total_tokens"),
            F.avg("n").alias("avg_tokens"),
            F.max("n").cast("int").alias("max_tokens"),
        )
    )


def chat_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each chat apart: frequent in it and found in few others."""
    words = counts(spark, root).where("id is not null and chat_splits != ''")
    chats = words.agg(F.count_distinct("id")).scalar()
    spread = words.groupBy("chat_splits").agg(F.count(F.lit(1)).alias("df"))
    scored = lookup_join(words, spread.where(F.col("df") < chats), "chat_splits").withColumn(
        "score", F.round(F.col("cnt") * F.ln(chats / F.col("df")), 6)
    )
    best_first = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("chat_splits"))
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("id", "rank", "chat_splits", "cnt", "score")


def chat_index_documents(spark: SparkSession, root: str, index: str = "chatidx/freqwords") -> DataFrame:
    """The word counts as bulk-load files of the dashboard's search index, read back from them."""
    out = run_dir(spark, "chat_index_documents")
    write_bulk_documents(counts(spark, root), index, ["id", "chat_splits"], out)
    return read_bulk_documents(spark, out, "id int, chat_splits string, cnt bigint")


# ---------------------------------------------------------------- activity


def agent_customer_turns(spark: SparkSession, root: str) -> DataFrame:
    """Per chat: customer, agent and other messages, and when the chat was active."""
    msgs = turns(spark, root).where(F.col("id").isNotNull())
    who = F.col("agentcustind")
    return msgs.groupBy("id").agg(
        F.count_if(who == CUSTOMER).alias("customer_messages"),
        F.count_if(who == AGENT).alias("agent_messages"),
        F.count_if(who.isNull() | ~who.isin(CUSTOMER, AGENT)).alias("other_messages"),
        F.min("produced_at").alias("first_at"),
        F.max("produced_at").alias("last_at"),
    )


def chat_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct chats per UTC hour and speaker indicator."""
    msgs = turns(spark, root)
    return msgs.groupBy(utc_hour("produced_at").alias("hour"), "agentcustind").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("chats")
    )


def session_pieces(msgs: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions cut inside fixed time chunks: ``id, start, end`` (epoch microseconds), counts.

    Each (chat, chunk) is ordered by a window of its own, so a hot chat is
    spread over as many tasks as it has chunks.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    m = msgs.select(
        "id",
        (F.col("agentcustind") == CUSTOMER).alias("is_c"),
        F.unix_micros("produced_at").alias("t"),
    ).withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy("id", "chunk").orderBy("t")
    prev = F.lag("t").over(in_chunk)
    starts = F.when(prev.isNull() | (F.col("t") - prev > gap), 1).otherwise(0)
    local = m.withColumn("local", F.sum(starts).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy("id", "chunk", "local").agg(
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_c").alias("customer_messages"),
    ).select("id", "start", "end", "messages", "customer_messages")


def stitch_sessions(pieces: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge time-ordered pieces of each chat whose gap is at most ``gap_seconds``.

    A chat has at most (time span / gap + chunks) pieces, so ordering them
    per chat stays small however many messages the chat holds.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    per_chat = Window.partitionBy("id").orderBy("start", "end")
    prev_end = F.max("end").over(per_chat.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col("start") - prev_end > gap), 1).otherwise(0)
    numbered = pieces.withColumn("session", F.sum(new).over(per_chat.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("customer_messages").cast("bigint").alias("customer_messages"),
    ).select("id", "start", "end", "messages", "customer_messages")


def as_sessions(stitched: DataFrame) -> DataFrame:
    """Stitched sessions with their bounds as timestamps."""
    return stitched.select(
        "id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "messages",
        "customer_messages",
    )


def sessionize(msgs: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Split each chat's messages into sessions separated by more than ``gap_seconds`` of silence.

    A hot chat is never ordered in one task: messages are first cut into
    sessions inside fixed time chunks (window per chat and chunk), the
    per-chunk sessions are aggregated, and only those few rows per chat are
    stitched across chunk borders.
    """
    return as_sessions(stitch_sessions(session_pieces(msgs, gap_seconds, chunk_seconds), gap_seconds))


def chat_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each chat, separated by more than thirty minutes of silence."""
    return sessionize(turns(spark, root).where(F.col("id").isNotNull()), gap_seconds)


# ---------------------------------------------------------------- delivery


def late_records(records: DataFrame, lateness_seconds: int = 3600, block: int = 100_000) -> DataFrame:
    """Records whose time is more than ``lateness_seconds`` behind what their partition already delivered.

    The running maximum of earlier offsets is computed per block of
    ``block`` offsets (a window inside each block) plus the maximum of all
    earlier blocks (a window over one row per block), so a topic partition is
    spread over many tasks instead of being ordered in one. Redelivered
    copies share their offset and time, so they never change a maximum and
    are dropped only from the (small) result.
    """
    r = records.select(*RECORD_KEY, "produced_at").withColumn(
        "block", F.floor(F.col("kafka_offset") / F.lit(block))
    )
    earlier = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    r = r.withColumn("in_block", F.max("produced_at").over(earlier))
    blocks = (
        records.select(*RECORD_KEY, "produced_at")
        .withColumn("block", F.floor(F.col("kafka_offset") / F.lit(block)))
        .groupBy("kafka_partition", "block")
        .agg(F.max("produced_at").alias("block_max"))
    )
    before = Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("kafka_partition", "block", F.max("block_max").over(before).alias("prior"))
    r = lookup_join(r, blocks, ["kafka_partition", "block"], "left")
    max_seen = F.greatest("in_block", "prior")
    behind = F.unix_micros(max_seen) - F.unix_micros("produced_at")
    late = r.select(
        *RECORD_KEY, "produced_at", max_seen.alias("max_seen"), behind.alias("behind")
    ).where(F.col("behind") > F.lit(lateness_seconds * 1_000_000))
    return late.select(
        *RECORD_KEY,
        "produced_at",
        "max_seen",
        F.floor(F.col("behind") / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    ).dropDuplicates(RECORD_KEY)


def late_chat_records(spark: SparkSession, root: str, lateness_seconds: int = 3600) -> DataFrame:
    """Chat records more than an hour behind what their partition had already delivered."""
    return late_records(_records(spark, root), lateness_seconds)


def topic_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, redeliveries, offset range, gaps and time range."""
    per_offset = (
        _records(spark, root)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("produced_at").alias("t0"),
            F.max("produced_at").alias("t1"),
        )
    )
    audit = per_offset.groupBy("kafka_partition").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("offsets"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("t0").alias("min_time"),
        F.max("t1").alias("max_time"),
    )
    return audit.select(
        "kafka_partition",
        "records",
        "offsets",
        (F.col("records") - F.col("offsets")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("missing_offsets"),
        "min_time",
        "max_time",
    )


# ---------------------------------------------------------------- estimates


def approx_distinct_words_per_chat(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog estimate of each chat's distinct customer words, straight from the tokens.

    No exact (chat, word) grouping is built: each chat keeps one sketch, merged
    map-side. A sketch takes a few bytes a word until it has reached its full size,
    so many chats of few words need little memory.
    """
    buckets = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    sketch = F.hll_sketch_agg(F.xxhash64("chat_splits"), buckets)  # a sketch leaves out empty text, but not its hash
    return tokens(spark, root).groupBy("id").agg(F.hll_sketch_estimate(sketch).alias("approx_words"))


def approx_heavy_hitter_words(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Words making up at least ``phi`` of all customer tokens, with their counts.

    Per-word totals are partially aggregated map-side, so each task ships
    one row per distinct word it saw; the threshold is a scalar subquery.
    The counts are exact, well inside the allowed error.
    """
    totals = tokens(spark, root).groupBy("chat_splits").agg(F.count(F.lit(1)).alias("est_count"))
    grand = totals.agg(F.sum("est_count")).scalar()
    return totals.where(F.col("est_count") >= F.lit(phi) * grand)


def approx_daily_active_chats(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Messages per UTC day (exact) and an estimate of the distinct chats active that day."""
    msgs = turns(spark, root).where(F.col("id").isNotNull())
    return msgs.groupBy(utc_date("produced_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("id", rsd).alias("approx_chats")
    )


def response_times(msgs: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per chat: customer messages, how many got a later agent message, and the wait in seconds.

    The next agent message after each customer message is found inside
    fixed time chunks (window per chat and chunk); customer messages left
    unanswered in their chunk take the first agent message of the next
    chunk that has one, found over one row per chunk. No chat is ordered in
    a single task.
    """
    m = msgs.where(F.col("agentcustind").isin(CUSTOMER, AGENT)).select(
        "id",
        (F.col("agentcustind") == AGENT).alias("is_agent"),
        F.unix_micros("produced_at").alias("t"),
    ).withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)))
    agent_t = F.when(F.col("is_agent"), F.col("t"))
    later = Window.partitionBy("id", "chunk").orderBy("t").rangeBetween(1, Window.unboundedFollowing)
    m = m.withColumn("reply_in_chunk", F.min(agent_t).over(later))
    chunks = m.groupBy("id", "chunk").agg(F.min(agent_t).alias("first_agent"))
    following = Window.partitionBy("id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select("id", "chunk", F.min("first_agent").over(following).alias("reply_later"))
    cust = lookup_join(m.where(~F.col("is_agent")), chunks, ["id", "chunk"], "left")
    wait = (F.coalesce(F.col("reply_in_chunk"), F.col("reply_later")) - F.col("t")) / F.lit(1_000_000.0)
    return (
        cust.select("id", wait.alias("wait"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("customer_messages"),
            F.count("wait").alias("answered"),
            F.avg("wait").alias("avg_response_seconds"),
            F.max("wait").alias("max_response_seconds"),
        )
    )


def chat_response_times(spark: SparkSession, root: str) -> DataFrame:
    """How quickly agents answer: per chat, waits from a customer message to the next agent message."""
    return response_times(turns(spark, root).where(F.col("id").isNotNull()))
