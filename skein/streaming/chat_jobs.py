"""Structured Streaming jobs over the chat topic and over landed plan files.

Every job checkpoints its source offsets and operator state, so a restart
resumes where it stopped, and every sink is idempotent per micro-batch:
batch outputs go to a ``batch_id=<n>`` partition that a replay overwrites,
and keyed results are appended as absolute values with the batch id as
version. Batch ids start anew with a new checkpoint, so a job refuses one when
its target already holds output.

A source of landed files may hold a record twice; such copies are dropped by
their (partition, offset) key, whose state is checkpointed with the offsets. A
topic never gives an offset twice, so with ``copies=False`` no such state is kept.

At scale, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so de-duplication and
count state live on local disk with incremental checkpoints.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.text import utc_date
from skein.operators.frame import PLAN_FIELDS
from skein.plans.cleansing import merged_of, records_of, rejects_of
from skein.sources.chat import (
    CUSTOMER,
    RECORD_KEY,
    all_customer_tokens,
    messages_of_parsed,
    parsed_values,
    remove_stop_words,
    stop_list,
)
from skein.sources.text_files import number_lines
from skein.operators.joins import measured_lookup
from skein.plans.chat import as_sessions, session_pieces, stitch_sessions
from skein.streaming.keyed_store import VERSION, append_version, newest_rows
from skein.streaming.token_history import append_tokens, create_history_table, fold_days, latest_day


@dataclass
class Trigger:
    """When micro-batches run: every ``seconds``, or once over all available data."""

    seconds: float = 2.0
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.seconds} seconds")


def unique_records(records: DataFrame, copies: bool = True) -> DataFrame:
    """Each (partition, offset) once across all micro-batches (checkpointed state)."""
    return records.dropDuplicates(RECORD_KEY) if copies else records


def refuse_new_checkpoint(spark: SparkSession, checkpoint_dir: str, target: str) -> None:
    """Fail when ``target`` holds files but ``checkpoint_dir`` none: new batches would mix with or replace old ones."""

    def holds_files(folder: str) -> bool:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return files.exists(path) and files.listFiles(path, True).hasNext()

    if holds_files(target) and not holds_files(checkpoint_dir):
        raise ValueError(f"{target} holds output of another checkpoint than {checkpoint_dir}")


def token_stream(records: DataFrame, stops: DataFrame, copies: bool = True) -> DataFrame:
    """Kept customer tokens of a record stream, against a static stop list.

    Copies are dropped after parsing, so only customer messages with text are shuffled and remembered.
    """
    msgs = messages_of_parsed(parsed_values(records)).where((F.col("agentcustind") == CUSTOMER) & F.col("chattext").isNotNull())
    return remove_stop_words(all_customer_tokens(msgs.dropDuplicates([*RECORD_KEY, "pos"]) if copies else msgs), stops)


def write_batch_partition(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything written by ``write_batch_partition`` under ``root``, without the batch column."""
    return spark.read.parquet(root).drop("batch_id")


def await_queries(queries: list[StreamingQuery], run_seconds: float | None) -> None:
    """Wait until every query ends, one fails or the run limit passes, then stop the rest."""
    deadline = None if run_seconds is None else time.monotonic() + run_seconds
    while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
        if deadline is not None and time.monotonic() >= deadline:
            break
        time.sleep(0.1)
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_chat_word_counts(
    spark: SparkSession,
    records: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    run_seconds: float | None = 300,
    history_table: str = "chat_token_history",
    counts_table: str = "chat_word_counts_store",
    copies: bool = True,
    publish: Callable[[DataFrame, int], None] | None = None,
    open_days: int = 2,
    fold_every: int = 100,
) -> None:
    """The whole streaming chat job.

    Consumes ``records`` (a record stream from the topic or from files),
    keeps customer tokens without the stop words of ``stop_words`` (loaded
    once and reused by every batch), appends each batch's tokens to the
    ``history_table`` catalog table, and keeps all-time counts per (id, word) in
    checkpointed aggregation state, appending the changed absolute counts as
    versions to ``counts_table``. History and counts are separate
    queries with separate checkpoints. Runs until the source is drained
    (``Trigger(available_now=True)``) or for ``run_seconds``.

    Every ``fold_every`` batches the history's closed days are folded into one
    partition each: those ``open_days`` or more before the latest day of the
    batch. Tokens may still arrive for them.

    ``publish``, a function of the changed counts and the batch id, takes the
    place of the version table, such as ``skein.sinks.files.upsert_documents``
    for a search index.
    """
    trigger = trigger or Trigger()
    refuse_new_checkpoint(spark, checkpoint_dir, out_dir)
    stops = stop_list(stop_words)
    tokens = token_stream(records, stops, copies)
    create_history_table(spark, history_table, f"{out_dir}/history")

    def append_history(batch: DataFrame, batch_id: int) -> None:
        append_tokens(batch, history_table, batch_id)
        if batch_id % fold_every == fold_every - 1:
            latest = latest_day(batch.sparkSession, history_table, batch_id)  # the batch itself would be computed again
            if latest is not None:
                fold_days(batch.sparkSession, history_table, f"{out_dir}/history", latest - dt.timedelta(days=open_days - 1))

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        append_version(batch, counts_table, f"{out_dir}/counts", batch_id)

    history = trigger.apply(
        tokens.writeStream.foreachBatch(append_history).option("checkpointLocation", f"{checkpoint_dir}/history")
    ).start()
    counts = tokens.groupBy("id", "chat_splits").agg(F.count(F.lit(1)).alias("cnt"))
    counter = trigger.apply(
        counts.writeStream.outputMode("update")
        .foreachBatch(publish or append_counts)
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
    ).start()
    await_queries([history, counter], run_seconds)


def run_raw_landing(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
) -> None:
    """Land each (partition, offset) of the topic exactly once as raw Parquet under ``out_dir``."""
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(records.sparkSession, checkpoint_dir, out_dir)
    query = trigger.apply(
        unique_records(records, copies)
        .writeStream.foreachBatch(lambda df, bid: write_batch_partition(df, out_dir, bid))
        .option("checkpointLocation", checkpoint_dir)
    ).start()
    await_queries([query], run_seconds)


def run_stop_word_filter(
    records: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
) -> None:
    """Land the surviving customer tokens of the live stream, per micro-batch, under ``out_dir``."""
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(records.sparkSession, checkpoint_dir, out_dir)
    tokens = token_stream(records, stop_list(stop_words), copies).select(
        "kafka_partition", "kafka_offset", "pos", "token_no", "id", "chat_splits"
    )
    query = trigger.apply(
        tokens.writeStream.foreachBatch(lambda df, bid: write_batch_partition(df, out_dir, bid)).option(
            "checkpointLocation", checkpoint_dir
        )
    ).start()
    await_queries([query], run_seconds)


def run_windowed_word_counts(
    records: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    store_table: str = "windowed_word_counts_store",
    window: str = "10 minutes",
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
) -> None:
    """Customer word counts per event-time window, accepting late records.

    No record is dropped for lateness: each micro-batch adds its own counts of the windows it touches, under its batch
    id, so a batch that is run again replaces what it added. ``store_table`` is a view that sums them up, one
    row for each window and word. No counts are held in state, so a batch costs as much as its own records however many
    windows and words there are.
    """
    trigger = trigger or Trigger(available_now=True)
    spark = records.sparkSession
    refuse_new_checkpoint(spark, checkpoint_dir, out_dir)
    added = f"{store_table}_added"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {added} (window_start TIMESTAMP, window_end TIMESTAMP, chat_splits STRING, cnt BIGINT, "
        f"batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) LOCATION '{out_dir}'"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {store_table} AS SELECT window_start, max(window_end) AS window_end, chat_splits, "
        f"sum(cnt) AS cnt, max(batch_id) AS {VERSION} FROM {added} GROUP BY window_start, chat_splits"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("produced_at", window).alias("w"), "chat_splits").agg(F.count(F.lit(1)).alias("cnt"))
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {added} PARTITION (batch_id = {batch_id}) "
            "SELECT w.start, w.end, chat_splits, cnt FROM {counts}",
            counts=counts,
        )

    tokens = token_stream(records, stop_list(stop_words), copies).select("produced_at", "chat_splits")
    query = trigger.apply(tokens.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)).start()
    await_queries([query], run_seconds)


def window_counts(spark: SparkSession, store_table: str) -> DataFrame:
    """The counts kept by ``run_windowed_word_counts``, one row for each window and word."""
    spark.catalog.refreshTable(f"{store_table}_added")  # batches are added from the stream's own session
    return spark.table(store_table).drop(VERSION)


def run_plan_file_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Trigger | None = None, run_seconds: float | None = None
) -> None:
    """Cleanse plan files as they land, each file once and whole.

    ``lines`` is a stream of ``path, source_file, block, line`` (see
    ``skein.streaming.sources.text_file_lines``). The file source hands each
    new file to exactly one micro-batch, so every file is numbered and
    cleansed whole there; kept records go to ``merged`` and rejects to
    ``rejects``, both per batch and overwritten on replay.
    """
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(lines.sparkSession, checkpoint_dir, out_dir)

    def cleanse(batch: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []
        numbered = number_lines(batch, held)
        split = records_of(numbered, held=held).persist()
        write_batch_partition(merged_of(split), f"{out_dir}/merged", batch_id)
        write_batch_partition(rejects_of(split), f"{out_dir}/rejects", batch_id)
        split.unpersist()
        for frame in held:
            frame.unpersist()

    query = trigger.apply(lines.writeStream.foreachBatch(cleanse).option("checkpointLocation", checkpoint_dir)).start()
    await_queries([query], run_seconds)


def read_merged_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept plan records of every ingested file."""
    return read_batches(spark, f"{out_dir}/merged").select("source_file", "line_no", *PLAN_FIELDS)


def run_daily_active_chats(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    store_table: str = "daily_active_chats_store",
    rsd: float = 0.01,
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
) -> None:
    """Messages and estimated active chats per UTC day, kept by a stream.

    Each day's count and HyperLogLog sketch live in checkpointed state with
    no watermark, so a late record updates its own day and the new absolute
    values are appended to ``store_table``, whose newest row for each day counts.
    """
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(records.sparkSession, checkpoint_dir, out_dir)
    msgs = messages_of_parsed(parsed_values(unique_records(records, copies))).where(F.col("id").isNotNull())
    daily = msgs.groupBy(utc_date("produced_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("id", rsd).alias("approx_chats")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        append_version(batch, store_table, out_dir, batch_id)

    query = trigger.apply(
        daily.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    ).start()
    await_queries([query], run_seconds)


def run_chat_sessions(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    store_table: str = "chat_sessions_store",
    gap_seconds: int = 1800,
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
) -> None:
    """Chat sessions kept by a stream; a late record may merge two stored sessions.

    Each micro-batch cuts its messages into session pieces, takes the stored
    sessions of only the chats it touches, and stitches both again with the
    same gap rule: stored sessions are already maximal, so the result equals
    sessionizing all messages of those chats. ``store_table`` keeps the sessions of a chat
    in one row; ``stored_sessions`` reads them. A batch that is run again after a failure starts from what was
    stored before it, so no message counts twice.
    """
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(records.sparkSession, checkpoint_dir, out_dir)
    msgs = messages_of_parsed(parsed_values(unique_records(records, copies))).where(F.col("id").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        pieces = session_pieces(batch, gap_seconds)
        touched = None
        if spark.catalog.tableExists(store_table):
            touched, small = measured_lookup(batch.select(F.col("id").alias("__t")).distinct())
            stored = stored_sessions(spark, store_table, before=batch_id).join(
                F.broadcast(touched) if small else touched, F.col("id") == F.col("__t"), "left_semi"
            )
            pieces = pieces.unionByName(
                stored.select(
                    "id",
                    F.unix_micros("session_start").alias("start"),
                    F.unix_micros("session_end").alias("end"),
                    "messages",
                    "customer_messages",
                )
            )
        sessions = as_sessions(stitch_sessions(pieces, gap_seconds))
        if not batch.isEmpty():
            own = F.struct(*[c for c in sessions.columns if c != "id"])
            append_version(sessions.groupBy("id").agg(F.collect_list(own).alias("sessions")), store_table, out_dir, batch_id)
        if touched is not None:
            touched.unpersist()
        batch.unpersist()

    query = trigger.apply(msgs.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)).start()
    await_queries([query], run_seconds)


def stored_sessions(spark: SparkSession, store_table: str, before: int | None = None) -> DataFrame:
    """All sessions kept by ``run_chat_sessions``; with ``before``, as they were before that micro-batch."""
    return newest_rows(spark, store_table, ["id"], before).select("id", F.inline("sessions"))
