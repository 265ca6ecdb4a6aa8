"""Alerts for chats in which a customer waits too long for an agent.

A wait begins with the first customer message, or the first one after an agent's message, and ends
with the next agent message. Records may come late or twice, so what was alerted can turn out to be
wrong. The job therefore keeps three tables in one folder, each with a part for every micro-batch
that a replay writes anew:

* ``marks``: who wrote in which chat and when, without the text; a redelivered record leaves a copy
* ``waits``: the waits of all chats, as versions (see ``skein.streaming.keyed_store``)
* ``alerts``: what each micro-batch raises, corrects or withdraws
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.joins import measured_lookup
from skein.sources.chat import AGENT, CUSTOMER, messages_of_parsed, parsed_values
from skein.streaming.chat_jobs import Trigger, await_queries, refuse_new_checkpoint, write_batch_partition
from skein.streaming.keyed_store import VERSION, append_version

ORDER = ["produced_at", "kafka_partition", "kafka_offset", "pos"]
MARKS = "id int, agentcustind string, produced_at timestamp, kafka_partition int, kafka_offset long, pos int, batch_id int"
WAIT = ["id", "first_message"]
LIMIT_SECONDS = 900


def waits_of(messages: DataFrame, copies: bool = True) -> DataFrame:
    """Every wait: ``id``, ``first_message`` (its place in order), ``customer_messages`` and ``answered_at``, null while it lasts.

    Copies of a message count once; with ``copies=False`` there must be none.

    Each hour of a chat is cut at its agent messages first. Only the pieces at an hour's edges
    are then put together over the whole chat, so a very busy chat is never one task's work.
    """
    is_agent = F.col("agentcustind") == AGENT
    is_customer = F.col("agentcustind") == CUSTOMER
    spoken = messages.where("id is not null").where(is_agent | is_customer).select(
        "id", "agentcustind", *ORDER, F.floor(F.unix_seconds("produced_at") / 3600).alias("hour")
    )
    if copies:
        spoken = spoken.repartition("id", "hour").distinct()  # dealt out as the windows need it

    def first(condition: Column) -> list[Column]:
        """The place in order of the first row that meets ``condition``, in columns that are aggregated by hash."""
        return [F.min_by(c, F.when(condition, F.col("row"))).alias(c) for c in ORDER]

    in_hour = Window.partitionBy("id", "hour").orderBy(*ORDER)
    pieces = (
        spoken.withColumn("row", F.row_number().over(in_hour))
        .withColumn("piece", F.count_if(is_agent).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)) - is_agent.cast("int"))
        .groupBy("id", "hour", "piece")
        .agg(
            *first(is_customer),
            F.count_if(is_customer).alias("customer_messages"),
            F.max(F.when(is_agent, F.col("produced_at"))).alias("answered_at"),
        )
    )
    at_edge = (F.col("piece") == 0) | F.col("answered_at").isNull()
    in_chat = Window.partitionBy("id", "inner_hour").orderBy("hour", "piece")
    waits = (
        pieces.withColumn("inner_hour", F.when(~at_edge, F.col("hour")))  # null for all edges of a chat
        .withColumn("row", F.row_number().over(in_chat))
        .withColumn("answers", F.count("answered_at").over(in_chat.rowsBetween(Window.unboundedPreceding, -1)))
        .groupBy("id", "inner_hour", "answers")
        .agg(
            *first(F.col("customer_messages") > 0),
            F.sum("customer_messages").alias("customer_messages"),
            F.max("answered_at").alias("answered_at"),
        )
    )
    return waits.where("customer_messages > 0").select(
        "id", F.struct(*ORDER).alias("first_message"), "customer_messages", "answered_at"
    )


def _waited(until: Column, answered_at: Column | str = "answered_at") -> Column:
    """Microseconds from a wait's first message to its answer, or ``until`` then if there is none."""
    return F.unix_micros(F.coalesce(answered_at, until)) - F.unix_micros("first_message.produced_at")


def _changes(versions: DataFrame, touched: DataFrame, batch_id: int, limit_seconds: int, before, now) -> DataFrame:
    """Waits that a micro-batch ``changed``, and those whose alert it raised or withdrew (``withdrawn``, else null).

    ``versions`` holds the waits stored before the batch and, under its own version, all waits of the
    chats in ``touched``. One aggregate sets both against each other.
    """
    values = ["customer_messages", "answered_at"]
    is_new = F.col(VERSION) == batch_id
    both = versions.groupBy(*WAIT).agg(
        *[F.max_by(c, F.when(~is_new, F.col(VERSION))).alias(f"old_{c}") for c in values],
        *[F.max(F.when(is_new, F.col(c))).alias(c) for c in values],
    ).join(touched.withColumn("touched", F.lit(True)), "id", "left")
    both = both.select(
        *WAIT,
        "old_customer_messages",
        "old_answered_at",
        F.when(F.col("touched"), F.coalesce("customer_messages", F.lit(0))).otherwise(F.col("old_customer_messages")).alias("customer_messages"),
        F.when(F.col("touched"), F.col("answered_at")).otherwise(F.col("old_answered_at")).alias("answered_at"),
    )

    def due(prefix: str, until) -> Column:
        waited = _waited(F.lit(until).cast("timestamp"), f"{prefix}answered_at")
        return F.coalesce((F.col(f"{prefix}customer_messages") > 0) & (waited > limit_seconds * 1_000_000), F.lit(False))

    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values]
    return (
        both.withColumn("changed", ~(same[0] & same[1]))
        .withColumn("was_due", due("old_", before))
        .withColumn("is_due", due("", now))
        .withColumn(
            "withdrawn",
            F.when(F.col("is_due") & (F.col("changed") | ~F.col("was_due")), False).when(F.col("was_due") & ~F.col("is_due"), True),
        )
        .where(F.col("changed") | F.col("withdrawn").isNotNull())
    )


def run_waiting_alerts(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    waits_table: str = "chat_waits_store",
    limit_seconds: int = LIMIT_SECONDS,
    trigger: Trigger | None = None,
    run_seconds: float | None = None,
    copies: bool = True,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Raise an alert as soon as a customer has waited longer than ``limit_seconds``, answered or not.

    Time is that of the latest record, so chats without new messages are alerted, too. Each
    micro-batch writes the alerts that are new or changed, and those withdrawn (``withdrawn``) because
    a late record shows an earlier answer. ``publish`` gets the same rows with the batch id. A batch
    that runs again after a failure gives the same rows under the same id.
    """
    trigger = trigger or Trigger(available_now=True)
    refuse_new_checkpoint(spark, checkpoint_dir, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spoken = messages_of_parsed(parsed_values(batch)).where(F.col("id").isNotNull() & F.col("agentcustind").isin(AGENT, CUSTOMER))
        clock = batch.agg(F.max("produced_at").alias("produced_at"))  # a mark without a chat
        marks = spoken.select("id", "agentcustind", *ORDER).unionByName(clock, allowMissingColumns=True)
        write_batch_partition(marks.repartition("id"), f"{out_dir}/marks", batch_id)

        marks = session.read.schema(MARKS).parquet(f"{out_dir}/marks").where(F.col("batch_id") <= batch_id)
        earlier = F.when(F.col("batch_id") < batch_id, F.col("produced_at"))
        now, before = marks.agg(F.max("produced_at"), F.max(earlier)).first()
        touched, small = measured_lookup(marks.where(F.col("batch_id") == batch_id).where("id is not null").select("id").distinct())
        of_touched = F.broadcast(touched) if small else touched
        versions = waits_of(marks.join(of_touched, "id", "left_semi"), copies).withColumn(VERSION, F.lit(batch_id).cast("bigint"))
        if session.catalog.tableExists(waits_table):
            session.catalog.refreshTable(waits_table)
            versions = versions.unionByName(session.table(waits_table).where(F.col(VERSION) < batch_id))
        changes = _changes(versions, of_touched, batch_id, limit_seconds, before, now).persist(StorageLevel.MEMORY_AND_DISK)

        wait = [*WAIT, "customer_messages", "answered_at"]
        withdrawn = F.col("withdrawn")
        alerts = changes.where(withdrawn.isNotNull()).select(
            *WAIT, *[F.when(withdrawn, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in wait[2:]], "withdrawn"
        )
        write_batch_partition(alerts, f"{out_dir}/alerts", batch_id)
        append_version(changes.where("changed").select(*wait), waits_table, f"{out_dir}/waits", batch_id)  # last, as it drops what is kept of the table
        changes.unpersist()
        if publish:
            publish(session.read.parquet(f"{out_dir}/alerts/batch_id={batch_id}"), batch_id)
        touched.unpersist()

    query = trigger.apply(
        records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    ).start()
    await_queries([query], run_seconds)


def alerts_raised(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts that stand, with the whole seconds waited until the answer or the latest record."""
    now = spark.read.schema(MARKS).parquet(f"{out_dir}/marks").agg(F.max("produced_at")).first()[0]
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    newest = alerts.groupBy(*WAIT).agg(*[F.max_by(c, "batch_id").alias(c) for c in ("customer_messages", "answered_at", "withdrawn")])
    return newest.where("not withdrawn").select(
        "id",
        F.col("first_message.produced_at").alias("waiting_since"),
        "customer_messages",
        "answered_at",
        F.floor(_waited(F.lit(now).cast("timestamp")) / 1_000_000).alias("wait_seconds"),
    )
