"""The token history of the chat job: a catalog table that can grow for months.

Micro-batches add their tokens as partitions ``(batch_id, day)``. Once a day is
closed, an ordinary batch job folds its partitions into one, so the table
grows by a partition a day however short the batches are.

A folded partition is numbered ``-1 - newest batch in it``. That tells which
batches of the day it holds: if such a batch is written once more after a
failure, its tokens of that day are left out, and partitions that a fold had
no time to drop are ignored. A token that comes late for a folded day is in a newer
batch; it is read beside the folded partition and goes into it at the next fold.

Dropping a partition leaves its files where they are, so running reads end
well; whoever owns the storage may delete files of dropped partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import utc_date

TOKEN_DDL = "kafka_partition INT, kafka_offset BIGINT, pos INT, token_no INT, id INT, chat_splits STRING"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
TOKEN_COLUMNS = [column.split()[0] for column in TOKEN_DDL.split(", ")]


def create_history_table(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TOKEN_DDL}, batch_id BIGINT, day DATE) USING parquet "
        f"PARTITIONED BY (batch_id, day) LOCATION '{location}'"
    )


def append_tokens(tokens: DataFrame, name: str, batch_id: int) -> None:
    """Add a batch's tokens by the UTC day of ``produced_at``; writing the batch again replaces it."""
    spark = tokens.sparkSession
    folded = [day for day, batches in _partitions(spark, name).items() if batch_id <= _folded_until(batches)]
    rows = tokens.select(*TOKEN_COLUMNS, utc_date("produced_at").alias("day"))
    if folded:
        rows = rows.where(~F.col("day").isin(folded))
    view = f"skein_tokens_of_batch_{batch_id}"
    rows.createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (batch_id = {batch_id}, day) "
        f"SELECT /*+ REBALANCE(day) */ {', '.join(TOKEN_COLUMNS)}, day FROM {view}"
    )
    spark.catalog.dropTempView(view)


def fold_days(spark: SparkSession, name: str, location: str, before: dt.date | None = None) -> int:
    """Fold each day earlier than ``before`` (all days without it) into one partition; returns how many were folded.

    The folded days are written to a new folder under ``location`` and then named in the catalog. Run it between
    micro-batches or beside the stream, as often as wanted.
    """
    closed = {day: b for day, b in sorted(_partitions(spark, name).items()) if before is None or day < before}
    current = {day: _current(batches) for day, batches in closed.items()}
    folds = {day: -1 - max(*held, _folded_until(closed[day])) for day, held in current.items() if len(held) > 1 or min(held) >= 0}
    if folds:
        folder = f"{location.rstrip('/')}/folded-{uuid.uuid4().hex}"
        rows = read_history(spark, name).where(F.col("day").isin(list(folds)))
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(folder)  # all days in one job
        added = " ".join(
            f"PARTITION (batch_id = {number}, day = DATE '{day}') LOCATION '{folder}/day={day}'" for day, number in folds.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {added}")
        current |= {day: [number] for day, number in folds.items()}
    drops = [
        f"PARTITION (batch_id = {b}, day = DATE '{day}')" for day, batches in closed.items() for b in batches if b not in current[day]
    ]
    if drops:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(drops)}")
    return len(folds)


def latest_day(spark: SparkSession, name: str, batch_id: int) -> dt.date | None:
    """The latest day that a batch added tokens for, as the catalog names it."""
    return max((day for day, batches in _partitions(spark, name).items() if batch_id in batches), default=None)


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """Every token once, with its ``day``."""
    spark.catalog.refreshTable(name)
    superseded = [
        F.struct(F.lit(batch).cast("bigint").alias("batch_id"), F.lit(day).alias("day"))
        for day, batches in _partitions(spark, name).items()
        for batch in batches
        if batch not in _current(batches)
    ]
    tokens = spark.table(name)
    if superseded:
        tokens = tokens.where(~F.struct("batch_id", "day").isin(superseded))
    return tokens.select("day", *TOKEN_COLUMNS)


def _partitions(spark: SparkSession, name: str) -> dict[dt.date, list[int]]:
    """Batch ids of the partitions of each day; tokens without a time stay in the partitions of their batches."""
    found: dict[dt.date, list[int]] = {}
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        batch, day = (part.partition("=")[2] for part in row[0].split("/"))
        if day != NO_DAY:
            found.setdefault(dt.date.fromisoformat(day), []).append(int(batch))
    return found


def _folded_until(batches: list[int]) -> int:
    """The newest batch in the day's folded partition, -1 if there is none."""
    return max((-1 - b for b in batches if b < 0), default=-1)


def _current(batches: list[int]) -> list[int]:
    """The partitions of a day that hold its tokens: the last folded one and newer batches."""
    until = _folded_until(batches)
    return [b for b in batches if b > until or (b < 0 and -1 - b == until)]
