"""Streaming sources for chat topic records and landed text files.

Both give the same record schema as the batch tables, so every transform in
``skein.sources`` runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, msg_key STRING, value STRING, produced_at TIMESTAMP"
)


def kafka_records(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``; offsets are tracked by the query checkpoint.

    A stream whose next offsets are gone from the topic fails rather than skip the lost records.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("produced_at"),
    )


def file_records(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files under ``path``, read as a stream with the record schema."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def text_file_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing under ``path`` (LF-terminated), with file, path and split start."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
