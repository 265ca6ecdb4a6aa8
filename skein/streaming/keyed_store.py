"""Keyed results of a stream, kept as an ordinary table of versions.

Every micro-batch appends its changed rows with the batch id as version, and
readers take the newest row of each key. A batch that is written again adds
the same rows under the same version, and an older version that comes late is
never the newest, so neither changes what readers see.

The table holds every version. To shorten it, write ``newest_rows`` to a new
table from time to time with an ordinary batch job, or publish to a search
index or database that keeps one document per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"


def append_version(rows: DataFrame, table: str, location: str, version: int) -> None:
    """Append ``rows``, at most one for each key, as a version of their keys. Creates the table if it is absent."""
    versioned = rows.withColumn(VERSION, F.lit(version).cast("bigint"))
    versioned.write.format("parquet").mode("append").option("path", location).saveAsTable(table)


def newest_rows(spark: SparkSession, table: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest row of each key, NULL being a key like any other; with ``before``, as it was before that version."""
    spark.catalog.refreshTable(table)  # batches are appended from the stream's own session
    versions = spark.table(table)
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    values = [c for c in versions.columns if c not in (*keys, VERSION)]
    # One value at a time: numbers and times are then aggregated by hash, while a struct of them needs a sort.
    newest = versions.groupBy(*keys).agg(*[F.max_by(c, VERSION).alias(c) for c in values])
    return newest.select(*[c for c in versions.columns if c != VERSION])
