"""Joins against lookup tables whose size is checked before broadcasting.

A lookup side (per-file statistics, states, stop words, customers) is
broadcast only after an aggregate over it proves it small. Beyond the limit
the join shuffles, except for hot keys of the large side: their rows join a
broadcast of just their lookup rows, so no task receives a key holding a
large share of the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in bytes of its rows rendered as JSON, that is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of a DataFrame, from one distributed aggregate."""
    row = df.select(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven small enough to ship to every executor."""
    _, size = measured_size(df)
    return size <= max_bytes


def measured_lookup(lookup: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Persist a lookup side and say whether it may be broadcast.

    For callers that run once per micro-batch: they join with the returned
    frame and ``unpersist()`` it when the batch is written, so long-running
    streams do not accumulate cached lookups.
    """
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    return lookup, fits_broadcast(lookup, max_bytes)


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    held: list[DataFrame] | None = None,
) -> DataFrame:
    """Join ``fact`` to ``lookup``, broadcasting the lookup only when it is measured small.

    The lookup side is persisted (memory, spilling to disk) so measuring it and
    joining it compute it once; it is appended to ``held`` when given, for
    callers that release it after writing. The large side is never shuffled
    when the broadcast applies, so a key holding a third of the rows costs
    nothing extra.
    """
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(lookup)
    if fits_broadcast(lookup, max_bytes):
        return fact.join(F.broadcast(lookup), on, how)
    if isinstance(on, (str, list)) and how in SPLITTABLE:
        return split_hot_keys_join(fact, lookup, [on] if isinstance(on, str) else on, how, max_bytes)
    return fact.join(lookup, on, how)


# Join types whose result is the union of the results for any split of the large side.
SPLITTABLE = ("inner", "left", "left_outer", "left_semi", "left_anti")

# A key is hot when the large side holds more rows for it than one task should take.
HOT_KEY_ROWS = 1_000_000


def split_hot_keys_join(
    fact: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join a large side to a lookup too big to broadcast, without sending a hot key to one task.

    Keys with more than ``hot_key_rows`` rows on the large side are found by
    a count per key (partially aggregated map-side); there are at most
    rows / ``hot_key_rows`` of them. Rows of those keys join the lookup rows
    of just those keys by broadcast, so they are never shuffled; the other
    rows take a shuffle join. When the hot keys or their lookup rows are too
    big to broadcast, adaptive skew handling is left to split them.
    """
    hot = (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > hot_key_rows)
        .select(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if hot.isEmpty() or not fits_broadcast(hot, max_bytes):
        return fact.join(lookup, keys, how)
    hot_lookup = lookup.join(F.broadcast(hot), keys, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    if not fits_broadcast(hot_lookup, max_bytes):
        return fact.join(lookup, keys, how)
    hot_rows = fact.join(F.broadcast(hot), keys, "left_semi").join(F.broadcast(hot_lookup), keys, how)
    cold_rows = fact.join(F.broadcast(hot), keys, "left_anti").join(lookup, keys, how)
    return hot_rows.unionByName(cold_rows)


def anti_join_values(
    df: DataFrame, column: str, values: DataFrame, value_column: str, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals none of ``values.value_column`` (exact match).

    Written as a left anti join, so no outer-join rows are built and filtered.
    """
    keys = values.select(F.col(value_column).alias("__anti_key")).distinct()
    return lookup_join(df, keys, df[column] == F.col("__anti_key"), "left_anti", max_bytes)
