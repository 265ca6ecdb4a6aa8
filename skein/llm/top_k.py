"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold integers. Each shard of them has, for each dimension, postings grouped by quantised
value. A query weighs a segment of postings by its own component: that is the segment's impact,
counted from the lowest in its dimension. Segments are processed by descending impact. At any time
a vector's score lies between what it has gathered and that plus what the segments ahead can still
add; a vector whose upper bound is below the k-th best lower bound is proven to be no member. The
search stops when few are left, and those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.shared import Workspace

K = 10
SCALE = 1024
LEVELS = 16
SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
# Tasks that search; with more pairs of shards and query blocks, each takes several.
MAX_TASKS = 100_000
# Segments processed between two looks at the bounds.
_STRIDE = 96


def quantised(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Each component x as floor(scale * x); vectors that are null or hold a null or non-finite one are left out."""
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return vectors.where(x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, but for the query's own id.

    Both frames have ``vec_id`` (long) and ``vector`` (array of long; a shorter one is taken to end in
    zeros). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the
    smaller id. A query gets fewer rows if there are fewer vectors, and none if there are none. Rows of
    an equal id are one vector, or one query: the smallest of them.
    """
    workspace = Workspace(vectors.sparkSession, "top_k")
    vectors = workspace.save(vectors)
    queries = workspace.save(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    shards, blocks = -(-vectors.count() // SHARD_VECTORS) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    packed = workspace.save(_packed(vectors, shards).select(F.col("part").alias("shard"), F.col("rows").alias("vectors")))
    asked = _packed(queries, blocks).select(F.col("part").alias("block"), F.col("rows").alias("queries"))
    # Blocks of queries meet shards of vectors; each is a single row.
    pairs = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(workspace.save(asked), "block")
    found = (
        pairs.repartition(min(max(shards * blocks, 1), MAX_TASKS), "shard", "block")
        .select("vectors", "queries")
        .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(vectors: DataFrame, parts: int) -> DataFrame:
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    return vectors.groupBy(part).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))


def _matrix(rows: pa.StructArray, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors filled up with zeros to the same length, ``width`` at least."""
    sizes = rows.field("vector").value_lengths().to_numpy()
    filled = np.zeros((len(rows), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = rows.field("vector").flatten().to_numpy()
    return rows.field("vec_id").to_numpy(), filled


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            query_ids, queries = _matrix(batch.column(1).slice(i, 1).flatten())
            ids, vectors = _matrix(batch.column(0).slice(i, 1).flatten(), queries.shape[1])
            order = np.lexsort((*vectors.T[::-1], ids))  # rows of an equal id are in one shard
            first = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
            ids, vectors = ids[first], vectors[first]
            shard = Shard(ids, vectors)
            for query_id, query in zip(query_ids.tolist(), queries):
                found, scores = shard.best(query_id, query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"]
                )


class Shard:
    """Postings of some vectors: for each dimension and level, which vectors have such a value there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, width = vectors.shape
        self.low = vectors.min(axis=0) if n else np.zeros(width, dtype=np.int64)
        spread = vectors.max(axis=0) - self.low if n else self.low
        self.step = spread // LEVELS + 1
        level = ((vectors - self.low) // self.step).T
        order = np.argsort(level, axis=1, kind="stable")
        self.postings = order.astype(np.int32).ravel()
        counts = np.stack([np.bincount(own, minlength=LEVELS) for own in level]) if width else np.zeros((0, LEVELS), int)
        self.ends = np.cumsum(counts.ravel())
        self.sizes = counts.ravel()

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` other vectors and their scores, best first."""
        query = np.pad(query, (0, self.vectors.shape[1] - len(query)))
        left = self._possible(query, k + 1)  # the query's own vector may be among them
        left = left[self.ids[left] != query_id]
        scores = self.vectors[left] @ query
        order = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][order], scores[order]

    def _possible(self, query: np.ndarray, k: int) -> np.ndarray:
        n, width = self.vectors.shape
        if n <= 4 * k:
            return np.arange(n)
        weight = np.abs(query).astype(np.float64)
        level = np.arange(LEVELS)
        height = np.where(query[:, None] >= 0, level, LEVELS - 1 - level)  # levels above the worst in its dimension
        least = (height * (weight * self.step)[:, None]).ravel()
        error = float(weight @ self.step)  # what quantising hides, in all dimensions
        segments = np.argsort(-least, kind="stable")
        segments = segments[self.sizes[segments] > 0]
        gathered, seen = np.zeros(n), np.zeros(n)
        left = np.arange(n)
        for at in range(0, len(segments), _STRIDE):
            now = segments[at : at + _STRIDE]
            sizes, ends = self.sizes[now], self.ends[now]
            docs = np.concatenate([self.postings[e - s : e] for s, e in zip(sizes.tolist(), ends.tolist())])
            gathered += np.bincount(docs, np.repeat(least[now], sizes), minlength=n)
            seen += np.bincount(docs, minlength=n)
            ahead = least[segments[at + _STRIDE]] if at + _STRIDE < len(segments) else 0.0
            highest = gathered + error + (width - seen) * ahead
            bar = np.partition(gathered, n - k)[n - k]
            left = np.flatnonzero(highest * (1 + 1e-9) >= bar)
            if len(left) <= max(4 * k, n // 64):
                break
        return left
