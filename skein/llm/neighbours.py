"""Approximate nearest neighbours by few stable projections and kd-trees over them.

Gaussian projections keep distances in a known way: the squared projected distance of two vectors,
divided by their squared distance, follows a chi-square distribution. A kd-tree yields the vectors
by growing projected distance, and each is measured exactly. The search stops once a vector as near
as the k-th best so far would, with the wanted certainty, have shown up already.

The upper part of the tree deals the vectors to cells. A query first searches its own cell; with
the distance found there the same test tells which other cells it has to visit at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.shared import Workspace, labelled_sample
from skein.operators.joins import lookup_join

K = 10
DIRECTIONS = 8
# Chance that a true neighbour at the distance of the k-th best has shown up when the search stops.
CERTAINTY = 0.97
# Vectors in one kd-tree, queries that meet it at a time, and vectors in one of its leaves.
PART_VECTORS, QUERY_BLOCK, LEAF = 8192, 1024, 32
# The upper tree is fitted on so many vectors, and has so many cells at most. Fuller cells hold several trees.
SAMPLE_VECTORS, MAX_CELLS = 65_536, 1024

_VECTOR = "vec_id long, vector array<double>"


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = K,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    certainty: float = CERTAINTY,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance, but for the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance; equal ones go by the
    smaller id. Vectors that are null, zero, or hold a null or non-finite component take no part; a shorter
    vector is taken to end in zeros. Rows of an equal id count once, by the nearest of them; of a
    repeated query the smallest vector is used. Every vector is indexed, and other columns are ignored.
    """
    workspace = Workspace(vectors.sparkSession, "neighbours")
    vectors = workspace.save(_usable(vectors, id_column, vector_column))
    queries = workspace.save(_usable(queries, id_column, vector_column).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    total, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = labelled_sample(vectors, "vec_id", SAMPLE_VECTORS).select("vector").toArrow()
    tree = _Tree(_matrix(sample.column("vector").combine_chunks(), width), min(MAX_CELLS, -(-total // PART_VECTORS)), certainty)

    placed = vectors.mapInArrow(tree.place, f"{_VECTOR}, cell int")
    sizes = workspace.save(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")
    parts = workspace.save(
        lookup_join(placed, sizes, "cell").groupBy("cell", part).agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors"))
    )
    blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def search(asked: DataFrame) -> DataFrame:
        """``asked`` has a row for each query and cell, with the distance within which new neighbours count."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
        each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        dealt = (
            lookup_join(asked, sizes, "cell")
            .groupBy("cell", "parts", block)
            .agg(F.collect_list(F.struct("vec_id", "vector", "within")).alias("queries"))
            .select("cell", each_part, "queries")
        )
        pairs = parts.join(dealt, ["cell", "part"]).select("vectors", "queries")
        return pairs.mapInArrow(lambda batches: _search(batches, tree, k), "query_id long, vec_id long, score double")

    home = queries.mapInArrow(tree.place, f"{_VECTOR}, cell int").withColumn("within", F.lit(float("inf")))
    first = workspace.save(search(home))
    bounds = _ranked(first, k).groupBy("query_id").agg(F.max("score").alias("score"), F.count(F.lit(1)).alias("n"))
    within = F.when(F.col("n") == k, F.col("score")).otherwise(float("inf"))
    bounds = bounds.select(F.col("query_id").alias("vec_id"), within.alias("within"))
    bounded = queries.join(bounds, "vec_id", "left").withColumn("within", F.coalesce("within", F.lit(float("inf"))))
    elsewhere = bounded.mapInArrow(tree.other_cells, f"{_VECTOR}, within double, cell int")
    return _ranked(first.unionByName(search(elsewhere)), k)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    usable = F.col(id_column).isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)
    return vectors.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), x.alias("vector"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    different = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return different.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros or cut to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return filled[:, :width]


def _quantile(certainty: float, degrees: int) -> float:
    """Value that a chi-square variable of an even number of degrees stays below with the given chance."""
    low, high = 0.0, 100.0 * degrees
    for _ in range(100):
        half = (low + high) / 4
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= half / i
            total += term
        low, high = (2 * half, high) if 1 - exp(-half) * total < certainty else (low, 2 * half)
    return high


class _Tree:
    """Projections, and the boxes of projected space that make up the cells."""

    def __init__(self, sample: np.ndarray, cells: int, certainty: float):
        self.width = sample.shape[1]
        self.directions = np.random.default_rng(11).standard_normal((self.width, DIRECTIONS))
        self.stop = _quantile(certainty, DIRECTIONS)
        self.low, self.high, _ = _split(self.projected(sample), max(1, cells), np.inf)

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the cell that each vector lies in."""
        for batch in batches:
            points = self.projected(_matrix(batch.column(1), self.width))
            cell = np.zeros(len(points), dtype=np.int32)
            for i, (low, high) in enumerate(zip(self.low, self.high)):
                cell[((points >= low) & (points < high)).all(axis=1)] = i
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cell)], ["vec_id", "vector", "cell"])

    def other_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each cell but the query's own that may hold a nearer vector."""
        for batch in batches:
            points = self.projected(_matrix(batch.column(1), self.width))
            away = np.stack([_gaps(p, self.low, self.high) for p in points]) if len(points) else np.zeros((0, len(self.low)))
            row, cell = np.nonzero((away > 0) & (away < self.stop * batch.column(2).to_numpy()[:, None] ** 2))
            for a in range(0, len(row), QUERY_BLOCK):
                own = batch.take(pa.array(row[a : a + QUERY_BLOCK]))
                cells = pa.array(cell[a : a + QUERY_BLOCK].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*own.columns, cells], ["vec_id", "vector", "within", "cell"])


def _gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    outside = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", outside, outside)


def _split(points: np.ndarray, boxes: int, most: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Boxes that fill all space, halved at medians until there are ``boxes`` or none holds over ``most`` points."""
    edge = np.full(points.shape[1], np.inf)
    waiting, done = [(np.arange(len(points)), -edge, edge)], []
    while waiting:
        waiting.sort(key=lambda x: len(x[0]))
        own, low, high = waiting.pop()
        values = points[own]
        if len(own) < 2 or len(own) <= (0 if most == np.inf else most) or len(waiting) + len(done) + 1 >= boxes:
            done.append((own, low, high))
            continue
        widest = int(np.argmax(np.ptp(values, axis=0)))
        middle = np.median(values[:, widest])
        left = values[:, widest] < middle
        if not left.any():  # most are equal: what is above them goes apart
            middle = np.nextafter(middle, np.inf)
            left = values[:, widest] < middle
        if left.all():
            done.append((own, low, high))
            continue
        left_high, right_low = high.copy(), low.copy()
        left_high[widest] = right_low[widest] = middle
        waiting += [(own[left], low, left_high), (own[~left], right_low, high)]
    own, low, high = zip(*done)
    return np.stack(low), np.stack(high), list(own)


class _Part:
    """Vectors in the order of a kd-tree's leaves, with the box around each leaf."""

    def __init__(self, rows: pa.StructArray, tree: _Tree):
        vectors = _matrix(rows.field("vector"), tree.width)
        points = tree.projected(vectors)
        _, _, leaves = _split(points, len(points), LEAF)
        leaves = [leaf for leaf in leaves if len(leaf)]
        order = np.concatenate(leaves)
        self.ids, self.vectors = rows.field("vec_id").to_numpy()[order], vectors[order]
        self.at = np.cumsum([0, *map(len, leaves)])
        self.low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in leaves])

    def nearest(self, query_id: int, query: np.ndarray, point: np.ndarray, within: float, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest, leaf after leaf by growing projected distance."""
        away = _gaps(point, self.low, self.high)
        order = np.argsort(away, kind="stable")
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and away[order[at]] <= stop * within * within:
            rows = np.concatenate([np.arange(self.at[i], self.at[i + 1]) for i in order[at : at + step]])
            rows = rows[self.ids[rows] != query_id]
            apart = self.vectors[rows] - query
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, np.sqrt(np.einsum("ij,ij->i", apart, apart))])
            best = np.lexsort((scores, ids))
            best = best[np.diff(ids[best], prepend=-1 - ids[best[:1]]) != 0]  # the nearest row of each id
            best = best[np.lexsort((ids[best], scores[best]))][:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                within = min(within, float(scores[-1]))
            at, step = at + step, 2 * step
        return ids, scores


def _search(batches: Iterator[pa.RecordBatch], tree: _Tree, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part = _Part(batch.column(0).slice(i, 1).flatten(), tree)
            asked = batch.column(1).slice(i, 1).flatten()
            queries = _matrix(asked.field("vector"), tree.width)
            points = tree.projected(queries)
            for query_id, query, point, within in zip(asked.field("vec_id").to_pylist(), queries, points, asked.field("within").to_pylist()):
                ids, scores = part.nearest(query_id, query, point, within, k, tree.stop)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])
