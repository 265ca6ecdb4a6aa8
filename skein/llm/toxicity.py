"""Toxicity scores by logistic regression, fitted with FTRL-proximal.

Features are hashed words, word pairs and skip-grams. Every coordinate has its own learning rate,
and the L1 penalty leaves most weights at zero, so the model is small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.shared import labelled_sample
from skein.llm.text_features import FEATURE_BITS, batch_features, feature_lists, word_and_skip_grams

# Labelled documents that the model is fitted on, at most about.
TRAINING_ROWS = 12_000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the optimiser: learning rate, its smoothing, L1 and L2 penalties, passes over the rows."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 3

    def fit(self, features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Weights by feature number; the last one is the constant."""
        size = (1 << FEATURE_BITS) + 1
        z, n = np.zeros(size), np.zeros(size)
        for _ in range(self.passes):
            for own, label in zip(features, labels):
                at = np.append(own, size - 1)
                weights = self._weights(z[at], n[at])
                slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
                rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / self.alpha
                z[at] += slope - rate * weights
                n[at] += slope * slope
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def fit_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS, settings: Ftrl = Ftrl()) -> dict[int, float]:
    """Fit on rows of ``id``, ``text`` and ``label`` (0 or 1; others are left out). Returns the weights that aren't zero.

    At most about ``training_rows`` rows are used, in one task. Without rows all weights are zero.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = feature_lists(list(batch_features(batch.column(1), word_and_skip_grams)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), found], ["id", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            order = np.random.default_rng(5).permutation(np.argsort(rows.column("id").to_numpy(), kind="stable"))
            own = rows.column("features")
            weights = settings.fit([own[i].values.to_numpy() for i in order.tolist()], rows.column("label").to_numpy()[order])
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    known = labelled.where(F.col("label").isin(0, 1)).select("id", "text", F.col("label").cast("int").alias("label"))
    rows = labelled_sample(known, "id", training_rows)
    found = (
        rows.mapInArrow(features, "id long, label int, features array<int>")
        .repartition(1)
        .mapInArrow(fit, "feature long, weight double")
    )
    return {row["feature"]: row["weight"] for row in found.collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score``, the chance that the text is toxic. Null and empty texts get the constant's."""
    numbers, values = np.array([*weights], dtype=np.int64), np.array([*weights.values()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
        table[numbers] = values
        for batch in batches:
            sums = [table[own].sum() for own in batch_features(batch.column(1), word_and_skip_grams)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=np.float64) + table[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = picked.select("id", F.lit(0.0).alias("score")).schema
    return picked.mapInArrow(score, schema).withColumnRenamed("id", id_column)
