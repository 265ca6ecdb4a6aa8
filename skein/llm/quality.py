"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one set of weights over hashed text features gives a text's score, and
ordered thresholds divide the scores into grades. The chance of a grade of k or more is the
logistic function of the score less the k-th threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.shared import labelled_sample
from skein.llm.text_features import FEATURE_BITS, numbered, batch_features, feature_lists

# Rated documents that the model is fitted on, at most about.
TRAINING_ROWS = 12_000
PASSES = 6
RATE = 0.3


@dataclass(frozen=True)
class QualityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _words(words: np.ndarray) -> list[np.ndarray]:
    return [numbered(words, 1)]


def fit_quality(rated: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on rows of ``id``, ``text`` and ``grade`` (0, 1, 2, ...; null ones are left out).

    At most about ``training_rows`` rows are used, in one task. Without ratings above 0 there is no
    threshold, and every text has the expected grade 0.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = feature_lists(list(batch_features(batch.column(1), _words, shape=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), found], ["id", "grade", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            order = np.random.default_rng(5).permutation(np.argsort(rows.column("id").to_numpy(), kind="stable"))
            own = rows.column("features")
            model = _fit([own[i].values.to_numpy() for i in order.tolist()], rows.column("grade").to_numpy()[order])
            numbers = np.concatenate([model.features, -1 - np.arange(len(model.thresholds))])
            values = np.concatenate([model.weights, model.thresholds])
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(values)], ["feature", "weight"])

    known = rated.where("grade >= 0").select("id", "text", F.col("grade").cast("int").alias("grade"))
    found = (
        labelled_sample(known, "id", training_rows)
        .mapInArrow(features, "id long, grade int, features array<int>")
        .repartition(1)
        .mapInArrow(fit, "feature long, weight double")
        .toArrow()
    )
    numbers, values = found.column("feature").to_numpy(), found.column("weight").to_numpy()
    thresholds = values[numbers < 0][np.argsort(-numbers[numbers < 0])]
    return QualityModel(numbers[numbers >= 0], values[numbers >= 0], thresholds)


def _fit(features: list[np.ndarray], grades: np.ndarray) -> QualityModel:
    """AdaGrad on the sum of the logistic losses at all thresholds; features count 1/sqrt of their number."""
    weights, squares = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-6)
    steps = np.arange(1, int(grades.max()) + 1)
    reached = np.clip([(grades >= k).mean() for k in steps], 1e-3, 1 - 1e-3)
    thresholds, threshold_squares = -np.log(reached / (1 - reached)), np.full(len(steps), 1.0)
    for _ in range(PASSES):
        for own, grade in zip(features, grades):
            value = 1 / np.sqrt(max(len(own), 1))
            chance = 1 / (1 + np.exp(-np.clip(weights[own].sum() * value - thresholds, -35, 35)))
            slope = chance - (grade >= steps)
            threshold_squares += slope * slope
            thresholds = np.maximum.accumulate(thresholds + RATE * slope / np.sqrt(threshold_squares))
            step = slope.sum() * value
            squares[own] += step * step
            weights[own] -= RATE * step / np.sqrt(squares[own])
    used = np.flatnonzero(weights)
    return QualityModel(used, weights[used], thresholds)


def grade_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``expected_grade`` and ``at_least`` (chances of a grade of 1, 2, ... or more).

    Null and empty texts are graded by the features of an empty text. Repeated rows get a row each.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[model.features] = model.weights
        steps = len(model.thresholds)
        for batch in batches:
            scores = [table[own].sum() / np.sqrt(len(own)) for own in batch_features(batch.column(1), _words, shape=True)]
            above = np.array(scores, dtype=np.float64)[:, None] - model.thresholds
            chances = 1 / (1 + np.exp(-np.clip(above, -35, 35)))
            ends = np.arange(0, len(scores) * steps + 1, steps) if steps else np.zeros(len(scores) + 1)
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(chances.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(axis=1)), lists], ["id", "expected_grade", "at_least"]
            )

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = picked.select("id", F.lit(0.0).alias("expected_grade"), F.lit(None).cast("array<double>").alias("at_least")).schema
    return picked.mapInArrow(grade, schema).withColumnRenamed("id", id_column)
