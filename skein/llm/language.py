"""Language of texts, by words first and shorter and shorter character n-grams for unseen words.

A word known from labelled texts counts by its log frequency in each language. An unseen word is
taken apart into character n-grams, the longest first; the first length with a known n-gram
decides, and shorter ones count less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.shared import labelled_sample

# For each language: labelled documents that frequencies are taken from, at most about, and the words and n-grams kept.
TRAINING_ROWS = 4_000
VOCABULARY = 50_000
GRAM_SIZES = (4, 3, 2, 1)
BACKOFF = 0.4
UNKNOWN = "und"
# Scores, one for each word and language, that a worker remembers before it starts anew.
REMEMBERED_SCORES = 2_000_000

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    """N-grams of a word with its ends marked; single characters have no marks."""
    padded = f"<{word}>" if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Scores of words and of n-grams (keyed by ``size:gram``) in the languages that have them.

    A score is the log frequency, less that of what a language doesn't have; so the others score 0.
    """

    languages: list[str]
    frequencies: dict[str, tuple[list[int], list[float]]]

    def scores(self, word: str) -> np.ndarray:
        """The score of a word in each language."""
        total = [0.0] * len(self.languages)
        for weight, size in enumerate((0, *GRAM_SIZES)):
            grams = _grams(word, size) if size else [word]
            known = [x for g in grams if (x := self.frequencies.get(f"{size}:{g}")) is not None]
            if known:
                for places, scores in known:
                    for place, score in zip(places, scores):
                        total[place] += score
                return BACKOFF**weight * np.array(total)
        return np.array(total)


def fit_language(labelled: DataFrame, training_rows: int = TRAINING_ROWS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Fit on rows of ``id``, ``text`` and ``lang``; rows without a language are left out.

    Each language counts for itself, however rare it is: its frequencies come from about
    ``training_rows`` of its rows at most (all if there are fewer), and its ``vocabulary`` most frequent
    words and n-grams are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(_WORD.findall((text or "").lower()))
            for lang, own in words.items():
                found = Counter({f"0:{word}": n for word, n in own.items()})
                for word, n in own.items():
                    for size in GRAM_SIZES:
                        for gram in _grams(word, size):
                            found[f"{size}:{gram}"] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(list(found)), pa.array(list(found.values()), pa.int64())],
                    ["lang", "gram", "n"],
                )

    rows = labelled_sample(labelled.where("lang is not null"), "id", training_rows, "lang").select("text", "lang")
    most_frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    counted = (
        rows.mapInArrow(count, "lang string, gram string, n long")
        .groupBy("gram", "lang")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(most_frequent))
        .groupBy("gram")
        .agg(F.min("rank").alias("rank"), F.collect_list(F.struct("lang", "n")).alias("by"))
        .where(F.col("rank") <= vocabulary)
        .select("gram", "by")
        .collect()
    )
    languages = sorted({lang for row in counted for lang, _ in row["by"]})
    place = {lang: i for i, lang in enumerate(languages)}
    # Half an occurrence is added to each count.
    totals = np.zeros((max(GRAM_SIZES) + 1, len(languages)))
    kept = Counter(int(row["gram"][0]) for row in counted)
    for size, n in kept.items():
        totals[size] = n / 2
    for row in counted:
        for lang, n in row["by"]:
            totals[int(row["gram"][0]), place[lang]] += n
    # What a language doesn't have is as rare in each, or languages with few texts would attract rare words.
    least = {size: 0.5 / totals[size].max() for size in kept}
    frequencies = {}
    for row in counted:
        size = int(row["gram"][0])
        places = [place[lang] for lang, _ in row["by"]]
        shares = np.array([n for _, n in row["by"]]) / totals[size, places]
        frequencies[row["gram"]] = places, np.log1p(shares / least[size]).round(4).tolist()
    return LanguageModel(languages, frequencies)


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``lang`` and ``score``, the chance given to it among the languages learned.

    Texts without a letter, and all texts if no language is known, get ``und`` and 0. Repeated rows
    get a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most VOCABULARY entries a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer(text) for text in batch.column(1).to_pylist()]
            langs, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], ["id", "lang", "score"])

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = picked.select("id", F.lit("").alias("lang"), F.lit(0.0).alias("score")).schema
    return picked.mapInArrow(predict, schema).withColumnRenamed("id", id_column)


class _Scorer(dict):
    """Scores of words met so far, as rows of a table that grows."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        if n == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[n] = self.model.scores(word)
        return n

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        # Numerals such as one half make words, but aren't letters.
        if not self.model.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if len(self) * len(self.model.languages) > REMEMBERED_SCORES:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        total = self.table[rows].sum(axis=0)
        chances = np.exp(total - total.max())
        best = int(np.argmax(chances))
        return self.model.languages[best], float(chances[best] / chances.sum())
