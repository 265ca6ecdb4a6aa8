"""Small made-up documents, pages and vectors for the tests of corpus preparation."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, spans string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(n)]


def documents(spark, texts):
    """Documents with ids from 1 on; two columns have names that operators use themselves."""
    rows = [(i, t, None, "made up", None if t is None else len(t), None, "x") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "é ü 中文 😀", "x" * 200_000, "a " * 60_000, "...,,,", "one", "12 " * 30_000]
