"""Ranked search for many items against scoring every document for every item."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from skein.llm import lexical_search
from tests.llm.rows import DOCS, ODD_TEXTS, words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total, lengths = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    result = []
    for item, wanted in asked.items():
        best: dict = {}
        for i, c in counted:
            m = 10 + 90 * c.total() * total // lengths
            weight = {t: floor(1000 * log((2 * total + 2) / (2 * held[t] + 1))) for t in wanted & set(c)}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            best[i] = max(best.get(i, 0), score)
        ranked = sorted((-s, i) for i, s in best.items() if s > 0)[:k]
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("block_bytes, accumulators", [(lexical_search.BLOCK_BYTES, 1 << 21), (800, 2000)])
def test_ranks_are_those_of_scoring_everything(spark, monkeypatch, block_bytes, accumulators):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "_ACCUMULATORS", accumulators)
    docs = [*enumerate(ODD_TEXTS)] + [(100 + i, " ".join(words(i % 50, 20 + i, 80))) for i in range(120)]
    docs += [docs[30]] * 12 + [(400 + i, docs[40][1]) for i in range(15)]  # repeated rows, and copies with ids of their own
    items = [(i, " ".join([*words(7, 12, 80), *words(i, 10 * i, 80)])) for i in range(9)]
    items += [items[3], (3, "another é text"), (20, None), (21, "..."), (None, "w1x w2x"), (22, "One"), (23, "absent")]
    table = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in docs], DOCS).repartition(4)
    found = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 10)


def test_nothing_to_rank(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "some words", None, None, None, None, None)], DOCS)
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_are_the_sums_with_fewer_additions():
    draw = np.random.default_rng(3)
    lists = [np.flatnonzero(draw.random(40) < 0.6) for _ in range(30)] + [np.arange(40)] * 5
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    rows = draw.integers(0, 1 << 40, (40, 7))
    sums = lexical_search.SharedSums(np.concatenate(lists), owners, 40)
    assert (sums.of(rows) == np.stack([rows[x].sum(axis=0) for x in lists])).all()
    assert sums.size - 40 < 0.8 * len(owners)
