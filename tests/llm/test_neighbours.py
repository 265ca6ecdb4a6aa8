"""Approximate nearest neighbours against measuring all distances."""

from __future__ import annotations

import numpy as np
import pytest

from skein.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", None) for i, v in rows], SCHEMA)


def plain(rows, query_id, query, k):
    usable = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    best: dict = {}
    for i, v in usable:
        if i != query_id:
            best[i] = min(best.get(i, np.inf), float(np.linalg.norm(np.float32(v).astype(float) - np.float32(query).astype(float))))
    return sorted((d, i) for i, d in best.items())[:k]


@pytest.mark.parametrize("part_vectors", [neighbours.PART_VECTORS, 300])
def test_most_of_the_nearest_are_found(spark, monkeypatch, part_vectors):
    monkeypatch.setattr(neighbours, "PART_VECTORS", part_vectors)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.4 * draw.standard_normal(24)).tolist()) for i in range(2500)]
    rows += [(3000 + i, rows[7][1]) for i in range(900)]  # a large group of copies
    rows += [rows[100]] * 12 + [(4000, None), (4001, [0.0] * 24), (4002, [None] * 24), (4003, [float("nan")] * 24), (4100, rows[3][1])]
    vectors = table(spark, rows).repartition(6)
    found: dict = {}
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = (row["score"], row["vec_id"])
    asked = {i: v for i, v in rows if i % 100 == 0 and i != 4000}
    assert set(found) == set(asked)
    hits = 0
    for query_id, own in found.items():
        assert sorted(own) == list(range(1, 11))
        listed = [own[rank] for rank in range(1, 11)]
        assert listed == sorted(listed) and len({i for _, i in listed}) == 10 and query_id not in {i for _, i in listed}
        best = plain(rows, query_id, asked[query_id], 10)
        hits += sum(score <= best[-1][0] + 1e-9 for score, _ in listed)
        exact = {i: d for d, i in plain(rows, query_id, asked[query_id], len(rows))}
        assert all(abs(score - exact[i]) < 1e-9 for score, i in listed)
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_and_none(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, [1.0, 2.0])]
    vectors = table(spark, rows)
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 2, 0.0), (0, 2, 1, 2.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest(vectors, vectors.limit(0)).count() == 0


def test_chi_square_quantiles():
    assert neighbours._quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert neighbours._quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)
