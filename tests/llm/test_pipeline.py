"""The whole pipeline on the smallest tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from skein.session import table
from tests.llm.rows import ODD_TEXTS, documents, words


def test_each_stage_keeps_columns_and_takes_effect(spark, small):
    docs = table(spark, small, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns
        assert 0 < left.count() <= docs.count()
        docs = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_near_copies_from_four_fifths_on_are_dropped(spark, small):
    texts = []
    for seed in range(20):
        original = words(seed, 55, 10**6)
        texts += [" ".join(original), " ".join([*original[:25], "new", *original[26:]])]  # 46 of 56 shingles are shared
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), small)
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(1, 41, 2))


def test_odd_rows_pass_through_all_stages(spark, small):
    docs = documents(spark, [*ODD_TEXTS, "token = made_up_for_this_test_1234"])
    repeated = docs.unionByName(docs.where("doc_id in (5, 12)"))
    for start in (repeated, docs.limit(0)):
        left = start
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            left = stage(spark, left, small)
        ids = [r["doc_id"] for r in left.collect()]
        assert len(ids) == len(set(ids)) and (5 in ids) == (start is repeated)
