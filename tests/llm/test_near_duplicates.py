"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from skein.llm import near_duplicates
from skein.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(texts, percent=85):
    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def result(spark, texts, **settings):
    rows = near_duplicate_groups(documents(spark, texts), **settings).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}


def test_edited_copies_form_the_groups_that_comparing_all_pairs_gives(spark):
    draw, texts = random.Random(3), []
    for base in range(6):
        original = words(base, 60 + 40 * base)
        texts += [" ".join(original)] * 2
        for edits in (1, 1, 2, 3, 4, 6):
            copy = list(original)
            for place in draw.sample(range(len(copy)), edits):
                copy[place] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy).upper() if edits == 2 else " ".join(copy))
    draw.shuffle(texts)
    assert result(spark, texts) == expected(texts)


def test_pairs_just_above_a_low_similarity_are_found(spark):
    texts = []
    for seed in range(60):
        original = words(seed, 61, 10**6)
        texts += [" ".join(original), " ".join([*original[:20], "new", *original[21:40], "new", *original[41:]])]
    found = result(spark, texts, min_similarity_percent=70)
    assert found == expected(texts, 70) and sum(kept for *_, kept in found.values()) == 60


def test_odd_texts(spark):
    texts = [*ODD_TEXTS, "ONE", "a b c d", "A b  c\nd", "a b c e"]
    assert result(spark, texts) == expected(texts)


@pytest.mark.parametrize("texts", [[], [None], ["only one document of more than five words"]])
def test_few_documents(spark, texts):
    assert result(spark, texts) == expected(texts)


@pytest.mark.parametrize("percent", [70, 80, 85, 90])
def test_every_pair_within_the_distance_shares_a_key(percent):
    distance = near_duplicates._distance(near_duplicates.CHUNKS * near_duplicates.SYMBOLS, percent, near_duplicates.MISSED)
    # Spread as evenly as it can be, the distance still leaves a chunk with no more than is left out of its keys.
    assert distance // near_duplicates.CHUNKS <= near_duplicates._left_out(percent)


def test_a_large_cluster_of_near_copies_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 600)
    draw, original, texts = random.Random(8), words(1, 120), []
    for _ in range(150):
        copy = list(original)
        for place in draw.sample(range(120), draw.randrange(5)):
            copy[place] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    assert result(spark, texts, min_similarity_percent=80) == expected(texts, 80)
