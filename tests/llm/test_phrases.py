"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from skein.llm import phrases
from tests.llm.rows import DOCS, ODD_TEXTS, words


def plain(rows, min_count, per_language):
    counts: dict = {}
    for text, language in rows:
        own = counts.setdefault(language or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                own.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for language, own in counts.items():
        scored = []
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered: dict = {}
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered.get(p[i : i + size], 0), a)
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            if 100 * covered.get(p, 0) < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in own.items() if len(p) == 1)
        best = sorted(scored)[:per_language]
        result += [(language, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(best, 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_phrases, kept_back", [(phrases.SHARD_PHRASES, phrases.KEPT_BACK_PERCENT), (300, 60)])
def test_collocations_are_those_of_a_full_count(spark, monkeypatch, shard_phrases, kept_back):
    monkeypatch.setattr(phrases, "SHARD_PHRASES", shard_phrases)
    monkeypatch.setattr(phrases, "KEPT_BACK_PERCENT", kept_back)
    marks = [" ", "  ", "\t", ", ", ". ", "\n", " ", " "]
    texts = []
    for i in range(120):
        own = words(i, 150, 25)
        own[10:10] = ["New", "york", "CITY", "hall"] if i % 3 else ["new", "york", "Édith"]
        texts.append(("".join(w + marks[(i * j) % 8] for j, w in enumerate(own)), (None, "en", "und", "fr")[i % 4]))
    texts += [(text, "en") for text in ODD_TEXTS] + [texts[1]] * 3
    rows = [(i, text, lang, None, None, None, None) for i, (text, lang) in enumerate(texts)]
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(5), min_count=12, per_language=40)
    assert sorted(map(tuple, found.collect())) == plain(texts, 12, 40)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
