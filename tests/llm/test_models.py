"""Classifiers on made-up texts that show what they should learn, and on odd ones."""

from __future__ import annotations

import random

from skein.llm import language, quality, toxicity
from skein.llm.shared import connected_components, Workspace
from tests.llm.rows import ODD_TEXTS, documents, words


def rows(spark, n, text_of, column):
    made = [(i, *text_of(i)) for i in range(n)]
    return spark.createDataFrame(made, f"id long, text string, {column}")


def accuracy(found, truth, value):
    got = {r["doc_id"]: value(r) for r in found.collect()}
    return sum(got[i] == y for i, y in truth.items()) / len(truth)


def test_toxicity_learns_the_words_that_mark_it(spark):
    def made(i):
        text = words(i, 60)
        if i % 5 == 0:
            text.insert(random.Random(i).randrange(60), ["awful", "nasty"][i % 2])
        return " ".join(text), int(i % 5 == 0)

    weights = toxicity.fit_toxicity(rows(spark, 800, made, "label int"))
    held = [made(i) for i in range(1000, 1200)]
    found = toxicity.score_toxicity(documents(spark, [t for t, _ in held]), weights)
    assert accuracy(found, {i: y for i, (_, y) in enumerate(held, 1)}, lambda r: int(r["score"] >= 0.5)) > 0.95
    assert len(weights) < 2000
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS), weights).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)


def test_quality_orders_three_grades(spark):
    def made(i):
        grade = i % 3
        text = [w + ["%%%", "", ""][grade] for w in words(i, 50)]
        return " ".join(text + ["dull"] * 3 * (grade == 1)), grade

    model = quality.fit_quality(rows(spark, 600, made, "grade int"))
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    held = [made(i) for i in range(1000, 1150)]
    found = quality.grade_quality(documents(spark, [t for t, _ in held]), model)
    assert accuracy(found, {i: y for i, (_, y) in enumerate(held, 1)}, lambda r: sum(p >= 0.5 for p in r["at_least"])) > 0.9
    assert all(r["at_least"][0] >= r["at_least"][1] for r in found.collect())
    assert quality.grade_quality(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


def test_language_of_known_and_unseen_words(spark):
    ends = {"aa": "tion", "bb": "heit", "cc": "dad"}

    def made(i):
        lang = sorted(ends)[i % 3]
        draw = random.Random(i)
        return " ".join(chr(97 + draw.randrange(26)) + chr(97 + draw.randrange(26)) + ends[lang] for _ in range(20)), lang

    labelled = rows(spark, 90, made, "lang string").unionByName(rows(spark, 3, lambda i: ("zz", None), "lang string"))
    model = language.fit_language(labelled)
    held = [made(i) for i in range(100, 160)] + [("qqqheit Qqheit", "bb"), ("12 - ½ ²", "und"), (None, "und")]
    found = language.predict_language(documents(spark, [t for t, _ in held]), model)
    assert accuracy(found, {i: y for i, (_, y) in enumerate(held, 1)}, lambda r: r["lang"]) == 1
    odd = language.predict_language(documents(spark, ODD_TEXTS), model).collect()
    assert all(r["lang"] in {*ends, "und"} and 0 <= r["score"] <= 1 for r in odd)


def test_rare_languages_are_learned_beside_common_ones(spark):
    def made(i):
        lang = "rare" if i % 300 == 11 else "common"
        draw = random.Random(i)
        letters = "abcdefgh" if lang == "rare" else "ghijklmnopqrstuvwxyz"
        return " ".join("".join(draw.choices(letters, k=4)) for _ in range(20)), lang

    model = language.fit_language(rows(spark, 3000, made, "lang string"), training_rows=20, vocabulary=30)
    held = [made(i) for i in (3011, 3311, 3611, *range(4000, 4040))]
    found = language.predict_language(documents(spark, [t for t, _ in held]), model)
    assert accuracy(found, {i: y for i, (_, y) in enumerate(held, 1)}, lambda r: r["lang"]) == 1


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "id long, text string, label int, grade int, lang string")
    assert {r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(none)).collect()} == {0.5}
    assert {r["expected_grade"] for r in quality.grade_quality(docs, quality.fit_quality(none)).collect()} == {0.0}
    assert {r["lang"] for r in language.predict_language(docs, language.fit_language(none)).collect()} == {"und"}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 60), (60, 59), (90, 91), (91, 90), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "components"))
    expected = {i: 100 for i in range(100, 141)} | {i: 3 for i in (3, *range(7, 61))} | {90: 90, 91: 90}
    assert {r["node"]: r["component"] for r in found.collect()} == expected and found.count() == len(expected)
