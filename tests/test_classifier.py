"""The speaker-role classifier: held-out accuracy and the shape of its labels."""

from __future__ import annotations

from skein.plans import chat, classifier


def test_holdout_accuracy_at_least_majority_rate(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    msgs = chat.messages(spark, root).persist()
    model = classifier.fit(msgs)
    row = classifier.holdout_accuracy(msgs, model).first()
    majority = max(row["customer_rate"], 1 - row["customer_rate"])
    assert row["messages"] > 100
    # Model selection includes the constant majority answer, so held-out accuracy
    # must not fall clearly below the majority rate of the test part.
    assert row["accuracy"] >= majority - 0.02


def test_labels_only_messages_with_odd_indicators(spark, small):
    out = classifier.speaker_role_classifier(spark, small).collect()
    assert out
    assert all(r["agentcustind"] not in ("c", "a") for r in out)
    assert {r["predicted_role"] for r in out} <= {"c", "a"}
    assert all(0.0 <= r["p_customer"] <= 1.0 for r in out)


def test_learns_roles_from_words_that_show_them(spark):
    # Made-up messages: customers complain, agents offer help, and both use the same filler words.
    said = {"c": ["my bill is wrong", "i cannot log in", "why was i charged"], "a": ["happy to help", "let me check that", "thanks for waiting"]}
    rows = [(0, i, 0, i, f"well {said[role][i % 3]} today {i % 7}", role) for i in range(400) for role in ["c" if i % 2 else "a"]]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, pos int, id int, chattext string, agentcustind string")
    model = classifier.fit(msgs)
    assert model.pipeline is not None
    assert classifier.holdout_accuracy(msgs, model).first()["accuracy"] > 0.95
