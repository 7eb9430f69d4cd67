"""Toxicity: held-out accuracy on made-up texts, the risk estimator, and odd rows."""

from __future__ import annotations

import numpy as np

from machinewatch.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic int"


def made_up_texts(n: int) -> list[tuple]:
    """Texts of invented words; every fifth holds some of ten invented insults, and a third of those is labelled."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(n):
        text = [f"word{k}" for k in random.zipf(1.3, 60) % 5000]
        if i % 5 == 0:
            text[::12] = [f"insult{k}" for k in random.integers(0, 10, 5)]
        rows.append((i, " ".join(text), "x", 1 if i % 15 == 0 else None))
    return rows


def test_unlabelled_texts_are_told_apart(spark):
    docs = spark.createDataFrame(made_up_texts(3000), SCHEMA).repartition(4)
    learnt = toxicity.learn(docs.where("doc_id < 2000"), docs.where("toxic = 1"), prior=0.2)
    found = toxicity.score(docs.where("doc_id >= 2000"), learnt).toPandas()
    assert list(found.columns) == ["doc_id", "text", "toxic", "score", "predicted"]
    assert ((found.predicted == 1) == (found.doc_id % 5 == 0)).mean() > 0.98


def test_risk_estimator_allows_for_toxic_texts_among_the_unlabelled():
    toxic = np.ones((200, 1), np.float32)
    unlabelled = np.zeros((1000, 1), np.float32)
    unlabelled[:300] = 1  # as many as the prior says
    weights, bias = toxicity.fit(toxic, unlabelled, prior=0.3)
    assert weights[0] + bias > 0.5 and bias < -0.5
    weights, bias = toxicity.fit(toxic, unlabelled, prior=0.03)  # a tenth of them is toxic, so the sign tells little
    assert weights[0] + bias < 0


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "x", 1), (2, "", "x", None), (None, "word", "x", None), (2, "", "x", None), (3, "é" * 100_000, "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for toxic in (docs.where("toxic = 1"), docs.where("false")):
        found = toxicity.score(docs, toxicity.learn(docs, toxic, prior=0.1)).collect()
        assert len(found) == 5 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in found)
    empty = docs.where("false")
    assert toxicity.score(empty, toxicity.learn(empty, docs, prior=0.1)).collect() == []


def test_held_out_labels_on_the_tables(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.9
