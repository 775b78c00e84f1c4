"""Toxicity and quality on texts kept from training; the insults are made up."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plugwatch.llm.quality import document_quality, quality
from plugwatch.llm.toxicity import DECISION, FUNCTION_WORDS, document_toxicity, toxicity, train
from plugwatch.llm.words import text_blocks
from tests.llm.texts import documents


@pytest.fixture(scope="module")
def corpus():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


@pytest.mark.parametrize("query, label, least", [(document_toxicity, "toxic", 0.9), (document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, corpus, query, label, least):
    labels = spark.read.parquet(f"{corpus}/labels.parquet").where(F.col(label).isNotNull())
    found = query(spark, corpus).cache()
    assert found.count() == spark.read.parquet(f"{corpus}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    held = found.where("held_out").join(labels, "doc_id")
    hits = held.where((F.col("predicted") == 1) & (F.col(label) == 1)).count()
    assert hits / held.where("predicted = 1").count() >= least
    assert hits / held.where(F.col(label) == 1).count() >= 0.85


@pytest.mark.parametrize("score, label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_and_few_labels(spark, score, label):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word " * 50_000), (5, "plain text here"), (5, "plain text here"), (None, "x")]
    labels = spark.createDataFrame([(1, 1), (5, 0), (4, None), (99, 1)], f"doc_id long, {label} int")
    for known in (labels, labels.where("doc_id = 5"), labels.limit(0)):
        found = score(documents(spark, rows), known).collect()
        assert len(found) == len(rows)
        assert all(0 <= r.score <= 1 for r in found)
    assert score(documents(spark, []), labels).count() == 0


def test_the_driver_trains_nothing(spark, monkeypatch):
    """Made-up insult "grumpf"; the labelled texts stay in the tasks."""
    rows = [(i, f"plain text {i} {'grumpf' if i % 2 else 'kind'}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    monkeypatch.setattr("plugwatch.llm.toxicity.train", None)
    assert {(r.doc_id, r.predicted) for r in toxicity(documents(spark, rows), labels).collect()} == {
        (i, i % 2) for i in range(200)}


def test_each_language_has_its_own_threshold():
    """Made-up texts: the insult "grumpf" is sure in English, but in German half of its uses are harmless."""
    draw = np.random.default_rng(2)
    texts, labels = [], []
    for k in range(1200):
        filler = " ".join(f"w{draw.integers(400)}" for _ in range(12))
        english, rude = k % 2 == 0, draw.random() < 0.4
        texts.append(f"{'the of and' if english else 'der die und'} {filler} {'grumpf' if rude else ''}")
        labels.append(int(rude and (english or "w1" in filler)))
    network = train(texts, np.array(labels), np.ones(len(texts)))
    names = list(FUNCTION_WORDS)
    assert network.shift[names.index("en")] != network.shift[names.index("de")]
    [(_, _, words)] = text_blocks(pa.array(texts))
    assert ((network.scores(words) >= DECISION) == np.array(labels))[::2].mean() > 0.97
