"""The corpus pipeline from raw documents to the mix."""

from __future__ import annotations

import importlib

from plugwatch.llm.store import stored, table


def test_stages_keep_clean_documents(spark, tables_mid):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = table(spark, tables_mid, "documents")
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        kept = stored(stage(spark, docs, tables_mid), "stage")
        assert kept.columns[:len(columns)] == columns
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    labels = table(spark, tables_mid, "labels")
    toxic = docs.join(labels, "doc_id").where("toxic = 1").count()
    assert toxic <= 0.1 * labels.where("toxic = 1").count()


def test_stages_take_empty_and_odd_tables(spark, tables_small):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = table(spark, tables_small, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0)], docs.schema)
    for part in (docs.limit(0), odd):
        for _, stage in pipeline.STAGES:
            assert stage(spark, part, tables_small).count() <= part.count()


def test_rows_without_id_stay(spark, tables_small):
    """Made-up documents: clean rows without an id, and one id with two texts."""
    pipeline = importlib.import_module("corpus_pipeline")
    docs = table(spark, tables_small, "documents")
    texts = [" ".join(f"{start}{k}" for k in range(40)) for start in ("ab", "cd", "ef", "gh", "ij")]
    rows = [(i, text, "en", "a", len(text)) for i, text in zip((1, 2, None, None, 2), texts)]
    kept = spark.createDataFrame(rows, docs.schema)
    for _, stage in pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, tables_small), "stage")
        assert sorted(r.text for r in kept.collect()) == texts
    mixed = pipeline.STAGES[-1][1](spark, kept, tables_small).collect()
    assert sorted((r.text, r.copies) for r in mixed) == [(text, 1) for text in texts]
