"""The appliance-state classifier: label order, held-out accuracy, reload, unseen names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plugwatch.operators import model as md
from plugwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, tables_small, tmp_path_factory):
    rows = read_table(spark, tables_small, "training_rows")
    train, holdout = md.split_rows(rows)
    model = md.train_state_model(train, vocabulary=rows)
    path = str(tmp_path_factory.mktemp("model") / "state-model")
    md.save_model(model, path)
    return rows, train, holdout, model, path


def test_label_order_and_split(fitted):
    rows, train, holdout, model, _ = fitted
    assert md.label_order(model) == ["Active", "Idle", "Strange"]
    assert train.count() + holdout.count() == rows.count()
    assert 0 < holdout.count() < rows.count()


def test_split_does_not_depend_on_partitioning(spark, fitted):
    rows, _, holdout, _, _ = fitted
    _, again = md.split_rows(rows.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, holdout.collect()))


def test_held_out_accuracy_is_measured(fitted):
    _, _, holdout, model, _ = fitted
    acc = {r.state: r for r in md.accuracy(md.predict_states(holdout, model)).collect()}
    total = acc[None]
    assert total.n_rows == holdout.count()
    assert sum(acc[s].n_rows for s in ("Active", "Idle", "Strange")) == total.n_rows
    assert sum(acc[s].n_correct for s in ("Active", "Idle", "Strange")) == total.n_correct
    assert 0.8 <= total.accuracy <= 1.0


def test_reloaded_model_predicts_identically(fitted):
    rows, _, _, model, path = fitted
    first = md.predict_states(rows, model).select("appliance", "power_w", "state",
                                                  F.col("predicted").alias("p1"),
                                                  F.col("probabilities").alias("q1"))
    both = md.predict_states(first, md.load_model(path))
    same = both.filter((F.col("p1") == F.col("predicted")) & (F.col("q1") == F.col("probabilities")))
    assert same.count() == rows.count()


def test_probabilities_and_unseen_names(spark, fitted):
    *_, model, _ = fitted
    df = spark.createDataFrame([("Frigorifero", 150.0), ("frigorifero", 150.0), ("Zzz", 3.0),
                                ("Other", 1e6)], "appliance string, power_w double")
    out = md.predict_states(df, model).collect()
    for r in out:
        assert len(r.probabilities) == 3
        assert abs(sum(r.probabilities) - 1.0) < 1e-9
        assert r.predicted == ["Active", "Idle", "Strange"][max(range(3), key=lambda i: r.probabilities[i])]
        assert r.confidence_pct == round(max(r.probabilities) * 100, 2)
    names_model = model.stages[0]
    idx = names_model.transform(df).select("_appliance_idx").collect()
    assert idx[1][0] == idx[2][0] == float(len(names_model.labels))


def test_frequency_index_matches_indexer(spark, fitted):
    rows, *_ , model, _ = fitted
    table = {r.appliance: r.idx for r in md.frequency_index(rows, "appliance").collect()}
    assert [name for name, _ in sorted(table.items(), key=lambda kv: kv[1])] == list(model.stages[0].labels)
