"""The appliance-state classifier: a Spark ML pipeline.

Features are the appliance name, indexed by descending frequency (ties by
name; unseen names share one extra index), and the power in watts.  The
label is the state, indexed the same way, and predictions are decoded with
the fitted label order, never with fixed class numbers.  The forest has 10
trees of depth at most 5 (Gini, bootstrap), and a fixed seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.bands import OTHER
from plugwatch.functions.power import is_finite
from plugwatch.functions.states import confidence_pct, resolve_state
from plugwatch.operators.numbering import number_in_order

SEED = 42
HOLDOUT_PCT = 20
N_TREES = 10
MAX_DEPTH = 5
MIN_BINS = 32

_MODEL_COLUMNS = ["_appliance_idx", "_features", "_label", "rawPrediction", "probability",
                  "prediction"]


def complete_rows(rows: DataFrame) -> DataFrame:
    """Training rows with no null field; the others are rejected before fitting."""
    return rows.dropna(subset=["appliance", "power_w", "state"])


def frequency_index(rows: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their count and 0-based frequency rank (ties by value)."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    numbered = number_in_order(counts, [F.col("n_rows").desc(), F.col(column).asc()], "_pos")
    return numbered.withColumn("idx", (F.col("_pos") - 1).cast("int")).drop("_pos")


def is_holdout(seed: int = SEED, pct: int = HOLDOUT_PCT):
    """A seeded split on the row's content, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.col("appliance"), F.col("power_w"), F.col("state"), F.lit(seed)),
                    F.lit(100))
    return bucket < pct


def split_rows(rows: DataFrame, seed: int = SEED, pct: int = HOLDOUT_PCT):
    rows = complete_rows(rows)
    return rows.filter(~is_holdout(seed, pct)), rows.filter(is_holdout(seed, pct))


def _indexers(n_names: int, seed: int):
    names = StringIndexer(inputCol="appliance", outputCol="_appliance_idx",
                          stringOrderType="frequencyDesc", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["_appliance_idx", "power_w"], outputCol="_features",
                               handleInvalid="error")
    labels = StringIndexer(inputCol="state", outputCol="_label", stringOrderType="frequencyDesc")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=N_TREES, maxDepth=MAX_DEPTH,
        impurity="gini", bootstrap=True, maxBins=max(MIN_BINS, n_names + 1), seed=seed)
    return names, assemble, labels, forest


def build_pipeline(n_names: int, seed: int = SEED) -> Pipeline:
    """The whole recipe as one estimator, for fitting on a single table."""
    return Pipeline(stages=list(_indexers(n_names, seed)))


def train_state_model(train: DataFrame, vocabulary: DataFrame | None = None,
                      seed: int = SEED) -> PipelineModel:
    """Fit the classifier.

    The name and label indexes are fitted on ``vocabulary`` (by default the
    training rows themselves), so that a held-out split leaves the label
    order of the whole training set unchanged; the forest is fitted on
    ``train``.
    """
    train = complete_rows(train)
    vocabulary = complete_rows(vocabulary) if vocabulary is not None else train
    n_names = vocabulary.select("appliance").distinct().count()
    names, assemble, labels, forest = _indexers(n_names, seed)
    names_model = names.fit(vocabulary)
    labels_model = labels.fit(vocabulary)
    features = labels_model.transform(assemble.transform(names_model.transform(train)))
    forest_model = forest.fit(features)
    return PipelineModel(stages=[names_model, assemble, labels_model, forest_model])


def label_order(model: PipelineModel) -> list[str]:
    """State names in the fitted label index order."""
    return list(model.stages[2].labels)


def predict_states(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Rows with ``predicted``, ``probabilities`` (label order) and ``confidence_pct``."""
    labels = F.array(*[F.lit(s) for s in label_order(model)])
    scored = model.stages[3].transform(model.stages[1].transform(model.stages[0].transform(rows)))
    probabilities = vector_to_array(F.col("probability"))
    return scored.withColumn("probabilities", probabilities) \
        .withColumn("predicted", F.element_at(labels, F.col("prediction").cast("int") + 1)) \
        .withColumn("confidence_pct", confidence_pct(F.col("probabilities"))) \
        .drop(*[c for c in _MODEL_COLUMNS if c != "probabilities"])


def rescore_states(states: DataFrame, model: PipelineModel) -> DataFrame:
    """Logged states next to the states that ``model`` gives for the same readings.

    Logs store 0 W for an unreachable plug, so DISCONNECTED stays.  A reading
    without a finite power has no new state.
    """
    power, usable = F.col("_power"), F.col("_power").isNotNull() & is_finite(F.col("_power"))
    asked = states.select(
        "run_id", "file_name", "line_no", "ts", F.col("appliance").alias("_appliance"),
        F.col("power_w").alias("_power"), F.col("state").alias("old_state"),
        F.coalesce("appliance", F.lit(OTHER)).alias("appliance")) \
        .withColumn("power_w", F.when(usable, power).otherwise(0.0))
    state = F.when(F.col("old_state") == "DISCONNECTED", F.lit("DISCONNECTED")) \
        .otherwise(resolve_state(power, F.col("appliance"), F.col("predicted")))
    return predict_states(asked, model).select(
        "run_id", "file_name", "line_no", "ts", F.col("_appliance").alias("appliance"), power.alias("power_w"),
        "old_state", F.when(usable, state).alias("new_state"),
        F.when(usable, F.col("confidence_pct")).alias("confidence_pct")) \
        .withColumn("changed", ~F.col("new_state").eqNullSafe(F.col("old_state")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Per-state and overall (state null) counts and share of correct predictions."""
    correct = F.when(F.col("predicted") == F.col("state"), 1).otherwise(0)
    return (predictions.rollup("state")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(correct).cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_rows")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
