"""Model queries: indexing, training, scoring and checking the classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.functions.bands import band_state
from plugwatch.functions.timestamps import utc_date
from plugwatch.operators import model as md
from plugwatch.operators.state_logs import parse_state_log_lines
from plugwatch.operators.training_set import fleet_training_set
from plugwatch.plans import sql_views as _v
from plugwatch.plans.readings import band_labels, enriched
from plugwatch.session import new_work_dir, written_once
from plugwatch.sources.tables import read_table
from plugwatch.sources.training import write_training_csv


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_rows")


def fit_and_save(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    """Fit on the seeded training share, save, and return (path, model, train, holdout)."""
    rows = training_rows(spark, tables_dir)
    train, holdout = md.split_rows(rows)
    model = md.train_state_model(train, vocabulary=rows)
    path = model_dir or new_work_dir(spark, "state-model")
    md.save_model(model, path)
    return path, model, train, holdout


def saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> PipelineModel:
    """The model saved in ``model_dir``; without one, a new model is trained, saved and reloaded."""
    return md.load_model(model_dir or fit_and_save(spark, tables_dir)[0])


def index_appliances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appliance names with their count and frequency index."""
    return md.frequency_index(training_rows(spark, tables_dir), "appliance") \
        .select("appliance", "n_rows", "idx")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with their count and frequency index (the label order)."""
    return md.frequency_index(training_rows(spark, tables_dir), "state") \
        .select("state", "n_rows", "idx")


def state_model_training_job(spark: SparkSession, tables_dir: str,
                             model_dir: str | None = None) -> DataFrame:
    """Fit, save, and report label order, split sizes and accuracies."""
    path, model, train, holdout = fit_and_save(spark, tables_dir, model_dir)

    def summary(rows: DataFrame, prefix: str) -> DataFrame:
        hits = F.when(F.col("predicted") == F.col("state"), 1.0).otherwise(0.0)
        return md.predict_states(rows, model).agg(
            F.count(F.lit(1)).alias(f"n_{prefix}"), F.avg(hits).alias(f"{prefix}_accuracy"))

    fit_row = summary(train, "train").collect()[0]
    held_row = summary(holdout, "holdout").collect()[0]
    return spark.createDataFrame(
        [(md.label_order(model), fit_row["n_train"], held_row["n_holdout"],
          fit_row["train_accuracy"], held_row["holdout_accuracy"])],
        "labels array<string>, n_train bigint, n_holdout bigint, "
        "train_accuracy double, holdout_accuracy double")


def state_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state recall and overall accuracy on held-out rows."""
    _, model, _, holdout = fit_and_save(spark, tables_dir)
    return md.accuracy(md.predict_states(holdout, model))


def predict_reading_states(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Enriched readings scored by the saved model."""
    model = saved_model(spark, tables_dir, model_dir)
    return md.predict_states(enriched(spark, tables_dir), model).select(
        "broker_partition", "record_offset", "appliance", "power_w", "predicted",
        "probabilities", "confidence_pct")


def state_log_rescore_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          states_table: str | None = None) -> DataFrame:
    """Give the logged state history new states from a saved model, and mark what changed.

    The new states are written as a table partitioned by UTC day and read back.
    """
    logged = parse_state_log_lines(read_table(spark, tables_dir, "state_log_lines"))
    rows = md.rescore_states(logged, saved_model(spark, tables_dir, model_dir))
    table = states_table or new_work_dir(spark, "rescored-states")
    rows.withColumn("day", utc_date(F.col("ts"))).write.partitionBy("day").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).select(*rows.columns)


def fleet_training_set_job(spark: SparkSession, tables_dir: str, csv_path: str | None = None,
                           n_per_state: int = 3000, seed: int = 42) -> DataFrame:
    """A balanced labelled training set drawn from the fleet's own readings, also written as CSV.

    Fails when ``csv_path`` exists.
    """
    labelled = written_once(band_labels(spark, tables_dir), "band-labels")
    drawn = written_once(fleet_training_set(labelled, n_per_state, seed), "fleet-training-set")
    write_training_csv(drawn, csv_path or new_work_dir(spark, "fleet-training-csv"))
    return drawn


def model_band_agreement(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per appliance, how often the model agrees with the band label."""
    model = saved_model(spark, tables_dir, model_dir)
    rows = enriched(spark, tables_dir).withColumn(
        "band_state", band_state(F.col("appliance"), F.col("power_w"))) \
        .filter(F.col("band_state") != F.lit("Unknown"))
    agree = F.when(F.col("predicted") == F.col("band_state"), 1).otherwise(0)
    return md.predict_states(rows, model).groupBy("appliance").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(agree).cast("bigint").alias("n_agree")) \
        .withColumn("agreement", F.col("n_agree") / F.col("n_readings"))


def model_reload_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every training row with the fitted and the reloaded model and compare."""
    path, fitted, _, _ = fit_and_save(spark, tables_dir)
    reloaded = md.load_model(path)
    rows = training_rows(spark, tables_dir).filter(F.col("appliance").isNotNull()
                                                   & F.col("power_w").isNotNull())
    first = md.predict_states(rows, fitted) \
        .select("appliance", "power_w", F.col("predicted").alias("_p1"),
                F.col("probabilities").alias("_q1"))
    both = md.predict_states(first, reloaded)
    same = (F.col("_p1") == F.col("predicted")) & (F.col("_q1") == F.col("probabilities"))
    n_rows = training_rows(spark, tables_dir).count()
    return both.agg(F.sum(F.when(same, 1).otherwise(0)).cast("bigint").alias("n_same")) \
        .select(F.lit(n_rows).cast("bigint").alias("n_rows"), F.coalesce("n_same", F.lit(0)).alias("n_same")) \
        .withColumn("identical", F.col("n_same") == F.col("n_rows"))


def training_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose stored state disagrees with the bands, or that are incomplete."""
    rows = training_rows(spark, tables_dir)
    label = F.when(F.col("appliance").isNotNull() & F.col("power_w").isNotNull(),
                   band_state(F.col("appliance"), F.col("power_w")))
    audited = rows.withColumn("band_state", label)
    incomplete = F.col("appliance").isNull() | F.col("power_w").isNull() | F.col("state").isNull()
    return audited.filter(incomplete | ~F.col("state").eqNullSafe(F.col("band_state")))


# DuckDB statements of the same queries, used by the tests as an independent check.
APPLIANCE_INDEX_SQL = """
SELECT appliance, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, appliance ASC) - 1)::INTEGER AS idx
FROM training_rows WHERE appliance IS NOT NULL GROUP BY appliance"""

LABEL_INDEX_SQL = """
SELECT state, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, state ASC) - 1)::INTEGER AS idx
FROM training_rows WHERE state IS NOT NULL GROUP BY state"""

TRAINING_LABEL_AUDIT_SQL = f"""
SELECT appliance, power_w, state, band_state FROM (
  SELECT *, CASE WHEN appliance IS NOT NULL AND power_w IS NOT NULL
                 THEN {_v.band_state_sql('appliance', 'power_w')} END AS band_state
  FROM training_rows)
WHERE appliance IS NULL OR power_w IS NULL OR state IS NULL OR state IS DISTINCT FROM band_state"""
