"""The labelled training set as header CSV, with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.schemas import TRAINING_ROWS
from plugwatch.sources.csv_text import CSV_READ, CSV_WRITE


def read_training_csv(spark: SparkSession, path_glob: str) -> DataFrame:
    return spark.read.schema(TRAINING_ROWS).options(**CSV_READ).csv(path_glob)


def write_training_csv(rows: DataFrame, path: str) -> None:
    """Write a header CSV; fails when the path already exists."""
    rows.select("appliance", "power_w", "state").write.mode("errorifexists") \
        .options(**CSV_WRITE).csv(path)
