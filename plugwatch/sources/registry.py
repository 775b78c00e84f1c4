"""Registry files: rooms and plugs as header CSV with all-text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.schemas import PLUG_DEVICES, PLUG_ROOMS
from plugwatch.sources.csv_text import CSV_READ


def read_rooms_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLUG_ROOMS).options(**CSV_READ).csv(path)


def read_devices_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLUG_DEVICES).options(**CSV_READ).csv(path)
