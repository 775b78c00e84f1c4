"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.session import new_work_dir

# A table of at most this many rows (of a few dozen bytes each) may be sent
# whole to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once as Parquet in the shared folder and read them back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its own tasks, and random or order-dependent columns
    keep their values.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
