"""Merging the small files that micro-batches leave in a stored series.

Each batch writes its own folder below each day it touches, so a day fed by
many batches has many small files.  Merging puts a day's rows into one folder
with few files.  Every row keeps the number of the batch that wrote it, so a
batch retried afterwards still replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugwatch.session import written_once
from plugwatch.sources.tables import bytes_under
from plugwatch.streaming.sinks import (
    BATCH_COLUMN, DATE_COLUMN, MERGED_BATCH, WRITER_COLUMN, stored_days, stored_schema)

TARGET_BYTES = 128 << 20
# A day's few files keep few cores busy, so several days are merged at once.
DAYS_AT_ONCE = 4


def _day_files(spark: SparkSession, table_path: str, schema: T.StructType, value: str) -> DataFrame:
    rows = spark.read.schema(stored_schema(schema)).parquet(table_path).select(DATE_COLUMN, value, F.input_file_name().alias("file"))
    return rows.groupBy(F.col(DATE_COLUMN).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total"),
        F.count_distinct("file").alias("n_files"))


def merge_day(spark: SparkSession, table_path: str, schema: T.StructType, day: dt.date,
              target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite one day into at most 1 + its bytes / ``target_bytes`` files.

    The rows are first written below the session's checkpoint folder, so the
    rewrite never reads the files it replaces and a failed one can be repeated from there.
    """
    folder = f"{table_path}/{DATE_COLUMN}={day}"
    n_files = 1 + bytes_under(spark, folder) // target_bytes
    rows = spark.read.schema(stored_schema(schema)).option("basePath", table_path).parquet(folder)  # lists this day only
    writer = F.coalesce(WRITER_COLUMN, BATCH_COLUMN)
    staged = written_once(rows.withColumn(WRITER_COLUMN, writer).drop(DATE_COLUMN, BATCH_COLUMN), "merged-day")
    (staged.repartition(n_files).withColumn(BATCH_COLUMN, F.lit(MERGED_BATCH).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH_COLUMN).parquet(folder))


def merge_small_files(spark: SparkSession, table_path: str, schema: T.StructType, value: str,
                      target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge every day of a stored series that has more files than it needs.

    Run it while no batch is being written.  Returns one row per day: ``day``,
    ``n_rows``, ``total`` (of column ``value``), ``n_files_before`` and ``n_files_after``.
    """
    before = written_once(_day_files(spark, table_path, schema, value), "files-before")
    files = {r.day: r.n_files for r in before.select("day", "n_files").collect()}  # one a day
    scattered = [day for day in stored_days(spark, table_path)
                 if files.get(day, 0) > 1 + bytes_under(spark, f"{table_path}/{DATE_COLUMN}={day}") // target_bytes]
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(lambda day: merge_day(spark, table_path, schema, day, target_bytes), scattered))
    after = _day_files(spark, table_path, schema, value)
    return before.select("day", F.col("n_files").alias("n_files_before")).join(after, "day").select(
        "day", "n_rows", "total", "n_files_before", F.col("n_files").alias("n_files_after"))
