"""Idempotent micro-batch writes, fan-out to several sinks, and stored series.

A micro-batch that is re-run after a failure must replace what its first
attempt wrote.  Each batch therefore writes its own partitions, keyed by the
UTC date and the batch id, with dynamic partition overwrite.  Readers of the
stored series filter on the date partition as well as on the time column,
so only the days a query covers are listed and read.

Merged days (``streaming.compaction``) hold the rows of many batches in one
partition, each with the number of its batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugwatch.functions.timestamps import as_utc, collect_instants, ts_literal, utc_date
from plugwatch.session import written_once
from plugwatch.sources.tables import matching_paths, path_exists

BATCH_COLUMN = "batch_id"
DATE_COLUMN = "date"
# The partition of merged rows, and the column that says which batch wrote each.
MERGED_BATCH = -2
WRITER_COLUMN = "written_by"

BatchSink = Callable[[DataFrame, int], None]


def stored_schema(schema: T.StructType) -> T.StructType:
    """The columns of a stored series with those that say where its rows came from."""
    return T.StructType([*schema.fields, T.StructField(WRITER_COLUMN, T.LongType()),
                         T.StructField(DATE_COLUMN, T.DateType()), T.StructField(BATCH_COLUMN, T.LongType())])


def stored_days(spark: SparkSession, table_path: str) -> list[dt.date]:
    """The days of a stored series, in order, from its folders alone."""
    days = [path.rsplit("=", 1)[1] for path in matching_paths(spark, f"{table_path}/{DATE_COLUMN}=*")]
    return [dt.date.fromisoformat(day) for day in days if day[0].isdigit()]


def _forget_merged(spark: SparkSession, table_path: str, batch_id: int) -> None:
    """Take the rows of a batch that is written again out of merged days."""
    for folder in matching_paths(spark, f"{table_path}/{DATE_COLUMN}=*/{BATCH_COLUMN}={MERGED_BATCH}"):
        rows = spark.read.parquet(folder)
        mine = F.col(WRITER_COLUMN) == batch_id
        if not rows.where(mine).isEmpty():
            written_once(rows.where(~F.coalesce(mine, F.lit(False))), "merged-day").write.mode("overwrite").parquet(folder)


def write_batch_partitions(rows: DataFrame, table_path: str, batch_id: int, time_column: str,
                           fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write one micro-batch into (date, batch_id) partitions, replacing a retried batch."""
    if fmt == "parquet":
        _forget_merged(rows.sparkSession, table_path, batch_id)
    (rows.withColumn(DATE_COLUMN, utc_date(F.col(time_column)))
     .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.format(fmt).options(**(options or {})).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COLUMN, BATCH_COLUMN).save(table_path))


def write_states(rows: DataFrame, table_path: str, batch_id: int, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Append served state rows (Parquet by default; any file format by option)."""
    write_batch_partitions(rows, table_path, batch_id, "ts", fmt, options)


def write_energy_batch(rows: DataFrame, table_path: str, batch_id: int, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> None:
    """Append closed energy minutes (Parquet by default; any file format by option)."""
    write_batch_partitions(rows, table_path, batch_id, "window_start", fmt, options)


def fan_out(sinks: Sequence[BatchSink],
            prepare: Callable[[DataFrame], DataFrame] | None = None) -> BatchSink:
    """A ``foreachBatch`` function handing each micro-batch to several sinks in order.

    The batch (after ``prepare``) is persisted once, so the sinks do not
    recompute it; a lost executor's blocks are rebuilt from the batch itself.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sink in sinks:
                sink(rows, batch_id)
        finally:
            rows.unpersist()
    return handle


def read_batch_table(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """Rows of a table written by micro-batches, without the partition columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(DATE_COLUMN, T.DateType()),
                                                T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, table_path):  # no batch had rows
        return spark.createDataFrame([], full).drop(DATE_COLUMN, BATCH_COLUMN)
    return spark.read.schema(full).parquet(table_path).drop(DATE_COLUMN, BATCH_COLUMN)


def latest_stored(spark: SparkSession, table_path: str, schema: T.StructType, time_column: str) -> dt.datetime | None:
    """The greatest ``time_column`` of a stored series, read from its newest day."""
    for day in reversed(stored_days(spark, table_path)):
        rows = spark.read.schema(stored_schema(schema)).parquet(table_path).where(F.col(DATE_COLUMN) == F.lit(day))
        latest = collect_instants(rows, F.max(time_column))[0]
        if latest is not None:
            return latest
    return None


def read_series_window(spark: SparkSession, table_path: str, schema, time_column: str,
                       start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a stored series with ``time_column`` in [start, end].

    The date filter prunes partitions; the time filter is pushed to the
    Parquet scan.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(DATE_COLUMN, T.DateType()),
                                                T.StructField(BATCH_COLUMN, T.LongType())])
    first, last = as_utc(start).date(), as_utc(end).date()
    rows = (spark.read.schema(full).parquet(table_path)
            .filter(F.col(DATE_COLUMN).between(F.lit(first), F.lit(last)))
            .filter(F.col(time_column).between(ts_literal(start), ts_literal(end))))
    return rows.drop(DATE_COLUMN, BATCH_COLUMN)
