"""Parquet tables under one folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugwatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the project's tables; columns are pruned and filters pushed by Spark."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    where, files = _folder(spark, path)
    return files.exists(where)


def _folder(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder with its files, at once where the store can; the target's parent must exist."""
    where, files = _folder(spark, folder)
    if not files.rename(where, _folder(spark, target)[0]):
        raise OSError(f"could not move {folder} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    where, files = _folder(spark, path)
    files.mkdirs(where)


def bytes_under(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    where, files = _folder(spark, path)
    return files.getContentSummary(where).getLength()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of files and folders that match a glob pattern, in order."""
    where, files = _folder(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(where) or [])


def spread_over_cores(rows: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has fewer input splits than cores.

    A large table already arrives in many splits and is left alone; a table
    stored in a few row groups is redistributed round-robin, so CPU-heavy
    parsing does not run on a handful of cores.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores)
    return rows
