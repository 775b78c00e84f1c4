"""The stored minute-energy table: partitioned by date and batch, merged by key.

The streaming job and the batch jobs write the same layout, so a backfill can
repair what the stream stored.

Rows are keyed by (zone_id, device_id, window_start), a null id matching a
null id.  Merging new rows replaces stored rows with the same key and
inserts the rest; only the UTC dates the new rows touch are rewritten, and
merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.functions.timestamps import utc_date
from plugwatch.schemas import ENERGY_KEY, MINUTE_ENERGY
from plugwatch.session import reliable_checkpoint
from plugwatch.sources.tables import path_exists
from plugwatch.streaming.sinks import (
    BATCH_COLUMN, DATE_COLUMN, WRITER_COLUMN, read_batch_table, stored_schema, write_energy_batch)

# The batch of minutes that no micro-batch wrote.
BACKFILL_BATCH = -1


def merge_by_key(stored: DataFrame, new: DataFrame, key: list[str] = ENERGY_KEY) -> DataFrame:
    """Stored rows without a new row of the same key, plus every new row."""
    keys = new.select(*key).distinct()
    cond = [stored[c].eqNullSafe(keys[c]) for c in key]
    kept = stored.join(keys, cond, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def write_energy(minutes: DataFrame, table_path: str) -> None:
    """Store minutes: into a new table as they are, into an existing one by key."""
    if path_exists(minutes.sparkSession, table_path):
        upsert_energy(minutes.sparkSession, table_path, minutes)
    else:
        write_energy_batch(minutes, table_path, BACKFILL_BATCH)


def read_energy(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batch_table(spark, table_path, MINUTE_ENERGY)


def upsert_energy(spark: SparkSession, table_path: str, new: DataFrame) -> None:
    """Merge ``new`` into the stored table by key, rewriting only touched dates.

    A replaced minute stays in the partition of the batch that wrote it, so no
    partition runs empty and keeps its old file.  The merged rows are
    checkpointed to the session's checkpoint folder before the rewrite, so the
    write never reads the files it replaces.
    """
    key = ENERGY_KEY + [DATE_COLUMN]
    new = reliable_checkpoint(new.withColumn(DATE_COLUMN, utc_date(F.col("window_start"))))
    dates = [row[0] for row in new.select(DATE_COLUMN).distinct().collect()]  # one a day
    if not dates:
        return
    stored = spark.read.schema(stored_schema(MINUTE_ENERGY)).parquet(table_path).filter(F.col(DATE_COLUMN).isin(dates))
    place = stored.select(*[F.col(c).alias(f"_{c}") for c in key], BATCH_COLUMN, WRITER_COLUMN)
    placed = (new.join(place, [new[c].eqNullSafe(F.col(f"_{c}")) for c in key], "left")
              .withColumn(BATCH_COLUMN, F.coalesce(BATCH_COLUMN, F.lit(BACKFILL_BATCH).cast("bigint"))))
    merged = reliable_checkpoint(merge_by_key(stored, placed, key))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COLUMN, BATCH_COLUMN).parquet(table_path))
