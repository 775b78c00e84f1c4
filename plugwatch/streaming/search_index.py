"""Served states and minute energy as documents of the dashboard's search index.

A document's id depends only on the key of its row, so loading a row again
replaces its document.  The index is kept as a table to which each batch
appends; readers see the newest version of every document.  The same
documents can be written as files for the search engine's bulk interface.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.operators.joins import sized_for_broadcast
from plugwatch.session import written_once

INDEX_SCHEMA = "doc_id string, document string, series string, batch_id bigint"


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def _json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def state_documents(states: DataFrame) -> DataFrame:
    """One document per served state, known by its broker record; with the confidence if there is one."""
    confidence = [F.col("confidence_pct").alias("probability_percentages")] if "confidence_pct" in states.columns else []
    document = _json(_iso(F.col("ts")).alias("timestamp"), F.col("zone_name").alias("nome_zona"),
                     F.col("appliance").alias("elettrodomestico"), F.col("power_w").alias("potenza_istantanea"),
                     *confidence, F.col("state"), F.col("role"))
    return states.select(F.lit("states").alias("series"), F.concat_ws("-", "broker_partition", "record_offset").alias("doc_id"),
                         document.alias("document"))


def energy_documents(minutes: DataFrame) -> DataFrame:
    """One document per plug and minute, known by a digest of both ids and the minute."""
    document = _json(_iso(F.col("window_end")).alias("f_timestamp"), F.col("zone_name").alias("nome_zona"),
                     F.col("appliance").alias("elettrodomestico"), F.col("energy_wh").alias("consumo_Wm"))
    key = _json(F.col("zone_id"), F.col("device_id"), F.unix_micros("window_start").alias("minute"))
    return minutes.select(F.lit("energy").alias("series"), F.sha2(key, 256).alias("doc_id"), document.alias("document"))


def append_documents(documents: DataFrame, index_dir: str, batch_id: int) -> None:
    """Append one batch to the index of each series; a retried batch replaces its own files."""
    (documents.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("series", "batch_id").parquet(index_dir))


def read_documents(spark: SparkSession, index_dir: str) -> DataFrame:
    """The newest version of every document.

    Only documents that were loaded more than once are grouped with their
    texts; they are found by a short digest of their ids.
    """
    loaded = spark.read.schema(INDEX_SCHEMA).parquet(index_dir).withColumn("_key", F.xxhash64("series", "doc_id"))
    repeated = loaded.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key")
    repeated = sized_for_broadcast(written_once(repeated, "repeated-documents"))
    newest = F.max(F.struct("batch_id", "document"))["document"]
    again = loaded.join(repeated, "_key", "left_semi").groupBy("series", "doc_id").agg(newest.alias("document"))
    return loaded.join(repeated, "_key", "left_anti").select("series", "doc_id", "document").unionByName(again)


def write_bulk_files(documents: DataFrame, folder: str) -> None:
    """Documents as newline-delimited files for the bulk interface: an action line, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("series").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    documents.select(F.concat_ws("\n", action, "document").alias("value")).write.text(folder)
