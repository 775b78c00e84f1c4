"""Broker records of plug readings, as a batch table or a stream.

On a cluster the records come from the broker topic (``kafka`` source, which
needs the connector on the classpath); offline, a folder of Parquet or JSON
files with the same columns stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugwatch.schemas import PLUG_MESSAGES

READINGS_TOPIC = "energy-monitor"


def read_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       fmt: str = "parquet", schema: T.StructType = PLUG_MESSAGES,
                       subfolders: bool = False) -> DataFrame:
    """Stream the records of a folder of files, each file read once.

    ``subfolders`` also takes the files of folders that are added to it.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if subfolders:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_topic_stream(spark: SparkSession, bootstrap_servers: str,
                      topic: str = READINGS_TOPIC, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the readings topic; columns match the offline tables.

    ``min_partitions`` splits the topic's partitions into more Spark tasks,
    so decoding uses every core even when the topic has few partitions.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("record_offset"), F.col("partition").alias("broker_partition"),
        "topic", F.col("key").alias("record_key"), F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"))


def write_records(payloads: DataFrame, folder: str | None = None,
                  bootstrap_servers: str | None = None, topic: str = READINGS_TOPIC) -> None:
    """Append unkeyed records (a ``payload`` text column) to a topic or to text files.

    With ``bootstrap_servers`` the records go to the broker topic; otherwise
    each record becomes one line of text under ``folder``.
    """
    values = payloads.select(F.col("payload").cast("string").alias("value"))
    if bootstrap_servers:
        (values.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        values.write.mode("append").text(folder)
