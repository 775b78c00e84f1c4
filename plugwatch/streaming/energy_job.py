"""Minute-energy job: per-plug one-minute means under a one-minute watermark.

Valid readings of at least 0 W are aggregated per plug and UTC minute in the
state store; a minute is appended once, when the watermark (the largest
event time seen, minus the allowed lateness) passes its end, and is never
revised.  A reading whose minute has already closed is dropped.  Closed
minutes are joined to the registry and written per micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plugwatch.functions.power import ENERGY_FACTOR_PER_MINUTE
from plugwatch.functions.timestamps import collect_instants, ts_literal
from plugwatch.operators.energy import attach_energy_registry, minute_power
from plugwatch.operators.joins import sized_for_broadcast
from plugwatch.operators.readings import decode_readings, drop_negative_power, valid_readings
from plugwatch.sources.tables import path_exists
from plugwatch.streaming.sinks import write_energy_batch

LATENESS = "1 minute"
# The stream's own count of readings that reach the minutes, late ones included.
SEEN = "billable_readings"
WINDOW = "1 minute"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def closed_minutes(records: DataFrame, lateness: str = LATENESS, window: str = WINDOW,
                   spread_to: int | None = None, decoded: bool = False) -> DataFrame:
    """Streaming per-plug minute means, emitted once the watermark passes the minute.

    ``spread_to`` redistributes records round-robin before decoding, for
    sources that deliver a micro-batch in fewer splits than there are cores
    (a broker topic is better split with its own ``minPartitions`` option).
    With ``decoded``, ``records`` are readings that ``decode_readings`` made before.
    """
    if spread_to:
        records = records.repartition(spread_to)
    # The watermark follows every valid reading, negative ones included; the
    # power filter references ts so the optimizer keeps it above the watermark.
    readings = valid_readings(records if decoded else decode_readings(records)).withWatermark("ts", lateness)
    billable = readings.filter(F.when(F.col("ts").isNotNull(), F.col("power_w") >= 0))
    return (billable.observe(SEEN, F.count(F.lit(1)).alias("n"))
            .groupBy("zone_id", "device_id", F.window("ts", window).alias("w"))
            .agg(F.avg("power_w").alias("avg_power_w"), F.count(F.lit(1)).alias("n_samples"))
            .select("zone_id", "device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "avg_power_w", "n_samples"))


def start_energy_job(records: DataFrame, devices: DataFrame, rooms: DataFrame, energy_table: str,
                     checkpoint: str, factor: float = ENERGY_FACTOR_PER_MINUTE,
                     lateness: str = LATENESS, trigger: dict | None = None,
                     spread_to: int | None = None, decoded: bool = False,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start the streaming energy job in append mode with a checkpoint.

    Every micro-batch opens and commits each partition of the open minutes, and
    writes a file for it.  ``state_partitions`` sets their number for a new
    checkpoint, for streams of many batches; an existing one keeps its own.
    """
    # The registry is joined in every micro-batch: its size is checked once
    # here.  Callers keep the registry frames persisted while the query runs.
    plugs = sized_for_broadcast(devices)
    names = sized_for_broadcast(rooms)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = attach_energy_registry(batch, plugs, names, factor)
        write_energy_batch(rows, energy_table, batch_id)

    writer = (closed_minutes(records, lateness, spread_to=spread_to, decoded=decoded).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if state_partitions is None:
        return writer.start()
    # A query keeps the settings that its session has when it starts.
    settings = records.sparkSession.conf
    before = settings.get(SHUFFLE_PARTITIONS)
    settings.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        settings.set(SHUFFLE_PARTITIONS, before)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the state store dropped as late, summed over the query's recent progress.

    These are rows after partial aggregation, so several late readings of one
    plug-minute in one micro-batch count once; ``reading_outcomes`` gives the
    exact number of readings.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += op.get("numRowsDroppedByWatermark", 0) or 0
    return total


def seen_readings(query: StreamingQuery) -> int:
    """Readings of at least 0 W that the query's micro-batches brought, late ones included."""
    return sum(p["observedMetrics"][SEEN]["n"] for p in query.recentProgress if SEEN in (p["observedMetrics"] or {}))


def open_readings(spark: SparkSession, checkpoint: str) -> int:
    """Readings in minutes that are still open, from the stream's stored state."""
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return 0
    # The state of a mean (sum and number) and of a count; two fields have one name.
    value = F.col("value").cast("struct<total: double, n: long, samples: long>")
    return spark.read.format("statestore").load(checkpoint).agg(F.sum(value["samples"])).first()[0] or 0


def reading_outcomes(readings: DataFrame, emitted: DataFrame,
                     lateness: dt.timedelta = dt.timedelta(minutes=1)) -> dict[str, int]:
    """What became of the valid ``readings`` that a finished stream saw.

    Counts those of at least 0 W that are in the ``emitted`` minutes, in
    minutes still ``open`` under the final watermark, and dropped as ``late``:
    their minute has closed, but they are in no emitted one.
    """
    latest = collect_instants(readings, F.max("ts"))[0]
    if latest is None:
        return {"emitted": 0, "open": 0, "late": 0}
    closed = F.col("window_end") <= ts_literal(latest - lateness)
    seen = minute_power(drop_negative_power(readings)).agg(
        F.sum(F.when(closed, F.col("n_samples"))).alias("closed"),
        F.sum(F.when(~closed, F.col("n_samples"))).alias("open")).first()
    counted = emitted.agg(F.sum("n_samples")).first()[0] or 0
    return {"emitted": counted, "open": seen.open or 0, "late": (seen.closed or 0) - counted}
