"""The streaming jobs run over the stored broker table.

Each job streams ``plug_messages`` from its folder with a declared schema,
keeps its checkpoint and output tables in a new folder below the session's
checkpoint folder, runs until the available records are consumed, and
returns the table it wrote.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugwatch.functions.timestamps import utc_date
from plugwatch.operators import energy_store as store
from plugwatch.plans.energy import gateway_gap_energy
from plugwatch.plans.model import saved_model
from plugwatch.plans.readings import decode_evenly, devices, rooms, valid
from plugwatch.schemas import ENERGY_KEY, MINUTE_ENERGY, READINGS, STATE_ROWS
from plugwatch.session import new_work_dir, reliable_checkpoint
from plugwatch.sources.broker import read_record_stream
from plugwatch.sources.tables import path_exists, read_table, table_path
from plugwatch.streaming import energy_job, state_job
from plugwatch.streaming.compaction import TARGET_BYTES, merge_small_files
from plugwatch.streaming.replay import replay_in_broker_order
from plugwatch.streaming.sinks import read_batch_table

LOG = logging.getLogger(__name__)


def _records_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The broker table as a stream, whether it is one file or a folder of part files."""
    # A plain path would have to be a folder; a pattern may match a file as well.
    return read_record_stream(spark, table_path(tables_dir, "{plug_messages}"),
                              max_files_per_trigger=files_per_batch)


@contextmanager
def _cached_registry(spark: SparkSession, tables_dir: str):
    """The loaded registry, persisted while a streaming query joins it in every batch.

    Every batch reads all its partitions, so there are no more than cores.
    """
    cores = spark.sparkContext.defaultParallelism
    plugs, names = (rows.coalesce(cores).persist() for rows in (devices(spark, tables_dir), rooms(spark, tables_dir)))
    try:
        yield plugs, names
    finally:
        plugs.unpersist()
        names.unpersist()


def reading_state_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      files_per_batch: int | None = None, model_dir: str | None = None) -> DataFrame:
    """Stream records through decoding, quarantine, enrichment and the saved model.

    Without ``model_dir``, the folder of a saved model, a new one is trained.
    ``files_per_batch`` bounds what one micro-batch reads of a long backlog.
    """
    work = work_dir or new_work_dir(spark, "reading-states")
    scorer = state_job.model_scorer(saved_model(spark, tables_dir, model_dir))
    with _cached_registry(spark, tables_dir) as (plugs, names):
        query = state_job.start_state_job(
            _records_stream(spark, tables_dir, files_per_batch), plugs, names,
            scorer, f"{work}/states", f"{work}/quarantine", f"{work}/checkpoint",
            log_root=f"{work}/logs")
        query.awaitTermination()
    return read_batch_table(spark, f"{work}/states", STATE_ROWS)


def band_state_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The served-state stream with the power bands standing in for the model."""
    work = work_dir or new_work_dir(spark, "band-states")
    schema = T.StructType([f for f in STATE_ROWS.fields if f.name != "confidence_pct"])
    with _cached_registry(spark, tables_dir) as (plugs, names):
        query = state_job.start_state_job(
            _records_stream(spark, tables_dir, files_per_batch), plugs, names,
            state_job.band_scorer(), f"{work}/states", f"{work}/quarantine", f"{work}/checkpoint",
            columns=state_job.BAND_STATE_COLUMNS)
        query.awaitTermination()
    return read_batch_table(spark, f"{work}/states", schema)


def minute_energy_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream records into closed per-plug minutes, appended once each.

    Logs how many readings came after their minute had closed: those that the
    stream saw, less those in new minutes and those in minutes still open.
    """
    work = work_dir or new_work_dir(spark, "minute-energy")

    def kept() -> int:
        stored = read_batch_table(spark, f"{work}/energy", MINUTE_ENERGY).agg(F.sum("n_samples")).first()[0] or 0
        return stored + energy_job.open_readings(spark, f"{work}/checkpoint")

    before = kept() if work_dir else 0
    with _cached_registry(spark, tables_dir) as (plugs, names):
        query = energy_job.start_energy_job(
            _records_stream(spark, tables_dir, files_per_batch), plugs, names,
            f"{work}/energy", f"{work}/checkpoint",
            spread_to=spark.sparkContext.defaultParallelism)
        query.awaitTermination()
    late = energy_job.seen_readings(query) - (kept() - before)
    LOG.info("minute energy stream %s: %d readings dropped as late", query.id, late)
    return read_batch_table(spark, f"{work}/energy", MINUTE_ENERGY)


def _stream_in_slices(spark: SparkSession, tables_dir: str, n_slices: int, work: str) -> tuple[str, int, int]:
    """Run the energy stream over the records, arriving in broker order in ``n_slices`` parts.

    Returns the table's path, the micro-batches and the rows the state store dropped.
    """
    source, table = f"{work}/topic", f"{work}/energy"
    records = read_table(spark, tables_dir, "plug_messages")
    cores = spark.sparkContext.defaultParallelism
    n_batches, state_rows = 0, 0
    with _cached_registry(spark, tables_dir) as (plugs, names):
        for _ in replay_in_broker_order(records, source, n_slices):
            query = energy_job.start_energy_job(read_record_stream(spark, source, subfolders=True), plugs, names,
                                                table, f"{work}/checkpoint", spread_to=cores, state_partitions=cores)
            query.awaitTermination()
            n_batches += sum(1 for p in query.recentProgress if p["numInputRows"] > 0)
            state_rows += energy_job.dropped_by_watermark(query)
    return table, n_batches, state_rows


def late_reading_drops(spark: SparkSession, tables_dir: str, n_slices: int = 8,
                       work_dir: str | None = None) -> DataFrame:
    """Replay the records in broker order and count readings dropped as late.

    The state store's own figure (rows after partial aggregation) is reported
    next to the exact count.
    """
    table, n_batches, state_rows = _stream_in_slices(
        spark, tables_dir, n_slices, work_dir or new_work_dir(spark, "late-drops"))
    emitted = read_batch_table(spark, table, MINUTE_ENERGY)
    count = energy_job.reading_outcomes(valid(spark, tables_dir), emitted)
    return spark.createDataFrame(
        [(n_slices, n_batches, emitted.count(), count["emitted"], count["open"], count["late"], state_rows)],
        "n_slices int, n_micro_batches int, n_minutes_emitted bigint, n_readings_emitted bigint, "
        "n_readings_open bigint, n_readings_dropped_late bigint, n_state_rows_dropped bigint")


def series_compaction_job(spark: SparkSession, tables_dir: str, slice_hours: int = 6,
                          target_bytes: int = TARGET_BYTES, work_dir: str | None = None) -> DataFrame:
    """Merge the small files of the stored state and energy tables, day by day.

    Both tables are first filled by their streams, which get the records in
    slices of broker time; one row per table and day tells what was merged.
    The records are decoded once for both.
    """
    work = work_dir or new_work_dir(spark, "series")
    source = f"{work}/topic"
    records = read_table(spark, tables_dir, "plug_messages")
    cores = spark.sparkContext.defaultParallelism
    states = T.StructType([f for f in STATE_ROWS.fields if f.name != "confidence_pct"])
    often = {"processingTime": "0 seconds"}
    queries: list = []
    with _cached_registry(spark, tables_dir) as (plugs, names):
        try:
            for _ in replay_in_broker_order(records, source, slice_hours=slice_hours, prepare=decode_evenly):
                if not queries:
                    arriving = read_record_stream(spark, source, schema=READINGS, subfolders=True)
                    queries = [
                        state_job.start_state_job(
                            arriving, plugs, names, state_job.band_scorer(), f"{work}/states", f"{work}/quarantine",
                            f"{work}/checkpoint-states", columns=state_job.BAND_STATE_COLUMNS, trigger=often, decoded=True),
                        energy_job.start_energy_job(
                            arriving, plugs, names, f"{work}/energy", f"{work}/checkpoint-energy",
                            trigger=often, spread_to=cores, decoded=True, state_partitions=cores)]
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    merged = None
    for name, schema, value in (("states", states, "power_w"), ("energy", MINUTE_ENERGY, "energy_wh")):
        if not path_exists(spark, f"{work}/{name}"):  # no batch had rows
            continue
        days = merge_small_files(spark, f"{work}/{name}", schema, value, target_bytes).select(F.lit(name).alias("table_name"), "*")
        merged = days if merged is None else merged.union(days)
    if merged is None:
        return spark.createDataFrame([], "table_name string, day date, n_rows long, total double, "
                                         "n_files_before long, n_files_after long")
    return merged


def energy_table_repair_job(spark: SparkSession, tables_dir: str, n_slices: int = 8,
                            work_dir: str | None = None) -> DataFrame:
    """Repair the energy table that the stream wrote, and report each day's changes.

    The stream misses the hours of the broker outage, late readings and the
    minutes still open at its end.  Only minutes that are absent or hold another
    number of readings are merged into its table; the others stay as stored.
    """
    table, _, _ = _stream_in_slices(spark, tables_dir, n_slices, work_dir or new_work_dir(spark, "energy-repair"))
    return repair_energy(spark, table, gateway_gap_energy(spark, tables_dir))


def repair_energy(spark: SparkSession, table: str, complete: DataFrame) -> DataFrame:
    """Merge ``complete`` minutes into the stored ``table``; one row per UTC day of what changed."""
    stored = store.read_energy(spark, table).select(
        *[F.col(c).alias(f"_{c}") for c in ENERGY_KEY], F.col("n_samples").alias("_samples"),
        F.col("energy_wh").alias("_energy"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ENERGY_KEY]
    compared = reliable_checkpoint(complete.join(stored, same, "left"))
    added, corrected = F.col("_samples").isNull(), F.col("_samples") != F.col("n_samples")
    store.write_energy(compared.where(added | corrected).select(complete.columns), table)
    day = utc_date(F.col("window_start")).alias("day")
    changes = compared.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_minutes"), F.count_if(added).alias("n_added"),
        F.count_if(corrected).alias("n_corrected"),
        F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energy_before_wh"))
    after = store.read_energy(spark, table).groupBy(day).agg(F.sum("energy_wh").alias("energy_after_wh"))
    return changes.join(after, "day")
