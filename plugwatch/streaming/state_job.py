"""Served-state job: every valid reading gets a state, logged per run.

Each micro-batch of records is spread over the cores when it arrives in
fewer splits, decoded and checked, persisted once and fanned out: rejects to the quarantine table, state
rows to the date-partitioned state table, and the same rows as JSON Lines
under a folder named for the run's start.  The scorer is either the saved
classifier (loaded once at start) or the fixed power bands.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plugwatch.functions.bands import band_state
from plugwatch.functions.states import resolve_state, served_power
from plugwatch.operators import model as md
from plugwatch.operators.enrich import enrich_readings
from plugwatch.operators.joins import sized_for_broadcast
from plugwatch.operators.readings import decode_readings, with_rejection_reason
from plugwatch.operators.state_logs import write_state_log
from plugwatch.sources.tables import spread_over_cores
from plugwatch.streaming.sinks import fan_out, write_batch_partitions, write_states

Scorer = Callable[[DataFrame], DataFrame]

STATE_COLUMNS = ["broker_partition", "record_offset", "ts", "zone_id", "device_id", "zone_name",
                 "appliance", "role", "power_w", "confidence_pct", "state"]
BAND_STATE_COLUMNS = [c for c in STATE_COLUMNS if c != "confidence_pct"]
QUARANTINE_COLUMNS = ["broker_partition", "record_offset", "broker_ts", "ts", "zone_id",
                      "device_id", "value", "power_w", "reason"]


def model_scorer(model: PipelineModel) -> Scorer:
    """Label and confidence from the classifier, decoded with its label order."""
    def score(enriched: DataFrame) -> DataFrame:
        return md.predict_states(enriched, model).withColumnRenamed("predicted", "label")
    return score


def band_scorer() -> Scorer:
    """Label from the fixed power bands; no confidence."""
    def score(enriched: DataFrame) -> DataFrame:
        return enriched.withColumn("label", band_state(F.col("appliance"), F.col("power_w"))) \
            .withColumn("confidence_pct", F.lit(None).cast("double"))
    return score


def served_states(enriched: DataFrame, scorer: Scorer) -> DataFrame:
    """State rows: rules first, then the scorer's label; -1 W stored as 0."""
    scored = scorer(enriched)
    return scored.select(
        "broker_partition", "record_offset", "ts", "zone_id", "device_id", "zone_name",
        "appliance", "role", served_power(F.col("power_w")).alias("power_w"), "confidence_pct",
        resolve_state(F.col("power_w"), F.col("appliance"), F.col("label")).alias("state"))


def checked_records(records: DataFrame, decoded: bool = False) -> DataFrame:
    """Decoded records with their rejection reason (null when valid)."""
    return with_rejection_reason(records if decoded else decode_readings(records))


def run_stamp(started: dt.datetime | None = None) -> str:
    """The run folder name: the job's start time as yyyyMMddHHmmss (UTC)."""
    started = started or dt.datetime.now(dt.timezone.utc)
    return started.strftime("%Y%m%d%H%M%S")


def start_state_job(records: DataFrame, devices: DataFrame, rooms: DataFrame, scorer: Scorer,
                    state_table: str, quarantine_table: str, checkpoint: str,
                    log_root: str | None = None, run_id: str | None = None,
                    columns: list[str] = STATE_COLUMNS,
                    trigger: dict | None = None, decoded: bool = False) -> StreamingQuery:
    """Start the streaming state job; ``records`` is a stream of broker records.

    With ``decoded`` they are readings that ``decode_readings`` made before.
    """
    # The registry is joined in every micro-batch: its size is checked once
    # here.  Callers keep the registry frames persisted while the query runs.
    plugs = sized_for_broadcast(devices)
    names = sized_for_broadcast(rooms)
    run_folder = f"{log_root}/{run_id or run_stamp()}" if log_root else None

    def rejects(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        write_batch_partitions(rows, quarantine_table, batch_id, "broker_ts")

    def states(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.col("reason").isNull()).drop("reason")
        served = served_states(enrich_readings(valid, plugs, names), scorer).select(*columns)
        if run_folder is None:
            write_states(served, state_table, batch_id)
            return
        served.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_states(served, state_table, batch_id)
            write_state_log(served, f"{run_folder}/batch-{batch_id:06d}")
        finally:
            served.unpersist()

    write_batch = fan_out([rejects, states],
                          prepare=lambda batch: checked_records(spread_over_cores(batch), decoded))

    writer = (records.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
