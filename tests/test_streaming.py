"""Streaming jobs: watermark behaviour, restarts from a checkpoint, idempotent sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plugwatch.operators import readings as rd
from plugwatch.operators import registry as rg
from plugwatch.operators.state_logs import read_state_log_files
from plugwatch.schemas import MINUTE_ENERGY, STATE_ROWS
from plugwatch.sources.broker import read_record_stream
from plugwatch.streaming import energy_job, state_job
from plugwatch.operators.energy import minute_energy
from plugwatch.operators.enrich import enrich_readings
from plugwatch.plans.streams import repair_energy
from plugwatch.streaming.sinks import (fan_out, read_batch_table, read_series_window,
                                       write_batch_partitions, write_states)
from tests.builders import devices, reading, records, rooms

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 10, 20, 0, 0, 0, tzinfo=UTC)


def _file(spark, folder, readings, start_offset):
    """Append one file of readings (seconds after BASE, watts) for plug (1, 1)."""
    payloads = [reading("1", "1", w, (BASE + dt.timedelta(seconds=s)).isoformat()) for s, w in readings]
    df = records(spark, payloads).withColumn("record_offset", F.col("record_offset") + start_offset)
    df.coalesce(1).write.mode("append").parquet(folder)


def _registry(spark):
    return (rg.load_devices(devices(spark, [("1", "1", "Frigorifero", "essential")])),
            rg.load_rooms(rooms(spark, [("1", "Kitchen")])))


def test_watermark_replay_one_file_per_trigger(spark, scratch):
    source, table, checkpoint = f"{scratch}/topic", f"{scratch}/energy", f"{scratch}/ck"
    plugs, names = _registry(spark)
    files = [[(10, 10), (50, 20)], [(90, 30)], [(20, 60)], [(180, 40)], [(190, 40)], [(30, 999)]]
    dropped = 0
    offset = 0
    for readings in files:
        _file(spark, source, readings, offset)
        offset += len(readings)
        query = energy_job.start_energy_job(read_record_stream(spark, source), plugs, names,
                                            table, checkpoint)
        query.awaitTermination()
        dropped += energy_job.dropped_by_watermark(query)
    rows = sorted((r.window_end, r.avg_power_w, r.n_samples, r.zone_name)
                  for r in read_batch_table(spark, table, MINUTE_ENERGY).collect())
    assert rows == [(dt.datetime(2025, 10, 20, 0, 1), 30.0, 3, "Kitchen"),
                    (dt.datetime(2025, 10, 20, 0, 2), 30.0, 1, "Kitchen")]
    assert dropped == 1


def test_energy_stream_keeps_negative_readings_in_the_watermark(spark, scratch):
    source, table, checkpoint = f"{scratch}/topic", f"{scratch}/energy", f"{scratch}/ck"
    plugs, names = _registry(spark)
    # The last reading is -1 W: it is not billed but still moves the watermark.
    _file(spark, source, [(10, 10), (50, 20), (130, -1)], 0)
    query = energy_job.start_energy_job(read_record_stream(spark, source), plugs, names, table, checkpoint)
    query.awaitTermination()
    rows = [(r.window_end, r.n_samples) for r in read_batch_table(spark, table, MINUTE_ENERGY).collect()]
    assert rows == [(dt.datetime(2025, 10, 20, 0, 1), 2)]


def test_state_job_restart_adds_no_duplicates(spark, scratch):
    source = f"{scratch}/topic"
    plugs, names = _registry(spark)
    out, quarantine, checkpoint, logs = (f"{scratch}/states", f"{scratch}/quarantine",
                                         f"{scratch}/ck", f"{scratch}/logs")

    def run(run_id):
        query = state_job.start_state_job(
            read_record_stream(spark, source), plugs, names, state_job.band_scorer(), out,
            quarantine, checkpoint, log_root=logs, run_id=run_id,
            columns=state_job.STATE_COLUMNS)
        query.awaitTermination()

    _file(spark, source, [(10, 150), (20, -1), (30, 0.5)], 0)
    run("20251020000000")
    _file(spark, source, [(40, 5), (50, 250)], 100)
    # a made-up unparsable record for the test
    records_bad = records(spark, ["not json"]).withColumn("record_offset", F.lit(200).cast("bigint"))
    records_bad.write.mode("append").parquet(source)
    run("20251020000100")
    run("20251020000200")
    states = read_batch_table(spark, out, STATE_ROWS)
    keys = [(r.broker_partition, r.record_offset) for r in states.collect()]
    assert len(keys) == 5 and len(set(keys)) == 5
    got = {r.record_offset: (r.state, r.power_w) for r in states.collect()}
    assert got[0] == ("Active", 150.0) and got[1] == ("DISCONNECTED", 0.0) and got[2] == ("OFF", 0.5)
    assert spark.read.parquet(quarantine).select("reason").collect()[0].reason == "bad_payload"
    logged = read_state_log_files(spark, logs)
    assert logged.count() == 5
    assert sorted(r.state for r in logged.collect()) == sorted(s for s, _ in got.values())


def test_rerun_of_a_batch_replaces_its_rows(spark, scratch):
    rows = rd.valid_readings(rd.decode_readings(records(spark, [reading("1", "1", 5, "2025-10-20T00:00:00Z")])))
    for _ in range(2):
        write_batch_partitions(rows, f"{scratch}/t", 7, "ts")
    write_batch_partitions(rows, f"{scratch}/t", 8, "ts")
    assert spark.read.parquet(f"{scratch}/t").groupBy("batch_id").count().orderBy("batch_id") \
        .collect() == [(7, 1), (8, 1)]


def test_fan_out_hands_the_batch_to_every_sink(spark):
    seen = []
    handle = fan_out(
        [lambda df, i: seen.append(("a", i, df.count())), lambda df, i: seen.append(("b", i, df.count()))],
        prepare=lambda df: df.filter("id % 2 = 0"))
    handle(spark.range(10), 3)
    assert seen == [("a", 3, 5), ("b", 3, 5)]


def test_series_window_prunes_by_day(spark, scratch):
    payloads = [reading("1", "1", 5, t) for t in
                ("2025-10-20T23:59:59Z", "2025-10-21T00:00:05Z", "2025-10-22T12:00:00Z")]
    plugs, names = _registry(spark)
    valid = rd.valid_readings(rd.decode_readings(records(spark, payloads)))
    served = state_job.served_states(
        enrich_readings(valid, plugs, names),
        state_job.band_scorer()).select(*state_job.STATE_COLUMNS)
    write_states(served, f"{scratch}/states", 0)
    start = dt.datetime(2025, 10, 20, 23, 59, 50, tzinfo=UTC)
    end = dt.datetime(2025, 10, 21, 0, 0, 10, tzinfo=UTC)
    window = read_series_window(spark, f"{scratch}/states", STATE_ROWS, "ts", start, end)
    assert window.count() == 2
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()


def test_late_readings_of_one_minute_are_counted_singly(spark, scratch):
    source, table, checkpoint = f"{scratch}/topic", f"{scratch}/energy", f"{scratch}/ck"
    plugs, names = _registry(spark)
    # The last file's two readings belong to a minute that closed two files before.
    for offset, readings in enumerate([[(10, 10)], [(200, 30)], [(210, 30)], [(20, 60), (30, 70)]]):
        _file(spark, source, readings, 10 * offset)
        energy_job.start_energy_job(read_record_stream(spark, source), plugs, names,
                                    table, checkpoint).awaitTermination()
    readings = rd.valid_readings(rd.decode_readings(spark.read.parquet(source)))
    emitted = read_batch_table(spark, table, MINUTE_ENERGY)
    assert energy_job.reading_outcomes(readings, emitted) == {"emitted": 1, "open": 2, "late": 2}

    # A repair puts them into the table that the stream wrote, once.
    complete = minute_energy(readings, plugs, names)
    for changed in ((1, 1), (0, 0)):
        (day,) = repair_energy(spark, table, complete).collect()
        assert (day.n_minutes, day.n_added, day.n_corrected) == (2, *changed)
    assert sorted(map(tuple, read_batch_table(spark, table, MINUTE_ENERGY).collect())) == sorted(
        map(tuple, complete.collect()))
