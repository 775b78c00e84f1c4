"""Merging the small files of stored series, and batches retried afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plugwatch.operators import energy_store
from plugwatch.plans import streams
from plugwatch.schemas import MINUTE_ENERGY
from plugwatch.sources.tables import matching_paths
from plugwatch.streaming.compaction import merge_small_files
from plugwatch.streaming.sinks import latest_stored, read_batch_table, stored_days, write_energy_batch

DAY = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)


def _batch(spark, batch, watts=60.0):
    rows = [("1", "1", DAY + dt.timedelta(hours=batch, days=d), DAY, "Kitchen", None, watts, 6, watts / 60) for d in (0, 1)]
    return spark.createDataFrame(rows, MINUTE_ENERGY)


def _rows(spark, table):
    return sorted(map(str, read_batch_table(spark, table, MINUTE_ENERGY).collect()))


def test_days_of_many_batches_become_one_file(spark, scratch):
    table = f"{scratch}/energy"
    for batch in range(12):
        write_energy_batch(_batch(spark, batch), table, batch)
    rows = _rows(spark, table)
    report = merge_small_files(spark, table, MINUTE_ENERGY, "energy_wh").collect()
    assert [(r.n_rows, r.total, r.n_files_before, r.n_files_after) for r in report] == [(12, 12.0, 12, 1)] * 2
    assert _rows(spark, table) == rows and len(matching_paths(spark, f"{table}/date=*/*/*.parquet")) == 2

    write_energy_batch(_batch(spark, 7), table, 7)  # the same batch again
    assert _rows(spark, table) == rows
    write_energy_batch(_batch(spark, 7, 120.0), table, 7)
    changed = read_batch_table(spark, table, MINUTE_ENERGY)
    assert changed.count() == 24 and changed.where("energy_wh = 2").count() == 2
    after = _rows(spark, table)
    for _ in range(2):
        merge_small_files(spark, table, MINUTE_ENERGY, "energy_wh").count()
        assert _rows(spark, table) == after


def test_backfill_keeps_the_writers_of_merged_rows(spark, scratch):
    table = f"{scratch}/energy"
    for batch in range(3):
        write_energy_batch(_batch(spark, batch), table, batch)
    merge_small_files(spark, table, MINUTE_ENERGY, "energy_wh").count()
    energy_store.upsert_energy(spark, table, _batch(spark, 1, 120.0))
    write_energy_batch(_batch(spark, 1), table, 1)
    stored = read_batch_table(spark, table, MINUTE_ENERGY)
    assert stored.count() == 6 and stored.agg(F.sum("energy_wh")).first()[0] == 6.0
    assert stored_days(spark, table) == [dt.date(2025, 10, 20), dt.date(2025, 10, 21)]
    assert latest_stored(spark, table, MINUTE_ENERGY, "window_start") == DAY + dt.timedelta(days=1, hours=2)


def test_streamed_tables_keep_their_rows(spark, tables_small, scratch):
    report = streams.series_compaction_job(spark, tables_small, slice_hours=48, work_dir=scratch).collect()
    assert all(r.n_files_after == 1 <= r.n_files_before for r in report)
    assert max(r.n_files_before for r in report) > 1
    states = sum(r.n_rows for r in report if r.table_name == "states")
    assert states == streams.band_state_job(spark, tables_small).count()
