"""Tables in other layouts, written twice, and text that CSV files must keep."""

from __future__ import annotations

import datetime as dt

import pytest

from plugwatch.operators import energy_store as store
from plugwatch.operators.registry import write_registry
from plugwatch.plans import streams
from plugwatch.schemas import MINUTE_ENERGY, TRAINING_ROWS
from plugwatch.sources.registry import read_devices_csv, read_rooms_csv
from plugwatch.sources.training import read_training_csv, write_training_csv
from tests.builders import devices, reading, records, rooms

# Made-up names that a careless CSV writer changes.
NAMES = ["Luci ", " tv", "", None, 'a "b", c', "two\nlines", "back\\slash", "null"]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_folder_of_parts(spark, scratch, parts):
    times = [f"2025-10-20T12:0{m}:00+00:00" for m in range(6)]
    records(spark, [reading("1", "1", 10 + i, t) for i, t in enumerate(times)]).repartition(parts) \
        .write.parquet(f"{scratch}/plug_messages.parquet")
    rooms(spark, [("1", "Kitchen")]).write.parquet(f"{scratch}/plug_rooms.parquet")
    devices(spark, [("1", "1", "TV")]).write.parquet(f"{scratch}/plug_devices.parquet")
    found = streams.band_state_job(spark, scratch, files_per_batch=1)
    assert sorted(r.power_w for r in found.collect()) == [10.0, 11.0, 12.0, 13.0, 14.0, 15.0]


def test_stream_without_rows_gives_an_empty_table(spark, scratch):
    records(spark, ["not json"]).write.parquet(f"{scratch}/plug_messages.parquet")
    rooms(spark, []).write.parquet(f"{scratch}/plug_rooms.parquet")
    devices(spark, []).write.parquet(f"{scratch}/plug_devices.parquet")
    assert streams.band_state_job(spark, scratch).count() == 0


def test_energy_written_in_two_parts_keeps_every_minute(spark, scratch):
    def minute(m):
        values = {"window_start": dt.datetime(2025, 10, 20, 12, m), "window_end": dt.datetime(2025, 10, 20, 12, m + 1),
                  "zone_id": "1", "device_id": "1"}
        return tuple(values.get(f.name) for f in MINUTE_ENERGY.fields)

    table = f"{scratch}/energy"
    store.write_energy(spark.createDataFrame([minute(0), minute(1)], MINUTE_ENERGY), table)
    store.write_energy(spark.createDataFrame([minute(1), minute(2)], MINUTE_ENERGY), table)
    assert sorted(r.window_start.minute for r in store.read_energy(spark, table).collect()) == [0, 1, 2]


def test_csv_files_keep_text(spark, scratch):
    named = [(str(i), name) for i, name in enumerate(NAMES)]
    write_registry(rooms(spark, named), devices(spark, [(i, "1", name) for i, name in named]), f"{scratch}/registry")
    assert sorted(map(tuple, read_rooms_csv(spark, f"{scratch}/registry/rooms").collect())) == named
    plugs = read_devices_csv(spark, f"{scratch}/registry/plugs").select("zone_id", "appliance")
    assert sorted(map(tuple, plugs.collect())) == named
    rows = [(name, float(i), "Idle") for i, name in enumerate(NAMES)]
    write_training_csv(spark.createDataFrame(rows, TRAINING_ROWS), f"{scratch}/training")
    assert sorted(map(tuple, read_training_csv(spark, f"{scratch}/training").collect()), key=lambda r: r[1]) == rows
