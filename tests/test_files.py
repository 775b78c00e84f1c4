"""Round trips through the CSV files the registry and the training set use."""

from __future__ import annotations

import pytest

from plugwatch.operators import registry as rg
from plugwatch.sources.registry import read_devices_csv, read_rooms_csv
from plugwatch.sources.training import read_training_csv, write_training_csv
from tests.builders import devices, rooms


def test_registry_snapshot_round_trip(spark, scratch):
    room_rows = rooms(spark, [("1", "Cucina"), ("2", None), ("07", "Bagno, piano 2")])
    plug_rows = devices(spark, [("1", "1", "Frigorifero", "essential", "tapo", "10.0.0.1", "plug ñ"),
                                ("2", "1", None, None, None, None, None)])
    rg.write_registry(room_rows, plug_rows, f"{scratch}/snap")
    back_rooms = read_rooms_csv(spark, f"{scratch}/snap/rooms")
    back_plugs = read_devices_csv(spark, f"{scratch}/snap/plugs")
    assert sorted(map(tuple, back_rooms.collect()), key=str) == sorted(map(tuple, room_rows.collect()), key=str)
    assert sorted(map(tuple, back_plugs.collect()), key=str) == sorted(map(tuple, plug_rows.collect()), key=str)


def test_training_csv_round_trip_and_no_overwrite(spark, scratch, tables_small):
    rows = spark.read.parquet(f"{tables_small}/training_rows.parquet")
    write_training_csv(rows, f"{scratch}/training")
    back = read_training_csv(spark, f"{scratch}/training/part-*.csv")
    assert back.schema.simpleString() == "struct<appliance:string,power_w:double,state:string>"
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception):
        write_training_csv(rows, f"{scratch}/training")
