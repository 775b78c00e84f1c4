"""The stored minute-energy table: merge by key, idempotently."""

from __future__ import annotations

import datetime as dt

from plugwatch.operators import energy_store as store
from plugwatch.schemas import MINUTE_ENERGY

M = dt.datetime(2025, 10, 23, 6, 0)


def _rows(spark, rows):
    full = [(z, d, M + dt.timedelta(minutes=m), M + dt.timedelta(minutes=m + 1), "K", "TV", w, 1, w * 0.0167)
            for z, d, m, w in rows]
    return spark.createDataFrame(full, MINUTE_ENERGY)


def test_merge_replaces_by_null_safe_key(spark):
    stored = _rows(spark, [("1", "1", 0, 10.0), (None, "2", 0, 20.0), ("1", "1", 1, 30.0)])
    new = _rows(spark, [("1", "1", 0, 11.0), (None, "2", 0, 21.0), ("3", "3", 0, 5.0)])
    merged = {(r.zone_id, r.device_id, r.window_start.minute): r.avg_power_w
              for r in store.merge_by_key(stored, new).collect()}
    assert merged == {("1", "1", 0): 11.0, (None, "2", 0): 21.0, ("1", "1", 1): 30.0, ("3", "3", 0): 5.0}


def test_upsert_twice_changes_nothing(spark, scratch):
    table = f"{scratch}/energy"
    store.write_energy(_rows(spark, [("1", "1", 0, 10.0), ("1", "1", 1, 30.0)]), table)
    new = _rows(spark, [("1", "1", 0, 11.0), ("2", "1", 5, 7.0)])
    store.upsert_energy(spark, table, new)
    once = sorted(map(tuple, store.read_energy(spark, table).collect()))
    store.upsert_energy(spark, table, new)
    twice = sorted(map(tuple, store.read_energy(spark, table).collect()))
    assert once == twice and len(once) == 3
