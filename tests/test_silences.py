"""Silences of plugs, on a few hand-made readings."""

from __future__ import annotations

import datetime as dt

from plugwatch.operators.plug_history import silences

NOON = dt.datetime(2025, 10, 20, 12, tzinfo=dt.timezone.utc)


def _at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def _silences(spark, readings, as_of):
    plugs = spark.createDataFrame([("1", d, "Hall", "Gas") for d in "abc"] + [(None, "a", None, "Gas")],
                                  "zone_id string, device_id string, zone_name string, appliance string")
    rows = spark.createDataFrame([("1", d, _at(s)) for d, s in readings], "zone_id string, device_id string, ts timestamp")
    found = silences(rows, plugs, as_of).selectExpr(
        "zone_id", "device_id", f"unix_seconds(silent_from) - {int(NOON.timestamp())}",
        f"unix_seconds(silent_until) - {int(NOON.timestamp())}", "duration_s")
    return sorted(map(tuple, found.collect()), key=str)


def test_gaps_within_and_between_hours(spark):
    readings = [("a", 0), ("a", 61), ("a", 121), ("a", 121), ("a", 3 * 3600), ("b", 3 * 3600 - 60), ("b", 4 * 3600), ("z", 0)]
    assert _silences(spark, readings, _at(3 * 3600)) == sorted([
        ("1", "a", 0, 61, 61.0), ("1", "a", 121, 10_800, 10_679.0),  # "b" has been silent for 60 s, which is not longer
        ("1", "c", None, None, None), (None, "a", None, None, None)], key=str)


def test_open_silence_and_no_readings(spark):
    assert ("1", "b", 5, None, 95.0) in _silences(spark, [("b", 5)], _at(100))
    assert [s[2:] for s in _silences(spark, [("b", 500)], _at(100))] == [(None, None, None)] * 4
    assert [s[1] for s in _silences(spark, [("b", 500)], None)] == ["a", "c", "a"]
