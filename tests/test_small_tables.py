"""Queries over tables of a few hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from plugwatch.plans import energy, model, readings, registry
from plugwatch.schemas import GATEWAY_EVENTS, REGISTRY_REQUESTS, TRAINING_ROWS
from tests import builders as b


@pytest.fixture()
def home(spark, scratch):
    """One registered plug in the kitchen, one unknown plug there, and one in an unknown room."""
    messages = b.records(spark, [
        b.reading("1", "1", 60, "2025-10-20T12:00:10Z"), b.reading("1", "1", -1, "2025-10-20T12:00:20Z"),
        b.reading("1", "2", 5, "2025-10-20T12:00:30Z"), b.reading("1", "2", 7, "2025-10-20T12:05:00Z"),
        b.reading("8", "1", 5, "2025-10-20T12:00:40Z"), "not json"])
    posts = [('{"zona":"1","prodotto_id":"1","value":120,"timestamp":"2025-10-20T12:00:50Z","secr":"made up"}', "POST"),
             ('{"zona":"1","prodotto_id":"1","value":30,"timestamp":"2025-10-20T13:00:00Z"}', "POST"),
             ('{"zona":"1","prodotto_id":"1","value":999,"timestamp":"2025-10-20T13:00:00Z"}', "GET")]
    events = spark.createDataFrame([(b.T0, "1", body, None, None, (method, None, None, None), None) for body, method in posts], GATEWAY_EVENTS)
    form = {"action": "add_device", "zone_id": "1", "role": "other", "connection": "tapo", "device_ip": "10.0.0.9"}
    wanted = [form | {"appliance": "Lamp"}, form | {"appliance": "lamp"}, form | {"appliance": "TV", "zone_id": "8"},
              form | {"appliance": "Radio"}, form | {"appliance": "Fan", "role": "none"}]
    requests = [tuple(({"requested_at": b.T0 + dt.timedelta(seconds=i)} | r).get(f.name) for f in REGISTRY_REQUESTS)
                for i, r in enumerate(wanted)]
    tables = {"plug_messages": messages, "gateway_events": events, "plug_rooms": b.rooms(spark, [("1", "Kitchen")]),
              "plug_devices": b.devices(spark, [("1", "1", "Oven", "other")]),
              "registry_requests": spark.createDataFrame(requests, REGISTRY_REQUESTS)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_unregistered_plugs(spark, home):
    got = {(r.zone_id, r.device_id): (r.zone_known, r.n_readings, (r.last_ts - r.first_ts).total_seconds())
           for r in readings.unregistered_plug_readings(spark, home).collect()}
    assert got == {("1", "2"): (True, 2, 270.0), ("8", "1"): (False, 1, 0.0)}


def test_replayed_posts_join_their_minutes(spark, home):
    oven = energy.gateway_gap_energy(spark, home).where("zone_id = '1' and device_id = '1'").orderBy("window_start").collect()
    assert [(r.zone_name, r.appliance, r.avg_power_w, r.n_samples) for r in oven] == [
        ("Kitchen", "Oven", 90.0, 2), ("Kitchen", "Oven", 30.0, 1)]


def test_accepted_plugs_are_appended(spark, home):
    got = sorted((r.zone_id, r.device_id, r.appliance) for r in registry.registry_append(spark, home).collect())
    assert got == [("1", "1", "Oven"), ("1", "2", "Lamp"), ("1", "3", "Radio")]


def test_audit_lists_wrong_and_incomplete_rows(spark, scratch):
    right = [("Other", 5.0, "Active"), ("No such name", 5.0, "Unknown")]
    wrong = [("Other", 5.0, "Idle"), ("Other", 5.0, "Idle"), (None, 5.0, "Active"), ("Other", None, "Active"), ("Other", 0.0, None)]
    spark.createDataFrame(right + wrong, TRAINING_ROWS).write.parquet(f"{scratch}/training_rows.parquet")
    got = [tuple(r) for r in model.training_label_audit(spark, scratch).collect()]
    labels = ["Active", "Active", None, None, "Unknown"]
    assert sorted(got, key=str) == sorted([(*r, label) for r, label in zip(wrong, labels)], key=str)
