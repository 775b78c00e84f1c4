"""Change requests in time order, against a plain replay of one after another."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plugwatch.operators.registry_log import apply_requests, credit_by_history, registry_spans
from plugwatch.schemas import DEVICE_FIELDS, TABLES

START = dt.datetime(2025, 10, 13, tzinfo=dt.timezone.utc)


def _replay(requests, rooms, devices):
    """Rooms (id, name) and plugs (room, id, name) left by each request in turn."""
    rooms, devices = list(rooms), list(devices)

    def following(ids):
        return str(max([int(i) for i in ids if i and i.isdigit()], default=0) + 1)

    for r in requests:
        zone, device, name = r.get("zone_id"), r.get("device_id"), r.get("zone_name") or r.get("appliance") or ""
        if r["action"] == "add_zone" and name.strip() and name.lower() not in [n.lower() for _, n in rooms if n]:
            rooms.append((following([i for i, _ in rooms]), name))
        elif r["action"] == "add_device" and name.strip() and r["role"] == "other" and zone in [i for i, _ in rooms]:
            if name.lower() not in [n.lower() for z, _, n in devices if z == zone]:
                devices.append((zone, following([d for z, d, _ in devices if z == zone]), name))
        elif r["action"] == "delete_zone":
            rooms = [x for x in rooms if x[0] != zone]
            devices = [x for x in devices if x[0] != zone]
        elif r["action"] == "delete_device":
            devices = [x for x in devices if x[:2] != (zone, device)]
    return sorted(rooms), sorted(devices)


def _frames(spark, requests, rooms, devices):
    schema = TABLES["registry_requests"]
    form = {"role": "other", "connection": "tapo", "device_ip": "10.0.0.9"}
    rows = [{"requested_at": START + dt.timedelta(seconds=k)} | form | r for k, r in enumerate(requests)]
    log = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).repartition(3)
    room_rows = spark.createDataFrame(rooms, "zone_id string, zone_name string")
    plug_rows = spark.createDataFrame(
        [(z, d, a, "other", "tapo", "10.0.0.1", None) for z, d, a in devices], ", ".join(f"{c} string" for c in DEVICE_FIELDS))
    return log, room_rows, plug_rows


def _apply(spark, requests, rooms, devices):
    left_rooms, left_plugs = apply_requests(*_frames(spark, requests, rooms, devices))
    return (sorted(map(tuple, left_rooms.collect())),
            sorted(tuple(r)[:3] for r in left_plugs.select("zone_id", "device_id", "appliance").collect()))


ROOMS, PLUGS = [("1", "Kitchen"), ("2", "Study")], [("1", "1", "TV")]


def test_each_request_sees_what_earlier_ones_left(spark):
    requests = [
        {"action": "delete_device", "zone_id": "1", "device_id": "1"},
        {"action": "add_device", "zone_id": "1", "appliance": "TV"},
        {"action": "delete_zone", "zone_id": "2"},
        {"action": "add_zone", "zone_name": "Study"},
        {"action": "delete_zone", "zone_id": "3"},
        {"action": "add_zone", "zone_name": "Attic"}]
    assert _apply(spark, requests, ROOMS, PLUGS) == (
        [("1", "Kitchen"), ("2", "Study"), ("3", "Attic")], [("1", "1", "TV")])


def _drawn_requests(seed):
    draw = random.Random(seed)
    requests = []
    for _ in range(60):  # made-up form posts over few names and ids, so that they build on one another
        action = draw.choice(["add_zone", "add_zone", "add_device", "add_device", "delete_zone", "delete_device"])
        zone = str(draw.randrange(1, 7))
        requests.append({"action": action} | {
            "add_zone": {"zone_name": draw.choice(["Hall", "hall", "Attic", "Bath", "Cellar", " "])},
            "add_device": {"zone_id": zone, "appliance": draw.choice(["TV", "tv", "Lamp", ""]), "role": draw.choice(["other", "other", "x"])},
            "delete_zone": {"zone_id": zone},
            "delete_device": {"zone_id": zone, "device_id": str(draw.randrange(1, 4))}}[action])
    return requests


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_replay(spark, seed):
    requests = _drawn_requests(seed)
    rooms, plugs = [*ROOMS, ("x", "Odd")], [*PLUGS, ("1", "7", "Lamp"), ("9", "1", "TV")]
    assert _apply(spark, requests, rooms, plugs) == _replay(requests, rooms, plugs)


def test_no_requests(spark):
    assert _apply(spark, [], ROOMS, PLUGS) == (ROOMS, PLUGS)


def test_minutes_get_the_names_of_their_time(spark):
    requests = _drawn_requests(3)
    rooms, plugs = [*ROOMS, ("4", "Twice"), ("4", "Again")], [*PLUGS, ("2", "1", "Lamp"), ("2", "1", "Lamp")]
    minutes = [(zone, device, START + dt.timedelta(seconds=k), "Kitchen", "TV", 1.0)
               for k in range(-1, len(requests) + 1) for zone in ["1", "2", "3", "4", None] for device in ["1", "2"]]
    spans = registry_spans(*_frames(spark, requests, rooms, plugs))
    rows = spark.createDataFrame(minutes, "zone_id string, device_id string, window_start timestamp, zone_name string, appliance string, energy_wh double")
    second = f"unix_seconds(window_start) - {int(START.timestamp())}"
    got = credit_by_history(rows, *spans).selectExpr("zone_id", "device_id", second, "zone_name", "appliance", "relabelled").collect()

    def sole(names):
        return names[0] if len(names) == 1 else None

    expected = []
    for k in range(-1, len(requests) + 1):
        then_rooms, then_plugs = _replay(requests[:k + 1], rooms, plugs)
        for zone in ["1", "2", "3", "4", None]:
            for device in ["1", "2"]:
                names = sole([n for z, n in then_rooms if z == zone]), sole([n for z, d, n in then_plugs if (z, d) == (zone, device)])
                expected.append((zone, device, k, *names, names != ("Kitchen", "TV")))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
