"""Registry loading and change requests on small hand-built registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plugwatch.operators import registry as rg
from plugwatch.schemas import REGISTRY_REQUESTS
from tests.builders import devices, rooms

T = dt.datetime(2025, 10, 20, 12, 0, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        at = r.pop("at", T + dt.timedelta(minutes=i))
        full.append((at, r.pop("action"), r.get("zone_id"), r.get("device_id"), r.get("zone_name"),
                     r.get("appliance"), r.get("role"), r.get("connection"), r.get("device_ip"),
                     r.get("device_name")))
    return spark.createDataFrame(full, REGISTRY_REQUESTS)


def _kitchen(spark):
    return (rooms(spark, [("1", "Kitchen"), ("2", "Study")]),
            devices(spark, [("1", "1", "Frigorifero", "essential"), ("1", "2", "Luci", "utility"),
                            ("2", "1", "Computer", "svago"), ("2", "2", "Frigorifero", "essential")]))


def test_duplicate_keys_are_set_aside_and_reported(spark):
    room_rows = rooms(spark, [("1", "A"), ("2", "B"), ("2", "b"), ("3", None), ("07", "C"), ("7", "D")])
    plug_rows = devices(spark, [("1", "1", "TV"), ("1", "1", "TV"), ("1", "2", None), ("8", "2", "Forno"),
                                ("8", "2", "Lavatrice")])
    assert sorted(r.zone_id for r in rg.load_rooms(room_rows).collect()) == ["07", "1", "3", "7"]
    assert [(r.zone_id, r.device_id, r.appliance) for r in rg.load_devices(plug_rows).collect()] == \
        [("1", "2", None)]
    conflicts = {(r.registry, r.zone_id, r.device_id): (r.n_rows, r.n_distinct)
                 for r in rg.key_conflicts(room_rows, plug_rows).collect()}
    assert conflicts == {("rooms", "2", None): (2, 2), ("plugs", "1", "1"): (2, 1),
                         ("plugs", "8", "2"): (2, 2)}


def test_zone_ids_continue_after_numeric_maximum(spark):
    existing = rooms(spark, [("2", "A"), ("10", "B"), ("x7", "C")])
    new = _requests(spark, [{"action": "add_zone", "zone_name": "New"}]).withColumn("accepted", F.lit(True))
    assert [r.zone_id for r in rg.assign_zone_ids(new, existing).collect()] == ["11"]
    empty = rooms(spark, [])
    assert [r.zone_id for r in rg.assign_zone_ids(new, empty).collect()] == ["1"]


def test_device_ids_per_zone(spark):
    plug_rows = devices(spark, [("1", "2", "TV"), ("1", "10", "Forno")])
    new = _requests(spark, [
        {"action": "add_device", "zone_id": "1", "appliance": "Luci"},
        {"action": "add_device", "zone_id": "1", "appliance": "Monitor"},
        {"action": "add_device", "zone_id": "5", "appliance": "TV"}])
    got = sorted((r.zone_id, r.device_id, r.appliance) for r in rg.assign_device_ids(new, plug_rows).collect())
    assert got == [("1", "11", "Luci"), ("1", "12", "Monitor"), ("5", "1", "TV")]


def test_duplicate_device_names_per_zone(spark):
    _, plug_rows = _kitchen(spark)
    new = _requests(spark, [
        {"action": "add_device", "zone_id": "1", "appliance": "luci"},
        {"action": "add_device", "zone_id": "2", "appliance": "luci"},
        {"action": "add_device", "zone_id": "2", "appliance": "LUCI"},
        {"action": "add_device", "zone_id": "2", "appliance": None}])
    got = [(r.zone_id, r.appliance, r.accepted) for r in
           rg.reject_duplicate_devices(new, plug_rows).orderBy("requested_at").collect()]
    assert got == [("1", "luci", False), ("2", "luci", True), ("2", "LUCI", False), ("2", None, True)]


def test_duplicate_zone_names(spark):
    room_rows, _ = _kitchen(spark)
    same_time = T + dt.timedelta(hours=1)
    new = _requests(spark, [
        {"action": "add_zone", "zone_name": "kitchen"},
        {"action": "add_zone", "zone_name": " Kitchen"},
        {"action": "add_zone", "zone_name": "Garage", "at": same_time},
        {"action": "add_zone", "zone_name": "GARAGE", "at": same_time},
        {"action": "add_zone", "zone_name": "Bath", "at": same_time},
        {"action": "add_zone", "zone_name": "Bath", "at": same_time},
        {"action": "add_zone", "zone_name": "  "}])
    got = sorted((r.zone_name, r.accepted, r.reason) for r in
                 rg.reject_duplicate_zones(new, room_rows).collect())
    assert got == sorted([("kitchen", False, "duplicate_name"), (" Kitchen", True, None),
                          ("GARAGE", True, None), ("Garage", False, "duplicate_name"),
                          ("Bath", True, None), ("Bath", False, "duplicate_name"),
                          ("  ", False, "empty_name")])


def test_device_request_validation(spark):
    room_rows, _ = _kitchen(spark)
    good = {"action": "add_device", "zone_id": "1", "appliance": "TV", "role": "svago",
            "connection": "tapo", "device_ip": "10.0.0.2"}
    rows = [good, {**good, "zone_id": "9"}, {**good, "zone_id": None}, {**good, "appliance": " "},
            {**good, "device_ip": ""}, {**good, "role": "Essential"}, {**good, "connection": None}]
    got = [r.reason for r in rg.validate_device_requests(_requests(spark, rows), room_rows)
           .orderBy("requested_at").collect()]
    assert got == [None, "unknown_zone", "unknown_zone", "no_appliance", "no_address", "bad_role",
                   "bad_connection"]


def test_cascading_zone_delete(spark):
    room_rows, plug_rows = _kitchen(spark)
    gone = _requests(spark, [{"action": "delete_zone", "zone_id": "1"},
                             {"action": "delete_zone", "zone_id": "77"}])
    kept_rooms, kept_plugs = rg.remove_zones(room_rows, plug_rows, gone)
    assert [r.zone_id for r in kept_rooms.collect()] == ["2"]
    assert sorted((r.zone_id, r.device_id) for r in kept_plugs.collect()) == [("2", "1"), ("2", "2")]


def test_device_delete_by_composite_key(spark):
    _, plug_rows = _kitchen(spark)
    plug_rows = plug_rows.unionByName(plug_rows.filter("device_id = '1' AND zone_id = '2'"))
    gone = _requests(spark, [{"action": "delete_device", "zone_id": "2", "device_id": "1"},
                             {"action": "delete_device", "zone_id": None, "device_id": "2"},
                             {"action": "delete_device", "zone_id": "5", "device_id": "5"}])
    left = sorted((r.zone_id, r.device_id) for r in rg.remove_devices(plug_rows, gone).collect())
    assert left == [("1", "1"), ("1", "2"), ("2", "2")]


def test_snapshot_written_with_header_even_when_empty(spark, scratch):
    room_rows = rooms(spark, [])
    plug_rows = devices(spark, [])
    rg.write_registry(room_rows, plug_rows, f"{scratch}/snap")
    read_back = spark.read.option("header", True).csv(f"{scratch}/snap/plugs")
    assert read_back.columns == ["zone_id", "device_id", "appliance", "role", "connection",
                                 "device_ip", "device_name"]
    assert read_back.count() == 0


def test_invalid_earlier_request_still_counts_as_duplicate(spark):
    from plugwatch.plans.registry import _accepted_devices
    room_rows, plug_rows = _kitchen(spark)
    good = {"action": "add_device", "zone_id": "2", "appliance": "Forno", "role": "utility",
            "connection": "tapo", "device_ip": "10.0.0.9"}
    reqs = _requests(spark, [{**good, "role": "nope"}, good, {**good, "zone_id": "1"}])
    got = sorted((r.zone_id, r.appliance) for r in _accepted_devices(reqs, room_rows, plug_rows).collect())
    assert got == [("1", "Forno")]
