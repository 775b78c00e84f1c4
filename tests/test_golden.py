"""A small day of readings whose states, energy and panels are worked out by hand.

Zone 1 is Kitchen and zone 2 Study; the band labeller stands in for the model.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plugwatch.operators import dashboard as db
from plugwatch.operators import energy as eg
from plugwatch.operators import readings as rd
from plugwatch.operators import registry as rg
from plugwatch.operators.enrich import band_served_states, enrich_readings
from tests.builders import devices, reading, records, rooms

# made-up readings for the test
DAY = "2025-01-21"
READINGS = [
    ("20:59:10", "1", "1", 120, "Active"),
    ("20:59:20", "1", "1", 180, "Active"),
    ("20:59:30", "1", "1", -1, "DISCONNECTED"),
    ("20:59:40", "2", "1", 10, "Idle"),
    ("20:59:50", "2", "1", 19, "Idle"),
    ("21:00:00", "1", "1", 200, "Active"),
    ("21:00:05", "1", "2", 0.5, "OFF"),
    ("21:00:06", "2", "1", 4, "Idle"),
    ("21:00:07", "2", "2", -1, "DISCONNECTED"),
    ("21:00:08", "9", "9", 50, "Active"),
    ("21:00:10", "1", "1", 100, "Active"),
]
AS_OF = dt.datetime(2025, 1, 21, 21, 0, 11, tzinfo=dt.timezone.utc)


def _at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{DAY}T{clock}")


@pytest.fixture(scope="module")
def golden(spark):
    recs = records(spark, [reading(z, d, p, f"{DAY}T{t}Z") for t, z, d, p, _ in READINGS])
    room_rows = rg.load_rooms(rooms(spark, [("1", "Kitchen"), ("2", "Study")]))
    plug_rows = rg.load_devices(devices(spark, [
        ("1", "1", "Frigorifero", "essential"), ("1", "2", "Luci", "utility"),
        ("2", "1", "Computer", "svago"), ("2", "2", "Frigorifero", "essential")]))
    valid = rd.valid_readings(rd.decode_readings(recs))
    states = band_served_states(enrich_readings(valid, plug_rows, room_rows)).cache()
    minutes = eg.minute_energy(valid, plug_rows, room_rows).cache()
    return states, minutes, room_rows


def test_states(golden):
    states, _, _ = golden
    got = [(r.ts, r.state) for r in states.orderBy("ts").collect()]
    assert got == [(_at(t), s) for t, _, _, _, s in READINGS]
    served = {r.ts: r.power_w for r in states.collect()}
    assert served[_at("20:59:30")] == 0.0 and served[_at("21:00:07")] == 0.0


def test_minute_energy(golden):
    _, minutes, _ = golden
    got = sorted((r.window_end.strftime("%H:%M"), r.zone_name or "", r.appliance or "",
                  round(r.avg_power_w, 6), r.n_samples, round(r.energy_wh, 8))
                 for r in minutes.collect())
    assert got == sorted([
        ("21:00", "Kitchen", "Frigorifero", 150.0, 2, 2.505),
        ("21:00", "Study", "Computer", 14.5, 2, 0.24215),
        ("21:01", "Kitchen", "Frigorifero", 150.0, 2, 2.505),
        ("21:01", "Kitchen", "Luci", 0.5, 1, 0.00835),
        ("21:01", "Study", "Computer", 4.0, 1, 0.0668),
        ("21:01", "", "", 50.0, 1, 0.835),
    ])


def test_current_load(golden):
    states, _, _ = golden
    [total] = db.current_total_power(states, AS_OF).collect()
    assert total.total_power_w == pytest.approx(354.5) and total.n_readings == 6
    summary = db.plug_summary(states, AS_OF)
    [latest] = db.current_total_power_latest(summary, AS_OF).collect()
    assert latest.total_power_w == pytest.approx(154.5) and latest.n_plugs == 5


def test_room_share_and_power(golden):
    states, _, _ = golden
    share = {r.zone_name: r.share_pct for r in db.zone_power_share(states, AS_OF).collect()}
    assert share["Kitchen"] == pytest.approx(98.69, abs=0.005)
    assert share["Study"] == pytest.approx(1.31, abs=0.005)
    assert None not in share
    power = [(r.rank, r.zone_name, r.power_w) for r in
             db.current_zone_power(states, AS_OF).orderBy("rank").collect()]
    assert power == [(1, "Kitchen", 300.5), (2, "Study", 4.0)]


def test_hourly_energy(golden):
    _, minutes, room_rows = golden
    start = dt.datetime(2025, 1, 21, 20, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2025, 1, 21, 21, 30, tzinfo=dt.timezone.utc)
    rooms_hourly = {(r.zone_name, r.hour_start.hour): r.energy_wh
                    for r in eg.room_hourly_energy(minutes, room_rows, start, end).collect()}
    assert rooms_hourly[("Kitchen", 20)] is None and rooms_hourly[("Study", 20)] is None
    assert rooms_hourly[("Kitchen", 21)] == pytest.approx(5.01835)
    assert rooms_hourly[("Study", 21)] == pytest.approx(0.30895)
    pairs = {(r.zone_name, r.appliance, r.hour_start.hour): r.energy_wh for r in
             eg.top_hourly_energy(minutes, ["zone_name", "appliance"], 100, start, end).collect()}
    assert pairs[("Kitchen", "Frigorifero", 21)] == pytest.approx(5.01)
    assert pairs[("Study", "Computer", 21)] == pytest.approx(0.30895)
    assert pairs[("Kitchen", "Luci", 21)] == pytest.approx(0.00835)
    assert pairs[("Kitchen", "Frigorifero", 20)] is None
    assert len(pairs) == 6


def test_idle_and_essential_panels(golden):
    states, _, _ = golden
    [median] = db.idle_median_power(states, AS_OF).collect()
    assert (median.n_idle, median.median_power_w) == (3, 10.0)
    [idle] = db.idle_appliance_count(states, AS_OF).collect()
    assert idle.idle_appliances == 1
    share = {r.state: (r.n_appliances, r.share_pct) for r in db.essential_state_share(states, AS_OF).collect()}
    assert share == {"Active": (1, 50.0), "DISCONNECTED": (1, 50.0)}
    [fridge] = db.essential_last_state(states, AS_OF).collect()
    assert (fridge.appliance, fridge.state) == ("Frigorifero", "Active")
    by_plug = {(r.zone_id, r.device_id): r.state for r in
               db.essential_device_last_state(db.plug_summary(states, AS_OF)).collect()}
    assert by_plug == {("1", "1"): "Active", ("2", "2"): "DISCONNECTED"}


def test_device_status_flags(golden):
    states, _, _ = golden
    status = {(r.zone_id, r.device_id): (r.last_state, r.flagged, r.zone_name)
              for r in db.device_current_status(db.plug_summary(states, AS_OF)).collect()}
    assert status[("1", "2")] == ("OFF", True, "Kitchen")
    assert status[("2", "2")] == ("DISCONNECTED", True, "Study")
    assert status[("9", "9")] == ("Active", False, None)
    assert len(status) == 5


def test_default_as_of_ignores_driver_time_zone(golden):
    import os
    import time
    states, _, _ = golden
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        as_of = db.latest_ts(states)
        [total] = db.current_total_power(states, as_of).collect()
    finally:
        if before is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before
        time.tzset()
    assert as_of == dt.datetime(2025, 1, 21, 21, 0, 10, tzinfo=dt.timezone.utc)
    assert total.n_readings == 6


def test_filter_terms(golden):
    states, _, _ = golden
    assert db.filter_terms(states, "state", include=["Idle"]).count() == 3
    assert db.filter_terms(states, "role", include=["essential"], exclude=None).count() == 6
    assert db.filter_terms(states, "zone_name", exists=True).count() == 10
    assert db.filter_terms(states, "state", exclude=["Active", "Idle"]).count() == 3


def test_rooms_beyond_the_top_are_one_remainder_row(golden):
    states, _, _ = golden
    rows = [(r["rank"], r.zone_name, r.is_other, r.power_w, round(r.share_pct, 2))
            for r in db.zone_power_share(states, AS_OF, k=1).orderBy("rank").collect()]
    assert rows == [(1, "Kitchen", False, 300.5, 98.69), (2, None, True, 4.0, 1.31)]


def test_panels_that_count_each_plug_once(golden):
    states, _, _ = golden
    summary = db.plug_summary(states, AS_OF)
    power = [(r["rank"], r.zone_name, r.power_w)
             for r in db.current_zone_power_latest(summary, AS_OF).orderBy("rank").collect()]
    assert power == [(1, "Kitchen", 100.5), (2, "Study", 4.0)]
    assert db.idle_device_count(summary, AS_OF).first().idle_plugs == 1


def test_minutes_with_enough_samples_and_daily_energy(golden):
    _, minutes, room_rows = golden
    enough = sorted((r.zone_id, r.window_end.strftime("%H:%M")) for r in eg.require_min_samples(minutes, 2).collect())
    assert enough == [("1", "21:00"), ("1", "21:01"), ("2", "21:00")]
    daily = {r.zone_name: (r.day, round(r.energy_kwh, 8), r.n_minutes)
             for r in eg.daily_room_energy(minutes, room_rows).collect()}
    day = dt.date(2025, 1, 21)
    assert daily == {"Kitchen": (day, 0.00501835, 3), "Study": (day, 0.00030895, 2)}


def test_plug_availability(golden):
    states, _, _ = golden
    rows = {(r.zone_id, r.device_id): (r.n_readings, r.n_off, r.n_disconnected, r.disconnected_share)
            for r in db.plug_availability(states).collect()}
    assert rows == {("1", "1"): (5, 0, 1, 0.2), ("1", "2"): (1, 1, 0, 0.0), ("2", "1"): (3, 0, 0, 0.0),
                    ("2", "2"): (1, 0, 1, 1.0), ("9", "9"): (1, 0, 0, 0.0)}


def test_daily_rejections(spark):
    # made-up faulty records for the test
    payloads = ["no json", reading("1", "1", 5, "yesterday"), reading("1", "1", "abc", f"{DAY}T10:00:00Z"),
                reading("1", "1", None, f"{DAY}T10:00:00Z"), reading("1", "1", "NaN", f"{DAY}T10:00:00Z"),
                reading("1", "1", 5, f"{DAY}T10:00:00Z")]
    rows = {(r.day, r.reason): r.n_records
            for r in rd.daily_rejections(rd.decode_readings(records(spark, payloads))).collect()}
    day = dt.date(2025, 10, 20)
    assert rows == {(day, "bad_payload"): 1, (day, "no_time"): 1, (day, "no_power"): 2,
                    (day, "non_finite_power"): 1}


def test_room_power_from_a_later_start(golden):
    states, _, _ = golden
    everything = sorted(tuple(r) for r in db.current_zone_power(states, AS_OF, dt.datetime(2000, 1, 1)).collect())
    assert everything == sorted(tuple(r) for r in db.current_zone_power(states, AS_OF).collect())
    assert db.current_zone_power(states, AS_OF, AS_OF + dt.timedelta(seconds=1)).isEmpty()
