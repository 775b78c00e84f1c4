"""Queries without a fixed result, checked against exact or brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plugwatch.functions.bands import band_state
from plugwatch.operators import dashboard as db
from plugwatch.operators.training_set import even_shares, fleet_training_set
from plugwatch.plans import dashboard, energy, logs, model, readings, registry, streams
from plugwatch.streaming.state_job import model_scorer, served_states


def test_approximate_median_rank(spark, tables_mid):
    rows = dashboard.logged_states(spark, tables_mid)
    as_of = db.latest_ts(rows)
    [approx] = dashboard.idle_median_power_approx(spark, tables_mid).collect()
    [exact] = dashboard.idle_median_power(spark, tables_mid).collect()
    assert approx.n_idle == exact.n_idle and approx.as_of == exact.as_of
    values = sorted(r.power_w for r in db._recent(db._idle(rows), as_of, 3600)
                    .filter("power_w IS NOT NULL").collect())
    n = len(values)
    if n == 0:
        assert approx.median_power_w is None
        return
    ranks = [i + 1 for i, v in enumerate(values) if v == approx.median_power_w]
    assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_count(spark, tables_mid):
    [approx] = dashboard.idle_appliance_count_approx(spark, tables_mid).collect()
    [exact] = dashboard.idle_appliance_count(spark, tables_mid).collect()
    if exact.idle_appliances is None:
        assert approx.idle_appliances is None
    else:
        assert abs(approx.idle_appliances - exact.idle_appliances) <= max(1, 0.1 * exact.idle_appliances)


def test_reading_state_stream_equals_batch(spark, tables_small):
    fitted = model.saved_model(spark, tables_small)
    streamed = streams.reading_state_job(spark, tables_small)
    cols = streamed.columns
    batch = served_states(readings.enriched(spark, tables_small), model_scorer(fitted)).select(*cols)
    assert streamed.count() == batch.count() == readings.valid(spark, tables_small).count()
    assert streamed.select("broker_partition", "record_offset").distinct().count() == streamed.count()
    fixed = streamed.filter("(power_w > -1 AND power_w < 1) OR appliance IN ('Other', 'Lampade', 'Luci')")
    assert fixed.filter("state NOT IN ('OFF', 'DISCONNECTED', 'Active')").count() == 0
    learned = streamed.filter("state NOT IN ('OFF', 'DISCONNECTED')")
    assert learned.filter("state NOT IN ('Active', 'Idle', 'Strange', 'Unknown')").count() == 0
    assert streamed.filter("power_w = -1").count() == 0


def test_model_band_agreement_counts(spark, tables_small):
    got = {r.appliance: r for r in model.model_band_agreement(spark, tables_small).collect()}
    labelled = readings.enriched(spark, tables_small).withColumn(
        "band", band_state(F.col("appliance"), F.col("power_w"))).filter("band != 'Unknown'")
    want = {r.appliance: r["count"] for r in labelled.groupBy("appliance").count().collect()}
    assert {a: r.n_readings for a, r in got.items()} == want
    for r in got.values():
        assert 0 <= r.n_agree <= r.n_readings and 0.0 <= r.agreement <= 1.0


def test_registry_update_leaves_unique_new_keys(spark, tables_mid):
    result = registry.registry_update_job(spark, tables_mid)
    plugs = result.filter("registry = 'plugs'")
    rooms = result.filter("registry = 'rooms'")
    assigned = registry.assign_device_ids(spark, tables_mid)
    original = spark.read.parquet(f"{tables_mid}/plug_devices.parquet")
    new_keys = plugs.join(original, ["zone_id", "device_id"], "left_anti")
    assert new_keys.groupBy("zone_id", "device_id").count().filter("count > 1").count() == 0
    assert new_keys.join(rooms, "zone_id", "left_anti").count() == 0
    assert new_keys.count() <= assigned.count()
    deleted = spark.read.parquet(f"{tables_mid}/registry_requests.parquet") \
        .filter("action = 'delete_zone'").select("zone_id")
    assert result.join(deleted, "zone_id", "left_semi").count() == 0


def test_dashboard_refresh_matches_single_panels(spark, tables_small):
    def panels(as_of, queries):
        listing = {r.panel: r for r in dashboard.dashboard_refresh_job(spark, tables_small, as_of).collect()}
        for name, query in queries.items():
            stored = sorted(map(tuple, spark.read.parquet(listing[name].path).collect()), key=str)
            assert stored == sorted(map(tuple, query(as_of).collect()), key=str), name
        return listing

    # At the end of the logs only they have readings.
    logged = db.latest_ts(dashboard.logged_states(spark, tables_small))
    panels(logged, {
        "current_total_power": lambda t: dashboard.current_total_power(spark, tables_small, t),
        "zone_power_share": lambda t: dashboard.zone_power_share(spark, tables_small, t),
    })
    # In the middle of the broker records, energy ends there too.
    middle = dt.datetime(2025, 10, 24, 12, 0, tzinfo=dt.timezone.utc)
    listing = panels(middle, {
        "device_current_status": lambda t: dashboard.device_current_status(spark, tables_small, t),
        "current_total_power_latest": lambda t: dashboard.current_total_power_latest(spark, tables_small, t),
    })
    last = spark.read.parquet(listing["hourly_zone_energy"].path).agg(F.max("hour_start").cast("long")).first()[0]
    assert middle.timestamp() - 2 * 3600 < last <= middle.timestamp()


def test_late_drop_accounting(spark, tables_small):
    [r] = streams.late_reading_drops(spark, tables_small, n_slices=4).collect()
    billable = readings.valid(spark, tables_small).filter("power_w >= 0").count()
    assert r.n_readings_emitted + r.n_readings_open + r.n_readings_dropped_late == billable
    assert r.n_readings_dropped_late >= 0 and r.n_state_rows_dropped <= r.n_readings_dropped_late
    assert r.n_micro_batches == 4


@pytest.mark.parametrize("name", ["gateway_replay_job", "publish_readings"])
def test_record_jobs_keep_every_row(spark, tables_small, name):
    from plugwatch.plans import gateway
    query = {"gateway_replay_job": gateway.gateway_replay_job,
             "publish_readings": readings.publish_readings}[name]
    out = query(spark, tables_small)
    if name == "publish_readings":
        assert out.count() == readings.valid(spark, tables_small).count()
    else:
        events = spark.read.parquet(f"{tables_small}/gateway_events.parquet")
        posts = events.filter("http.method = 'POST' AND message IS NOT NULL AND message != ''")
        assert out.count() == posts.count()
        assert out.filter(F.col("payload").contains('"secr"')).count() == 0


def test_hourly_room_totals_equal_minute_totals(spark, tables_mid):
    hourly = energy.room_hourly_energy_job(spark, tables_mid)
    total_hourly = hourly.agg(F.sum("energy_wh")).first()[0]
    rooms = readings.rooms(spark, tables_mid).select("zone_id")
    minutes = energy.minutes(spark, tables_mid).join(rooms, "zone_id", "left_semi")
    assert total_hourly == pytest.approx(minutes.agg(F.sum("energy_wh")).first()[0], rel=1e-9)
    n_zones = hourly.select("zone_id").distinct().count()
    n_hours = hourly.select("hour_start").distinct().count()
    assert hourly.count() == n_zones * n_hours


@pytest.mark.parametrize("query", [dashboard.zone_power_share, dashboard.zone_power_share_latest],
                         ids=lambda q: q.__name__)
def test_room_shares_total_one_hundred(spark, tables_mid, query):
    rows = query(spark, tables_mid).collect()
    shares = [r.share_pct for r in rows if r.share_pct is not None]
    if shares:
        assert sum(shares) == pytest.approx(100.0)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert sum(1 for r in rows if r.is_other) <= 1 and len(rows) <= 11


def test_logged_states_rescored_by_a_given_model(spark, tables_small, scratch):
    path = model.fit_and_save(spark, tables_small, f"{scratch}/model")[0]
    rows = model.state_log_rescore_job(spark, tables_small, path, f"{scratch}/states").persist()
    assert rows.count() == logs.read_state_logs(spark, tables_small).count()
    assert rows.filter("changed != (NOT new_state <=> old_state)").count() == 0
    assert rows.filter("old_state = 'DISCONNECTED' AND power_w IS NOT NULL AND new_state != old_state").count() == 0
    assert rows.filter("power_w IS NULL AND (new_state IS NOT NULL OR confidence_pct IS NOT NULL)").count() == 0
    on = rows.filter("power_w >= 1 AND old_state != 'DISCONNECTED'")
    assert on.filter("coalesce(appliance, 'Other') IN ('Other', 'Lampade', 'Luci') AND new_state != 'Active'").count() == 0
    assert on.filter("new_state NOT IN ('Active', 'Idle', 'Strange')").count() == 0
    rows.unpersist()


def test_fleet_training_set_is_balanced_and_repeatable(spark, tables_small):
    labelled = readings.band_labels(spark, tables_small).persist()
    drawn = fleet_training_set(labelled, 50, seed=7)
    rows = set(map(tuple, drawn.collect()))
    assert rows == set(map(tuple, fleet_training_set(labelled.repartition(5), 50, seed=7).collect()))
    sizes = Counter(state for *_, state in rows)
    assert len(sizes) == 3 and len(set(sizes.values())) == 1
    assert drawn.join(labelled, ["broker_partition", "record_offset"]).filter("state = band_state").count() == len(rows)
    labelled.unpersist()


def test_even_shares():
    assert even_shares({"a": 1, "b": 9, "c": 9}, 8) == {"a": 1, "b": 3, "c": 4}
    assert even_shares({"a": 2, "b": 2}, 4) == {"a": 2, "b": 2}
    assert even_shares({}, 0) == {}
