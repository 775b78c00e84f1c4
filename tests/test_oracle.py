"""Every query with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from plugwatch.plans import dashboard, energy, gateway, history, logs, model, readings, registry, streams
from tests.frames import compare_with_sql, duck

CASES = {
    "decode_plug_messages": (readings.decode_plug_messages, readings.DECODED_READINGS_SQL),
    "quarantine_bad_readings": (readings.quarantine_bad_readings, readings.REJECTION_REASONS_SQL),
    "numeric_value_filter": (readings.numeric_value_filter, readings.NUMERIC_VALUES_SQL),
    "device_registry_load": (readings.device_registry_load, readings.LOADED_DEVICES_SQL),
    "room_registry_load": (readings.room_registry_load, readings.LOADED_ROOMS_SQL),
    "registry_key_conflicts": (readings.registry_key_conflicts, readings.REGISTRY_CONFLICTS_SQL),
    "unregistered_plug_readings": (readings.unregistered_plug_readings, readings.UNREGISTERED_PLUGS_SQL),
    "enrich_readings": (readings.enrich_readings, readings.ENRICHED_READINGS_SQL),
    "band_labels": (readings.band_labels, readings.BAND_LABELS_SQL),
    "band_states": (readings.band_states, readings.BAND_STATES_SQL),
    "minute_energy": (energy.minute_energy, energy.MINUTE_ENERGY_SQL),
    "minute_energy_min_samples": (energy.minute_energy_min_samples, energy.MINUTE_ENERGY_MIN_SAMPLES_SQL),
    "room_hourly_energy_job": (energy.room_hourly_energy_job, energy.ROOM_HOURLY_ENERGY_SQL),
    "hourly_zone_energy": (energy.hourly_zone_energy, energy.HOURLY_ZONE_ENERGY_SQL),
    "hourly_appliance_energy": (energy.hourly_appliance_energy, energy.HOURLY_APPLIANCE_ENERGY_SQL),
    "gateway_gap_energy": (energy.gateway_gap_energy, energy.GATEWAY_GAP_ENERGY_SQL),
    "energy_backfill_merge": (energy.energy_backfill_merge, energy.GATEWAY_GAP_ENERGY_SQL),
    "read_state_logs": (logs.read_state_logs, logs.STATE_LOG_ROWS_SQL),
    "state_log_skip_report": (logs.state_log_skip_report, logs.STATE_LOG_SKIPS_SQL),
    "state_log_export_job": (logs.state_log_export_job, logs.STATE_LOG_EXPORT_SQL),
    "gateway_skip_report": (gateway.gateway_skip_report, gateway.GATEWAY_SKIPS_SQL),
    "current_total_power": (dashboard.current_total_power, dashboard.CURRENT_TOTAL_POWER_SQL),
    "zone_power_share": (dashboard.zone_power_share, dashboard.ZONE_POWER_SHARE_SQL),
    "current_zone_power": (dashboard.current_zone_power, dashboard.CURRENT_ZONE_POWER_SQL),
    "idle_median_power": (dashboard.idle_median_power, dashboard.IDLE_MEDIAN_POWER_SQL),
    "idle_appliance_count": (dashboard.idle_appliance_count, dashboard.IDLE_APPLIANCE_COUNT_SQL),
    "essential_state_share": (dashboard.essential_state_share, dashboard.ESSENTIAL_STATE_SHARE_SQL),
    "essential_last_state": (dashboard.essential_last_state, dashboard.ESSENTIAL_LAST_STATE_SQL),
    "current_total_power_latest": (dashboard.current_total_power_latest,
                                   dashboard.CURRENT_TOTAL_POWER_LATEST_SQL),
    "zone_power_share_latest": (dashboard.zone_power_share_latest, dashboard.ZONE_POWER_SHARE_LATEST_SQL),
    "current_zone_power_latest": (dashboard.current_zone_power_latest,
                                  dashboard.CURRENT_ZONE_POWER_LATEST_SQL),
    "idle_device_count": (dashboard.idle_device_count, dashboard.IDLE_DEVICE_COUNT_SQL),
    "essential_device_last_state": (dashboard.essential_device_last_state,
                                    dashboard.ESSENTIAL_DEVICE_LAST_STATE_SQL),
    "device_current_status": (dashboard.device_current_status, dashboard.DEVICE_CURRENT_STATUS_SQL),
    "index_appliances": (model.index_appliances, model.APPLIANCE_INDEX_SQL),
    "index_labels": (model.index_labels, model.LABEL_INDEX_SQL),
    "training_label_audit": (model.training_label_audit, model.TRAINING_LABEL_AUDIT_SQL),
    "validate_device_requests": (registry.validate_device_requests, registry.VALIDATED_DEVICE_REQUESTS_SQL),
    "reject_duplicate_zones": (registry.reject_duplicate_zones, registry.ZONE_REQUEST_CHECKS_SQL),
    "reject_duplicate_devices": (registry.reject_duplicate_devices, registry.DEVICE_REQUEST_CHECKS_SQL),
    "assign_zone_ids": (registry.assign_zone_ids, registry.ASSIGNED_ZONE_IDS_SQL),
    "assign_device_ids": (registry.assign_device_ids, registry.ASSIGNED_DEVICE_IDS_SQL),
    "registry_append": (registry.registry_append, registry.APPENDED_DEVICES_SQL),
    "remove_zones_cascade": (registry.remove_zones_cascade, registry.REMAINING_AFTER_ZONE_DELETES_SQL),
    "remove_devices": (registry.remove_devices, registry.REMAINING_AFTER_DEVICE_DELETES_SQL),
    "minute_energy_job": (streams.minute_energy_job, energy.CLOSED_MINUTES_SQL),
    "band_state_job": (streams.band_state_job, readings.BAND_STATES_SQL),
    "daily_room_energy": (energy.daily_room_energy, energy.DAILY_ROOM_ENERGY_SQL),
    "quarantine_daily_report": (readings.quarantine_daily_report, readings.DAILY_REJECTIONS_SQL),
    "essential_outage_job": (history.essential_outage_job, history.ESSENTIAL_OUTAGES_SQL),
    "state_energy_job": (history.state_energy_job, history.STATE_ENERGY_SQL),
    "plug_clock_report": (history.plug_clock_report, history.PLUG_CLOCKS_SQL),
    "essential_silence_job": (history.essential_silence_job, history.ESSENTIAL_SILENCES_SQL),
    "appliance_efficiency_job": (history.appliance_efficiency_job, history.APPLIANCE_EFFICIENCY_SQL),
    "appliance_band_learning_job": (history.appliance_band_learning_job, history.LEARNED_BANDS_SQL),
    "plug_availability": (dashboard.plug_availability, dashboard.PLUG_AVAILABILITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_small, name):
    query, sql = CASES[name]
    compare_with_sql(query(spark, tables_small), duck(tables_small), sql)


@pytest.mark.parametrize("name", ["decode_plug_messages", "minute_energy", "room_hourly_energy_job",
                                  "zone_power_share", "device_current_status", "registry_key_conflicts",
                                  "essential_outage_job", "state_energy_job", "plug_clock_report",
                                  "essential_silence_job", "appliance_efficiency_job", "appliance_band_learning_job"])
def test_query_matches_sql_odd_tables(spark, name):
    from tests.conftest import data_root
    query, sql = CASES[name]
    odd = f"{data_root()}/odd"
    compare_with_sql(query(spark, odd), duck(odd), sql)


LAZY_QUERIES = [readings.decode_plug_messages, readings.enrich_readings, readings.band_labels,
                readings.unregistered_plug_readings, energy.gateway_gap_energy, dashboard.zone_power_share,
                dashboard.current_zone_power, dashboard.essential_last_state, dashboard.plug_availability,
                logs.read_state_logs, logs.state_log_skip_report, gateway.gateway_skip_report,
                model.training_label_audit, registry.remove_zones_cascade]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_plans_have_no_python_udfs(spark, tables_small, query):
    plan = query(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
