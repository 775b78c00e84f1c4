"""Registry queries: checking change requests and producing new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.operators import registry as rg
from plugwatch.operators.registry_log import apply_requests
from plugwatch.session import new_work_dir, written_once
from plugwatch.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "registry_requests"),
            read_table(spark, tables_dir, "plug_rooms"),
            read_table(spark, tables_dir, "plug_devices"))


def validate_device_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """add_device requests with the first failing check."""
    requests, rooms, _ = _tables(spark, tables_dir)
    return rg.validate_device_requests(requests, rooms).select(
        "requested_at", "zone_id", "appliance", "device_ip", "valid", "reason")


def reject_duplicate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """add_zone requests, refused when the name exists ignoring case."""
    requests, rooms, _ = _tables(spark, tables_dir)
    return rg.reject_duplicate_zones(requests, rooms).select(
        "requested_at", "zone_name", "accepted", "reason")


def reject_duplicate_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """add_device requests, refused when the room has the name ignoring case."""
    requests, _, devices = _tables(spark, tables_dir)
    return rg.reject_duplicate_devices(requests, devices).select(
        "requested_at", "zone_id", "appliance", "accepted", "reason")


def _accepted_zones(requests, rooms):
    return rg.reject_duplicate_zones(requests, rooms).filter("accepted")


def _accepted_devices(requests, rooms, devices):
    """add_device requests that pass validation and the duplicate check.

    Both checks see every add_device request, so an earlier invalid request
    still makes a later one with the same name in that room a duplicate.
    """
    checked = rg.validate_device_requests(requests, rooms).withColumnRenamed("reason", "invalid_reason")
    both = rg.reject_duplicate_devices(checked, devices)
    return both.filter(F.col("valid") & F.col("accepted")).drop("invalid_reason", "valid")


def assign_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted new rooms with ids after the numeric maximum."""
    requests, rooms, _ = _tables(spark, tables_dir)
    return rg.assign_zone_ids(_accepted_zones(requests, rooms), rooms)


def assign_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, accepted new plugs with ids after their room's numeric maximum."""
    requests, rooms, devices = _tables(spark, tables_dir)
    return rg.assign_device_ids(_accepted_devices(requests, rooms, devices), devices)


def remove_zones_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry left after deleting the requested rooms and their plugs."""
    requests, rooms, devices = _tables(spark, tables_dir)
    kept_rooms, kept_devices = rg.remove_zones(rooms, devices, rg.requests_of(requests, "delete_zone"))
    return rg.registry_snapshot(kept_rooms, kept_devices)


def remove_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plug registry left after deleting the requested plugs."""
    requests, _, devices = _tables(spark, tables_dir)
    return rg.remove_devices(devices, rg.requests_of(requests, "delete_device"))


def registry_append(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The plug registry with accepted new plugs added, written as a new snapshot."""
    requests, rooms, devices = _tables(spark, tables_dir)
    assigned = rg.assign_device_ids(_accepted_devices(requests, rooms, devices), devices)
    result = rg.append_devices(devices, assigned)
    rg.write_registry(rooms, result, snapshot_dir or new_work_dir(spark, "registry"))
    return result


def registry_update_job(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Apply all change requests in time order and write a new rooms-and-plugs snapshot."""
    rooms, devices = apply_requests(*_tables(spark, tables_dir))
    snapshot = written_once(rg.registry_snapshot(rooms, devices), "registry-snapshot")
    rg.write_registry(snapshot.where("registry = 'rooms'"), snapshot.where("registry = 'plugs'"),
                      snapshot_dir or new_work_dir(spark, "registry"))
    return snapshot


# DuckDB statements of the same queries, used by the tests as an independent check.
_ADD_DEVICE = "SELECT * FROM registry_requests WHERE action = 'add_device'"
_ROLES = ", ".join(f"'{r}'" for r in rg.ROLES)
_CONNECTIONS = ", ".join(f"'{c}'" for c in rg.CONNECTIONS)
_VALIDATED = f"""validated AS (
  SELECT r.*, CASE
    WHEN r.zone_id IS NULL OR r.zone_id NOT IN (SELECT zone_id FROM plug_rooms WHERE zone_id IS NOT NULL) THEN 'unknown_zone'
    WHEN r.appliance IS NULL OR regexp_matches(r.appliance, '{rg.BLANK_TEXT}') THEN 'no_appliance'
    WHEN r.device_ip IS NULL OR regexp_matches(r.device_ip, '{rg.BLANK_TEXT}') THEN 'no_address'
    WHEN r.role IS NULL OR r.role NOT IN ({_ROLES}) THEN 'bad_role'
    WHEN r.connection IS NULL OR r.connection NOT IN ({_CONNECTIONS}) THEN 'bad_connection' END AS reason
  FROM ({_ADD_DEVICE}) r
)"""

VALIDATED_DEVICE_REQUESTS_SQL = "WITH " + _VALIDATED + """
SELECT timezone('UTC', requested_at) AS requested_at, zone_id, appliance, device_ip,
       reason IS NULL AS valid, reason FROM validated"""

_ZONE_DUPES = f"""zone_checked AS (
  SELECT r.*, CASE
    WHEN r.zone_name IS NULL OR regexp_matches(r.zone_name, '{rg.BLANK_TEXT}') THEN 'empty_name'
    WHEN lower(r.zone_name) IN (SELECT lower(zone_name) FROM plug_rooms WHERE zone_name IS NOT NULL)
      OR row_number() OVER (PARTITION BY lower(r.zone_name) ORDER BY r.requested_at, r.zone_name) > 1
      THEN 'duplicate_name' END AS reason
  FROM (SELECT * FROM registry_requests WHERE action = 'add_zone') r
)"""

ZONE_REQUEST_CHECKS_SQL = "WITH " + _ZONE_DUPES + """
SELECT timezone('UTC', requested_at) AS requested_at, zone_name, reason IS NULL AS accepted, reason
FROM zone_checked"""


def _device_dupes(source: str) -> str:
    return f"""device_checked AS (
  SELECT r.*, CASE
    WHEN r.appliance IS NOT NULL AND (
      EXISTS (SELECT 1 FROM plug_devices d WHERE d.zone_id = r.zone_id AND lower(d.appliance) = lower(r.appliance))
      OR row_number() OVER (PARTITION BY r.zone_id, lower(r.appliance)
                            ORDER BY r.requested_at, r.appliance, r.device_ip) > 1)
    THEN 'duplicate_name' END AS dup_reason
  FROM ({source}) r
)"""


DEVICE_REQUEST_CHECKS_SQL = "WITH " + _device_dupes(_ADD_DEVICE) + """
SELECT timezone('UTC', requested_at) AS requested_at, zone_id, appliance, dup_reason IS NULL AS accepted,
       dup_reason AS reason FROM device_checked"""

ASSIGNED_ZONE_IDS_SQL = "WITH " + _ZONE_DUPES + """
SELECT ((SELECT coalesce(max(CAST(zone_id AS DECIMAL(38,0))), 0) FROM plug_rooms
         WHERE regexp_matches(zone_id, '^[0-9]+$'))
        + row_number() OVER (ORDER BY requested_at, zone_name))::DECIMAL(38,0)::VARCHAR AS zone_id,
       timezone('UTC', requested_at) AS requested_at, zone_name
FROM zone_checked WHERE reason IS NULL"""

_ASSIGNED_DEVICES = ("WITH " + _VALIDATED + ",\n"
                     + _device_dupes("SELECT * FROM validated") + """,
tops AS (SELECT zone_id, max(CAST(device_id AS DECIMAL(38,0))) AS top FROM plug_devices
         WHERE regexp_matches(device_id, '^[0-9]+$') GROUP BY zone_id),
assigned AS (
  SELECT c.zone_id, (coalesce(t.top, 0) + row_number() OVER (PARTITION BY c.zone_id
            ORDER BY c.requested_at, c.appliance, c.device_ip))::DECIMAL(38,0)::VARCHAR AS device_id,
         timezone('UTC', c.requested_at) AS requested_at, c.appliance, c.role, c.connection,
         c.device_ip, c.device_name
  FROM device_checked c LEFT JOIN tops t ON t.zone_id = c.zone_id
  WHERE c.dup_reason IS NULL AND c.reason IS NULL
)""")

ASSIGNED_DEVICE_IDS_SQL = _ASSIGNED_DEVICES + "\nSELECT * FROM assigned"

APPENDED_DEVICES_SQL = _ASSIGNED_DEVICES + """
SELECT * FROM plug_devices
UNION ALL SELECT zone_id, device_id, appliance, role, connection, device_ip, device_name FROM assigned"""

REMAINING_AFTER_ZONE_DELETES_SQL = """
WITH gone AS (SELECT DISTINCT zone_id FROM registry_requests WHERE action = 'delete_zone' AND zone_id IS NOT NULL)
SELECT 'rooms' AS registry, zone_id, zone_name, NULL::VARCHAR AS device_id, NULL::VARCHAR AS appliance,
       NULL::VARCHAR AS role, NULL::VARCHAR AS connection, NULL::VARCHAR AS device_ip, NULL::VARCHAR AS device_name
FROM plug_rooms WHERE zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM gone)
UNION ALL
SELECT 'plugs', zone_id, NULL, device_id, appliance, role, connection, device_ip, device_name
FROM plug_devices WHERE zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM gone)"""

REMAINING_AFTER_DEVICE_DELETES_SQL = """
SELECT * FROM plug_devices d WHERE NOT EXISTS (
  SELECT 1 FROM registry_requests r WHERE r.action = 'delete_device'
    AND r.zone_id = d.zone_id AND r.device_id = d.device_id)"""
