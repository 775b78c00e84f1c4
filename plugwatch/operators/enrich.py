"""Attaching registry facts to readings, and labelling them.

Readings join the plug registry on (zone_id, device_id) and the room
registry on zone_id, both left joins on exact text, so an unregistered plug
in a known room still gets the room name.  Registries are loaded with
duplicate keys set aside, so the joins keep exactly one row per reading.
The planner broadcasts a registry whose estimated size is under the broadcast
threshold; streaming jobs check the size once (``joins.sized_for_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.bands import OTHER, band_state
from plugwatch.functions.states import resolve_state, served_power

ENRICHED_COLUMNS = ["broker_partition", "record_offset", "ts", "zone_id", "device_id",
                    "zone_name", "appliance", "role", "power_w"]


def attach_registry(readings: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Left-join appliance, role and room name; no default applied."""
    plugs = devices.select("zone_id", "device_id", "appliance", "role")
    names = rooms.select("zone_id", "zone_name")
    return (readings.join(plugs, ["zone_id", "device_id"], "left")
            .join(names, "zone_id", "left"))


def enrich_readings(valid: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per valid reading with appliance (default Other), role and room."""
    joined = attach_registry(valid, devices, rooms)
    return joined.select(
        "broker_partition", "record_offset", "ts", "zone_id", "device_id", "zone_name",
        F.coalesce(F.col("appliance"), F.lit(OTHER)).alias("appliance"), "role", "power_w")


def band_labels(enriched: DataFrame) -> DataFrame:
    """Each enriched reading with the fixed-band label of its appliance."""
    return enriched.select("broker_partition", "record_offset", "appliance", "power_w",
                           band_state(F.col("appliance"), F.col("power_w")).alias("band_state"))


def band_served_states(enriched: DataFrame) -> DataFrame:
    """Served state rows with the band labeller standing in for the model."""
    label = band_state(F.col("appliance"), F.col("power_w"))
    return enriched.select(
        "broker_partition", "record_offset", "ts", "zone_id", "device_id", "zone_name",
        "appliance", "role",
        served_power(F.col("power_w")).alias("power_w"),
        resolve_state(F.col("power_w"), F.col("appliance"), label).alias("state"))
