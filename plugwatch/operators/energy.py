"""Energy per plug-minute and per hour.

Minute energy aggregates first and joins the registry afterwards, so the
join sees one row per plug-minute instead of one per reading.  The group key
includes the minute, so even a plug that sends a large share of all records
spreads over many keys, and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.power import ENERGY_FACTOR_PER_MINUTE, power_to_energy
from plugwatch.functions.timestamps import as_utc, collect_instants, floor_time, ts_literal, utc_date
from plugwatch.operators.readings import drop_negative_power
from plugwatch.operators.topk import rank_top
from plugwatch.session import reliable_checkpoint

ENERGY_COLUMNS = ["zone_id", "device_id", "window_start", "window_end", "zone_name",
                  "appliance", "avg_power_w", "n_samples", "energy_wh"]
HOUR = 3600


def minute_power(readings: DataFrame, window: str = "1 minute") -> DataFrame:
    """Unweighted mean and count of power per plug and UTC window."""
    return (readings.groupBy("zone_id", "device_id", F.window("ts", window).alias("w"))
            .agg(F.avg("power_w").alias("avg_power_w"), F.count(F.lit(1)).alias("n_samples"))
            .select("zone_id", "device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "avg_power_w", "n_samples"))


def attach_energy_registry(minutes: DataFrame, devices: DataFrame, rooms: DataFrame,
                           factor: float = ENERGY_FACTOR_PER_MINUTE) -> DataFrame:
    """Bill watt-hours and add room name and appliance, null when unregistered."""
    plugs = devices.select("zone_id", "device_id", "appliance")
    names = rooms.select("zone_id", "zone_name")
    return (minutes.join(plugs, ["zone_id", "device_id"], "left")
            .join(names, "zone_id", "left")
            .withColumn("energy_wh", power_to_energy(F.col("avg_power_w"), factor))
            .select(*ENERGY_COLUMNS))


def minute_energy(valid: DataFrame, devices: DataFrame, rooms: DataFrame,
                  factor: float = ENERGY_FACTOR_PER_MINUTE) -> DataFrame:
    """Per plug and minute: mean power, samples and watt-hours of readings >= 0 W."""
    return attach_energy_registry(minute_power(drop_negative_power(valid)), devices, rooms, factor)


def require_min_samples(minutes: DataFrame, n: int = 5) -> DataFrame:
    """Keep only minutes with at least ``n`` readings."""
    return minutes.filter(F.col("n_samples") >= n)


def daily_room_energy(minutes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Kilowatt-hours of each registered room per UTC day of window_end.

    A minute ending at midnight counts in the day that begins then, as it
    counts in that day's first hour.  Days without minutes give no row.
    """
    day = utc_date(F.col("window_end"))
    per_day = minutes.groupBy("zone_id", day.alias("day")).agg(
        (F.sum("energy_wh") / F.lit(1000.0)).alias("energy_kwh"),
        F.count(F.lit(1)).alias("n_minutes"))
    return per_day.join(rooms.select("zone_id", "zone_name"), "zone_id", "inner") \
        .select("zone_id", "zone_name", "day", "energy_kwh", "n_minutes")


def _in_range(minutes: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    if start is not None:
        minutes = minutes.filter(F.col("window_end") >= ts_literal(start))
    if end is not None:
        minutes = minutes.filter(F.col("window_end") < ts_literal(end))
    return minutes


def hourly_base(minutes: DataFrame, start: dt.datetime | None = None,
                end: dt.datetime | None = None):
    """Energy per (zone_id, zone_name, appliance, hour of window_end), and the hour range.

    A minute belongs to the hour holding its window_end, so 20:59-21:00 counts
    in the 21:00 hour.  The default range runs from the hour of the earliest
    window_end to the hour after the latest.  The hourly table is far smaller
    than the minutes; it is checkpointed, so the readings are decoded and
    aggregated once even though the range is read from it before the panels
    are built.  Returns None when there are no minutes.
    """
    rows = _in_range(minutes, start, end)
    base = (rows.withColumn("hour_start", floor_time(F.col("window_end"), HOUR))
            .groupBy("zone_id", "zone_name", "appliance", "hour_start")
            .agg(F.sum("energy_wh").alias("energy_wh")))
    base = reliable_checkpoint(base)
    if start is None or end is None:
        lo, hi = collect_instants(base, F.min("hour_start"), F.max("hour_start"))
        if lo is None:
            return None
        start = start or lo
        end = end or hi + dt.timedelta(hours=1)
    return base, as_utc(start), as_utc(end)


def _hour_floor(value: dt.datetime) -> dt.datetime:
    return as_utc(value).replace(minute=0, second=0, microsecond=0)


def _hour_grid(keys: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every key row repeated for every hour starting in [start, end) (a generator, not a join)."""
    first = _hour_floor(start)
    last = _hour_floor(as_utc(end) - dt.timedelta(microseconds=1))
    hours = F.sequence(ts_literal(first), ts_literal(last), F.expr("INTERVAL 1 HOUR"))
    return keys.withColumn("hour_start", F.explode(hours))


def room_hourly_energy(minutes: DataFrame, rooms: DataFrame,
                       start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Watt-hours of each registered room in every hour of the range (null when none)."""
    schema = "zone_id string, zone_name string, hour_start timestamp, energy_wh double"
    based = hourly_base(minutes, start, end)
    if based is None:
        return minutes.sparkSession.createDataFrame([], schema)
    base, start, end = based
    hourly = base.groupBy("zone_id", "hour_start").agg(F.sum("energy_wh").alias("energy_wh"))
    present = base.select("zone_id").distinct().join(
        rooms.select("zone_id", "zone_name"), "zone_id", "inner")
    return (_hour_grid(present, start, end)
            .join(hourly, ["zone_id", "hour_start"], "left")
            .select("zone_id", "zone_name", "hour_start", "energy_wh"))


def top_hourly_energy(minutes: DataFrame, keys: list[str], k: int,
                      start: dt.datetime | None = None, end: dt.datetime | None = None,
                      based=None) -> DataFrame:
    """Hourly watt-hours of the k key groups with the most energy in the range.

    Rows with a null key are dropped; empty or zero hours show as null.
    ``based`` may pass a result of ``hourly_base`` computed once for several
    panels.
    """
    key_schema = ", ".join(f"{c} string" for c in keys)
    schema = f"{key_schema}, rank int, hour_start timestamp, energy_wh double"
    if based is None:
        based = hourly_base(minutes, start, end)
    if based is None:
        return minutes.sparkSession.createDataFrame([], schema)
    base, start, end = based
    hourly = base.dropna(subset=keys).groupBy(*keys, "hour_start") \
        .agg(F.sum("energy_wh").alias("energy_wh"))
    totals = hourly.groupBy(*keys).agg(F.sum("energy_wh").alias("_total"))
    top = rank_top(totals, keys, "_total", k).drop("_total")
    return (_hour_grid(top, start, end).join(hourly, [*keys, "hour_start"], "left")
            .select(*keys, F.col("rank").cast("int"), "hour_start",
                    F.when(F.col("energy_wh") != 0, F.col("energy_wh")).alias("energy_wh")))
