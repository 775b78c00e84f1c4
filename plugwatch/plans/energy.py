"""Energy queries: minute energy, hourly panels, gap filling and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plugwatch.operators import energy as eg
from plugwatch.operators import energy_store as store
from plugwatch.operators import gateway as gw
from plugwatch.operators import readings as rd
from plugwatch.plans import sql_views as _v
from plugwatch.plans.readings import devices, rooms, valid
from plugwatch.schemas import ENERGY_KEY
from plugwatch.session import new_work_dir
from plugwatch.sources.tables import read_table


def minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eg.minute_energy(valid(spark, tables_dir), devices(spark, tables_dir),
                            rooms(spark, tables_dir))


def minute_energy(spark: SparkSession, tables_dir: str, energy_table: str | None = None) -> DataFrame:
    """Per plug and UTC minute: mean power, samples and watt-hours, stored and read back.

    The minutes go to a table partitioned by UTC day; rewriting a day
    replaces it, so a rerun over the same records does not duplicate rows.
    """
    table = energy_table or new_work_dir(spark, "minute-energy") + "/table"
    store.write_energy(minutes(spark, tables_dir), table)
    return store.read_energy(spark, table)


def minute_energy_min_samples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Minute energy restricted to minutes with at least n readings."""
    return eg.require_min_samples(minutes(spark, tables_dir), n)


def room_hourly_energy_job(spark: SparkSession, tables_dir: str,
                           start: dt.datetime | None = None,
                           end: dt.datetime | None = None) -> DataFrame:
    """Watt-hours per registered room and hour, from raw records, empty hours included."""
    return eg.room_hourly_energy(minutes(spark, tables_dir), rooms(spark, tables_dir), start, end)


def daily_room_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilowatt-hours per registered room and UTC day, for splitting the bill."""
    return eg.daily_room_energy(minutes(spark, tables_dir), rooms(spark, tables_dir))


def hourly_zone_energy(spark: SparkSession, tables_dir: str, k: int = 6,
                       start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Hourly watt-hours of the k room names with the most energy in the range."""
    return eg.top_hourly_energy(minutes(spark, tables_dir), ["zone_name"], k, start, end)


def hourly_appliance_energy(spark: SparkSession, tables_dir: str, k: int = 100,
                            start: dt.datetime | None = None,
                            end: dt.datetime | None = None) -> DataFrame:
    """Hourly watt-hours of the top k (room name, appliance) pairs in the range."""
    return eg.top_hourly_energy(minutes(spark, tables_dir), ["zone_name", "appliance"], k,
                                start, end)


def replayed_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "gateway_events")
    return rd.valid_readings(rd.decode_readings(gw.replayed_records(events)))


def gateway_gap_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute energy over broker records plus the gateway's replayed posts."""
    readings = valid(spark, tables_dir).unionByName(replayed_valid(spark, tables_dir))
    return eg.minute_energy(readings, devices(spark, tables_dir), rooms(spark, tables_dir))


def replayed_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed minutes of every key that holds at least one replayed reading."""
    replayed = rd.drop_negative_power(replayed_valid(spark, tables_dir))
    touched = eg.minute_power(replayed).select(*ENERGY_KEY).distinct()
    recomputed = gateway_gap_energy(spark, tables_dir)
    cond = [recomputed[c].eqNullSafe(touched[c]) for c in ENERGY_KEY]
    return recomputed.join(touched, cond, "left_semi")


def energy_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store minute energy, upsert the replayed minutes by key, and read the table back."""
    table = new_work_dir(spark, "minute-energy") + "/table"
    store.write_energy(minutes(spark, tables_dir), table)
    store.upsert_energy(spark, table, replayed_minutes(spark, tables_dir))
    return store.read_energy(spark, table)


# DuckDB statements of the same queries, used by the tests as an independent check.

_MINUTES = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.minutes_cte())

MINUTE_ENERGY_SQL = _MINUTES + "SELECT * FROM minutes"

MINUTE_ENERGY_MIN_SAMPLES_SQL = _MINUTES + "SELECT * FROM minutes WHERE n_samples >= 5"

# The streaming job over one micro-batch: minutes closed under the final watermark.
CLOSED_MINUTES_SQL = _MINUTES + """
SELECT * FROM minutes WHERE window_end <= (SELECT max(ts) FROM valid) - INTERVAL 1 MINUTE"""

ROOM_HOURLY_ENERGY_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.minutes_cte(),
                                       _v.HOUR_RANGE_CTE) + """,
zones AS (SELECT DISTINCT i.zone_id, r.zone_name FROM in_range i JOIN rooms_loaded r ON i.zone_id = r.zone_id),
sums AS (SELECT zone_id, hour_start, sum(energy_wh) AS energy_wh FROM in_range GROUP BY ALL)
SELECT z.zone_id, z.zone_name, h.hour_start, s.energy_wh
FROM zones z CROSS JOIN hours h LEFT JOIN sums s ON s.zone_id = z.zone_id AND s.hour_start = h.hour_start"""


def _top_hourly_sql(keys: list[str], k: int) -> str:
    cols = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    join = " AND ".join(f"s.{c} = t.{c}" for c in keys)
    order = ", ".join(f"{c} ASC" for c in keys)
    return _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.minutes_cte(), _v.HOUR_RANGE_CTE) + f""",
named AS (SELECT * FROM in_range WHERE {not_null}),
top AS (SELECT {cols}, row_number() OVER (ORDER BY sum(energy_wh) DESC, {order}) AS rank
        FROM named GROUP BY {cols} QUALIFY rank <= {k}),
sums AS (SELECT {cols}, hour_start, sum(energy_wh) AS energy_wh FROM named GROUP BY ALL)
SELECT {", ".join("t." + c for c in keys)}, t.rank::INTEGER AS rank, h.hour_start,
       CASE WHEN s.energy_wh <> 0 THEN s.energy_wh END AS energy_wh
FROM top t CROSS JOIN hours h LEFT JOIN sums s ON {join} AND s.hour_start = h.hour_start"""


HOURLY_ZONE_ENERGY_SQL = _top_hourly_sql(["zone_name"], 6)
HOURLY_APPLIANCE_ENERGY_SQL = _top_hourly_sql(["zone_name", "appliance"], 100)

DAILY_ROOM_ENERGY_SQL = _MINUTES + """
SELECT m.zone_id, r.zone_name, CAST(m.window_end AS DATE) AS day, sum(m.energy_wh) / 1000.0 AS energy_kwh,
       count(*) AS n_minutes
FROM minutes m JOIN rooms_loaded r ON m.zone_id = r.zone_id
GROUP BY m.zone_id, r.zone_name, CAST(m.window_end AS DATE)"""

GATEWAY_GAP_ENERGY_SQL = _v.with_views(
    _v.DECODED_CTE, _v.replayed_valid_cte(), _v.REGISTRY_CTE,
    "all_valid AS (SELECT * FROM valid UNION ALL SELECT * FROM replayed_valid)",
    _v.minutes_cte("all_valid")) + "SELECT * FROM minutes"
