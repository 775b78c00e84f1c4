"""Queries over plugs' histories: outages, silences, energy by state or past registry, comparisons, clock errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.functions.bands import OTHER
from plugwatch.functions.power import ENERGY_FACTOR_PER_MINUTE
from plugwatch.functions.timestamps import collect_instants
from plugwatch.operators import appliances as ap
from plugwatch.operators import enrich as en
from plugwatch.operators import plug_history as ph
from plugwatch.operators.registry_log import credit_by_history, registry_spans
from plugwatch.plans import sql_views as _v
from plugwatch.plans.energy import minutes, replayed_valid
from plugwatch.plans.readings import band_states, devices, enriched, rooms, valid
from plugwatch.session import written_once
from plugwatch.sources.tables import read_table


def essential_outage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each essential plug was off or unreachable, and for how long."""
    return ph.outages(band_states(spark, tables_dir).filter("role = 'essential'"))


def state_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plug's daily energy by the state it was in, to show what idle appliances waste."""
    return ph.state_energy(enriched(spark, tables_dir))


def plug_clock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plugs' clock offsets from the broker's time; a fast clock closes energy minutes early.

    The decoded times are written once, as the report reads them twice.
    """
    times = valid(spark, tables_dir).select(*ph.PLUG, "ts", "broker_ts")
    return ph.clock_report(written_once(times, "reading-times"))


def essential_silence_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                          silence_s: float = 60) -> DataFrame:
    """When each essential plug sent nothing at all, those that never reported included.

    Posts that the gateway kept during a broker outage count as sent.
    """
    as_of = as_of or collect_instants(read_table(spark, tables_dir, "plug_messages"), F.max("broker_ts"))[0]
    sent = valid(spark, tables_dir).unionByName(replayed_valid(spark, tables_dir))
    plugs = devices(spark, tables_dir).where("role = 'essential'").join(rooms(spark, tables_dir), "zone_id", "left")
    return ph.silences(sent, plugs, as_of, silence_s)


def appliance_efficiency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plug's average draw against that of all plugs with the same appliance name."""
    return ap.appliance_efficiency(minutes(spark, tables_dir))


def appliance_band_learning_job(spark: SparkSession, tables_dir: str, least_w: float = 1) -> DataFrame:
    """Idle and active watt bands for appliance names without any, learned from readings of ``least_w`` or more."""
    labelled = en.band_labels(enriched(spark, tables_dir))
    return ap.learned_bands(labelled.where((F.col("band_state") == "Unknown") & (F.col("power_w") >= least_w)))


def registry_history_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute energy under the room and appliance registered at that time, not today's."""
    room_spans, plug_spans = registry_spans(*[read_table(spark, tables_dir, t)
                                              for t in ("registry_requests", "plug_rooms", "plug_devices")])
    return credit_by_history(minutes(spark, tables_dir), room_spans, plug_spans)


# DuckDB statements of the same queries, used by the tests as an independent check.

_STATES = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE, _v.BAND_STATES_CTE)

ESSENTIAL_OUTAGES_SQL = _STATES + """,
moments AS (
  SELECT zone_id, device_id, zone_name, appliance, ts, count(*) AS n,
         bool_and(state IN ('OFF', 'DISCONNECTED')) AS down, bool_or(state = 'DISCONNECTED') AS unreachable
  FROM band_states WHERE role = 'essential' GROUP BY ALL
),
marked AS (
  SELECT *, lead(ts) OVER plug AS next_ts, row_number() OVER plug
         - row_number() OVER (PARTITION BY zone_id, device_id, down ORDER BY ts) AS run
  FROM moments WINDOW plug AS (PARTITION BY zone_id, device_id ORDER BY ts)
),
outages AS (
  SELECT zone_id, device_id, zone_name, appliance, min(ts) AS started_at,
         CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS recovered_at,
         sum(n)::BIGINT AS n_readings, bool_or(unreachable) AS unreachable
  FROM marked WHERE down GROUP BY zone_id, device_id, zone_name, appliance, run
)
SELECT zone_id, device_id, zone_name, appliance, started_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_s, n_readings, unreachable
FROM outages"""

STATE_ENERGY_SQL = _STATES + f""",
shared AS (
  SELECT *, date_trunc('minute', ts) AS minute,
         power_w * {ENERGY_FACTOR_PER_MINUTE}
         / count(*) OVER (PARTITION BY zone_id, device_id, date_trunc('minute', ts)) AS wh
  FROM (SELECT b.* FROM band_states b WHERE b.state <> 'DISCONNECTED' AND b.power_w >= 0)
),
daily AS (
  SELECT CAST(minute + INTERVAL 1 MINUTE AS DATE) AS day, zone_id, device_id, zone_name, appliance, state,
         count(*) AS n_readings, sum(wh) AS energy_wh
  FROM shared GROUP BY ALL
)
SELECT *, CASE WHEN sum(energy_wh) OVER plug <> 0 THEN 100 * energy_wh / sum(energy_wh) OVER plug END AS share_pct
FROM daily WINDOW plug AS (PARTITION BY day, zone_id, device_id)"""

PLUG_CLOCKS_SQL = _v.with_views(_v.DECODED_CTE) + """
SELECT zone_id, device_id, count(*) AS n_readings, count(*) FILTER (WHERE us > 60000000) AS n_ahead,
       median(us) / 1e6 AS median_offset_s, max(us) / 1e6 AS max_offset_s
FROM (SELECT *, epoch_us(ts) - epoch_us(broker_ts) AS us FROM valid)
GROUP BY zone_id, device_id"""


ESSENTIAL_SILENCES_SQL = _v.with_views(_v.DECODED_CTE, _v.replayed_valid_cte(), _v.REGISTRY_CTE) + """,
latest AS (SELECT max(timezone('UTC', broker_ts)) AS as_of FROM plug_messages),
moments AS (
  SELECT DISTINCT zone_id, device_id, ts, as_of
  FROM (SELECT zone_id, device_id, ts FROM valid UNION ALL SELECT zone_id, device_id, ts FROM replayed_valid), latest
  WHERE ts <= as_of
),
pauses AS (
  SELECT *, lead(ts) OVER (PARTITION BY zone_id, device_id ORDER BY ts) AS next_ts FROM moments
)
SELECT d.zone_id, d.device_id, r.zone_name, d.appliance, p.ts AS silent_from, p.next_ts AS silent_until,
       (epoch_us(coalesce(p.next_ts, p.as_of)) - epoch_us(p.ts)) / 1e6 AS duration_s
FROM devices_loaded d
LEFT JOIN rooms_loaded r ON d.zone_id = r.zone_id
LEFT JOIN pauses p ON d.zone_id = p.zone_id AND d.device_id = p.device_id
WHERE d.role = 'essential' AND (p.ts IS NULL OR coalesce(p.next_ts, p.as_of) - p.ts > INTERVAL 60 SECONDS)"""

APPLIANCE_EFFICIENCY_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.minutes_cte()) + f""",
plugs AS (
  SELECT zone_id, device_id, zone_name, appliance, count(*) AS n_minutes, sum(energy_wh) AS energy_wh,
         avg(avg_power_w) AS mean_power_w
  FROM minutes WHERE appliance <> '{OTHER}' GROUP BY ALL
),
peers AS (SELECT appliance, count(*) AS n_peers, median(mean_power_w) AS peer_median_w FROM plugs GROUP BY appliance)
SELECT p.*, n_peers, peer_median_w,
       CASE WHEN peer_median_w <> 0 THEN 100 * (mean_power_w / peer_median_w - 1) END AS excess_pct
FROM plugs p JOIN peers USING (appliance)"""

LEARNED_BANDS_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE) + f""",
unlabelled AS (
  SELECT appliance, power_w, ln(power_w) AS log_w FROM enriched
  WHERE power_w >= 1 AND {_v.band_state_sql('appliance', 'power_w')} = 'Unknown'
),
splits AS (
  SELECT a.appliance, a.power_w AS limit_w,
         sum((b.log_w - b.mean) * (b.log_w - b.mean)) AS spread
  FROM (SELECT DISTINCT appliance, power_w FROM unlabelled) a,
       LATERAL (SELECT u.log_w, avg(u.log_w) OVER (PARTITION BY u.power_w <= a.power_w) AS mean,
                       max(u.power_w) OVER () AS top
                FROM unlabelled u WHERE u.appliance = a.appliance) b
  GROUP BY ALL HAVING max(b.top) > a.power_w
),
limits AS (SELECT appliance, arg_min(limit_w, (round(spread, 9), limit_w)) AS limit_w FROM splits GROUP BY appliance)
SELECT appliance, count(*) AS n_readings, count(*) FILTER (WHERE power_w <= limit_w) AS n_idle,
       min(power_w) FILTER (WHERE power_w <= limit_w) AS idle_lo_w, max(power_w) FILTER (WHERE power_w <= limit_w) AS idle_hi_w,
       min(power_w) FILTER (WHERE limit_w IS NULL OR power_w > limit_w) AS active_lo_w,
       max(power_w) FILTER (WHERE limit_w IS NULL OR power_w > limit_w) AS active_hi_w
FROM unlabelled LEFT JOIN limits USING (appliance) GROUP BY appliance"""
