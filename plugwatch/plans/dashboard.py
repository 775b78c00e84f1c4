"""Dashboard panels for one as_of instant (default: the latest reading).

Panels named after readings and appliance names read the scoring job's
state logs; panels that count plugs by their ids read served state rows
computed from the broker records with the band labeller as scorer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.functions.timestamps import seconds_before, ts_literal
from plugwatch.operators import dashboard as db
from plugwatch.operators import energy as eg
from plugwatch.operators.enrich import band_served_states
from plugwatch.operators.state_logs import STATE_COLUMNS, parse_state_log_lines
from plugwatch.plans import sql_views as _v
from plugwatch.plans.readings import band_states, devices, enriched, rooms
from plugwatch.schemas import STATE_ROWS
from plugwatch.session import new_work_dir, written_once
from plugwatch.sources.tables import read_table
from plugwatch.streaming.sinks import latest_stored, read_series_window, stored_days, write_states


def logged_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_state_log_lines(read_table(spark, tables_dir, "state_log_lines"))


def _as_of(rows: DataFrame, as_of: dt.datetime | None) -> dt.datetime | None:
    return as_of if as_of is not None else db.latest_ts(rows)


def plug_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None):
    """Per-plug summary of the served band states, and the as_of it answers for."""
    summary = db.plug_summary(band_states(spark, tables_dir), as_of)
    return summary, (as_of if as_of is not None else db.summary_as_of(summary))


def current_total_power(spark, tables_dir, as_of=None) -> DataFrame:
    """Current-load gauge: power of every reading in the last 12 s."""
    rows = logged_states(spark, tables_dir)
    return db.current_total_power(rows, _as_of(rows, as_of))


def zone_power_share(spark, tables_dir, as_of=None, k: int = 10) -> DataFrame:
    """Top room names by current power plus a remainder, in percent."""
    rows = logged_states(spark, tables_dir)
    return db.zone_power_share(rows, _as_of(rows, as_of), k)


def current_zone_power(spark, tables_dir, as_of=None, range_start=None, k: int = 6) -> DataFrame:
    """The room names drawing most in the last 12 s."""
    rows = logged_states(spark, tables_dir)
    return db.current_zone_power(rows, _as_of(rows, as_of), range_start, k)


def idle_median_power(spark, tables_dir, as_of=None) -> DataFrame:
    """Exact median power of Idle readings in the last hour."""
    rows = logged_states(spark, tables_dir)
    return db.idle_median_power(rows, _as_of(rows, as_of))


def idle_median_power_approx(spark, tables_dir, as_of=None) -> DataFrame:
    """Approximate median of Idle power in the last hour, for very large fleets."""
    rows = logged_states(spark, tables_dir)
    return db.idle_median_power(rows, _as_of(rows, as_of), approximate=True)


def idle_appliance_count(spark, tables_dir, as_of=None) -> DataFrame:
    """Distinct appliance names served Idle in the last 12 s."""
    rows = logged_states(spark, tables_dir)
    return db.idle_appliance_count(rows, _as_of(rows, as_of))


def idle_appliance_count_approx(spark, tables_dir, as_of=None) -> DataFrame:
    """Approximate distinct Idle appliance names in the last 12 s."""
    rows = logged_states(spark, tables_dir)
    return db.idle_appliance_count(rows, _as_of(rows, as_of), approximate=True)


def essential_state_share(spark, tables_dir, as_of=None, k: int = 5) -> DataFrame:
    """Distinct essential appliance names per non-idle state, in percent."""
    rows = logged_states(spark, tables_dir)
    return db.essential_state_share(rows, _as_of(rows, as_of), k)


def essential_last_state(spark, tables_dir, as_of=None, k: int = 200) -> DataFrame:
    """Latest state of each essential appliance name."""
    rows = logged_states(spark, tables_dir)
    return db.essential_last_state(rows, _as_of(rows, as_of), k)


def current_total_power_latest(spark, tables_dir, as_of=None) -> DataFrame:
    """Current load counting each plug's latest recent reading once."""
    summary, as_of = plug_summary(spark, tables_dir, as_of)
    return db.current_total_power_latest(summary, as_of)


def zone_power_share_latest(spark, tables_dir, as_of=None, k: int = 10) -> DataFrame:
    """Room shares of current power, each plug counted once."""
    summary, as_of = plug_summary(spark, tables_dir, as_of)
    return db.zone_power_share_latest(summary, as_of, k)


def current_zone_power_latest(spark, tables_dir, as_of=None, range_start=None, k: int = 6) -> DataFrame:
    """Room names drawing most, each plug's latest recent reading counted once."""
    summary, as_of = plug_summary(spark, tables_dir, as_of)
    return db.current_zone_power_latest(summary, as_of, range_start, k)


def idle_device_count(spark, tables_dir, as_of=None) -> DataFrame:
    """Distinct plugs served Idle in the last 12 s."""
    summary, as_of = plug_summary(spark, tables_dir, as_of)
    return db.idle_device_count(summary, as_of)


def essential_device_last_state(spark, tables_dir, as_of=None) -> DataFrame:
    """Latest state of every essential plug, by its ids."""
    summary, _ = plug_summary(spark, tables_dir, as_of)
    return db.essential_device_last_state(summary)


def device_current_status(spark, tables_dir, as_of=None) -> DataFrame:
    """Each plug's latest served state, flagged when OFF or DISCONNECTED."""
    summary, _ = plug_summary(spark, tables_dir, as_of)
    return db.device_current_status(summary)


# DuckDB statements of the same panels at the default as_of, used by the tests.
_LOGS = _v.with_views(_v.LOG_ROWS_CTE, "panel_time AS (SELECT max(ts) AS as_of, min(ts) AS range_start FROM log_rows)")
_PLUGS = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE, _v.BAND_STATES_CTE,
                       "panel_time AS (SELECT max(ts) AS as_of, min(ts) AS range_start FROM band_states)")
_RECENT = "ts BETWEEN (SELECT as_of FROM panel_time) - INTERVAL 12 SECOND AND (SELECT as_of FROM panel_time)"

CURRENT_TOTAL_POWER_SQL = _LOGS + f"""
SELECT (SELECT as_of FROM panel_time) AS as_of, CASE WHEN sum(power_w) <> 0 THEN sum(power_w) END AS total_power_w,
       count(*) AS n_readings, 0.0::DOUBLE AS gauge_min, 3000.0::DOUBLE AS gauge_goal,
       4500.0::DOUBLE AS gauge_max
FROM log_rows WHERE {_RECENT}"""


def _share_sql(rows: str) -> str:
    return f""",
by_name AS (SELECT zone_name, sum(power_w) AS power_w FROM ({rows}) WHERE zone_name IS NOT NULL GROUP BY zone_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY power_w DESC, zone_name ASC) AS rn FROM by_name),
out AS (SELECT rn AS rank, zone_name, false AS is_other, power_w FROM ranked WHERE rn <= 10
        UNION ALL SELECT 11, NULL, true, sum(power_w) FROM ranked WHERE rn > 10 HAVING count(*) > 0)
SELECT rank::INTEGER AS rank, zone_name, is_other, power_w,
       CASE WHEN sum(power_w) OVER () <> 0 THEN 100 * power_w / sum(power_w) OVER () END AS share_pct
FROM out"""


_LATEST_RECENT = f"""SELECT * FROM band_states WHERE {_RECENT}
  QUALIFY row_number() OVER (PARTITION BY zone_id, device_id
                             ORDER BY ts DESC, broker_partition DESC, record_offset DESC) = 1"""

ZONE_POWER_SHARE_SQL = _LOGS + _share_sql(f"SELECT * FROM log_rows WHERE {_RECENT}")
ZONE_POWER_SHARE_LATEST_SQL = _PLUGS + _share_sql(_LATEST_RECENT)


def _zone_power_sql(current: str, candidates: str) -> str:
    return f""",
names AS (SELECT DISTINCT zone_name FROM ({candidates}) WHERE zone_name IS NOT NULL
          AND ts BETWEEN (SELECT range_start FROM panel_time) AND (SELECT as_of FROM panel_time)),
cur AS (SELECT zone_name, sum(power_w) AS p FROM ({current}) WHERE zone_name IS NOT NULL GROUP BY zone_name)
SELECT row_number() OVER (ORDER BY coalesce(cur.p, 0.0) DESC, names.zone_name ASC)::INTEGER AS rank,
       names.zone_name, coalesce(cur.p, 0.0) AS power_w
FROM names LEFT JOIN cur USING (zone_name)
QUALIFY rank <= 6"""


CURRENT_ZONE_POWER_SQL = _LOGS + _zone_power_sql(f"SELECT * FROM log_rows WHERE {_RECENT}",
                                                 "SELECT * FROM log_rows")
CURRENT_ZONE_POWER_LATEST_SQL = _PLUGS + _zone_power_sql(_LATEST_RECENT, "SELECT * FROM band_states")

IDLE_MEDIAN_POWER_SQL = _LOGS + """
SELECT (SELECT as_of FROM panel_time) AS as_of, count(*) AS n_idle, median(power_w) AS median_power_w
FROM log_rows WHERE state = 'Idle' AND power_w IS NOT NULL
  AND ts BETWEEN (SELECT as_of FROM panel_time) - INTERVAL 1 HOUR AND (SELECT as_of FROM panel_time)"""

IDLE_APPLIANCE_COUNT_SQL = _LOGS + f"""
SELECT (SELECT as_of FROM panel_time) AS as_of, nullif(count(DISTINCT appliance), 0) AS idle_appliances
FROM log_rows WHERE state = 'Idle' AND {_RECENT}"""

ESSENTIAL_STATE_SHARE_SQL = _LOGS + f""",
per_state AS (SELECT state, count(DISTINCT appliance) AS n_appliances FROM log_rows
              WHERE role = 'essential' AND state IS NOT NULL AND state <> 'Idle' AND {_RECENT}
              GROUP BY state),
top AS (SELECT *, row_number() OVER (ORDER BY n_appliances DESC, state ASC) AS rank FROM per_state QUALIFY rank <= 5)
SELECT rank::INTEGER AS rank, state, n_appliances,
       CASE WHEN sum(n_appliances) OVER () <> 0 THEN 100.0 * n_appliances / sum(n_appliances) OVER () END AS share_pct
FROM top"""

ESSENTIAL_LAST_STATE_SQL = _LOGS + """,
upto AS (SELECT * FROM log_rows WHERE ts <= (SELECT as_of FROM panel_time)),
names AS (SELECT DISTINCT appliance FROM upto WHERE appliance IS NOT NULL ORDER BY appliance LIMIT 200)
SELECT appliance, state, ts AS last_ts FROM upto
WHERE role = 'essential' AND state IS NOT NULL AND appliance IN (SELECT appliance FROM names)
QUALIFY row_number() OVER (PARTITION BY appliance ORDER BY ts DESC, state DESC) = 1"""

CURRENT_TOTAL_POWER_LATEST_SQL = _PLUGS + f"""
SELECT (SELECT as_of FROM panel_time) AS as_of, CASE WHEN sum(power_w) <> 0 THEN sum(power_w) END AS total_power_w,
       count(*) AS n_plugs FROM ({_LATEST_RECENT})"""

IDLE_DEVICE_COUNT_SQL = _PLUGS + f"""
SELECT (SELECT as_of FROM panel_time) AS as_of, nullif(count(*), 0) AS idle_plugs
FROM (SELECT DISTINCT zone_id, device_id FROM band_states WHERE state = 'Idle' AND {_RECENT})"""

ESSENTIAL_DEVICE_LAST_STATE_SQL = _PLUGS + """
SELECT zone_id, device_id, zone_name, appliance, state, ts AS last_ts FROM band_states
WHERE role = 'essential' AND state IS NOT NULL AND ts <= (SELECT as_of FROM panel_time)
QUALIFY row_number() OVER (PARTITION BY zone_id, device_id ORDER BY ts DESC, state DESC) = 1"""

PLUG_AVAILABILITY_SQL = _PLUGS + """
SELECT zone_id, device_id, CAST(ts AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE state = 'OFF') AS n_off,
       count(*) FILTER (WHERE state = 'DISCONNECTED') AS n_disconnected,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE state = 'DISCONNECTED') / count(*) AS disconnected_share
FROM band_states GROUP BY zone_id, device_id, CAST(ts AS DATE)"""

DEVICE_CURRENT_STATUS_SQL = _PLUGS + """
SELECT zone_id, device_id, zone_name, appliance, role, ts AS last_ts, state AS last_state,
       power_w AS last_power_w, coalesce(state IN ('OFF', 'DISCONNECTED'), false) AS flagged
FROM band_states WHERE ts <= (SELECT as_of FROM panel_time)
QUALIFY row_number() OVER (PARTITION BY zone_id, device_id
                           ORDER BY ts DESC, broker_partition DESC, record_offset DESC) = 1"""


def plug_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plug and UTC day: readings served and how many were OFF or DISCONNECTED."""
    return db.plug_availability(band_states(spark, tables_dir))


# Panels over state rows: the seconds up to as_of that each needs (None: everything stored).
STATE_PANELS = {
    "current_total_power": (db.CURRENT_SECONDS, db.current_total_power),
    "zone_power_share": (db.CURRENT_SECONDS, db.zone_power_share),
    "current_zone_power": (None, db.current_zone_power),
    "idle_median_power": (db.STANDBY_SECONDS, db.idle_median_power),
    "idle_appliance_count": (db.CURRENT_SECONDS, db.idle_appliance_count),
    "essential_state_share": (db.CURRENT_SECONDS, db.essential_state_share),
    "essential_last_state": (None, db.essential_last_state),
}


def stored_state_panels(spark: SparkSession, state_table: str, as_of: dt.datetime | None = None,
                        since: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The state panels over a table that the state jobs wrote (``STATE_ROWS`` by day).

    The default ``as_of`` comes from the newest day alone, and each panel reads
    only the days in its look-back.  Panels over everything stored begin at
    ``since``, by default the first stored day.
    """
    as_of = as_of or latest_stored(spark, state_table, STATE_ROWS, "ts")
    if as_of is None:
        empty = spark.createDataFrame([], STATE_ROWS)
        return {name: panel(empty, None) for name, (_, panel) in STATE_PANELS.items()}
    first = since or dt.datetime.combine(stored_days(spark, state_table)[0], dt.time(), dt.timezone.utc)

    def rows(seconds: int | None) -> DataFrame:
        start = first if seconds is None else seconds_before(as_of, seconds)
        return read_series_window(spark, state_table, STATE_ROWS, "ts", start, as_of)

    return {name: panel(rows(seconds), as_of) for name, (seconds, panel) in STATE_PANELS.items()}


def dashboard_refresh_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Compute every monitoring panel for one as_of and write them as one snapshot.

    All panels answer for ``as_of`` (default: the latest reading).  The broker
    records are decoded once; their states are stored by day, and the panels
    over states read from there.  Logged states, which were made from earlier
    records, fill the time before the first record, so no reading counts twice.
    Energy panels use the minutes that had ended by ``as_of``.  Each panel is
    written as Parquet under ``out_dir/<panel>``; the result lists the panels
    with their row counts and folders.
    """
    out = out_dir or new_work_dir(spark, "dashboard")
    readings = written_once(enriched(spark, tables_dir), "dashboard-readings")
    served = band_served_states(readings)
    begin = db.least_ts(served)
    logged = logged_states(spark, tables_dir).select(*STATE_COLUMNS)
    series = served.unionByName(logged if begin is None else logged.where(F.col("ts") < ts_literal(begin)), allowMissingColumns=True)
    states = new_work_dir(spark, "dashboard-series")
    write_states(series.select(*[F.col(c).cast(t) if c in series.columns else F.lit(None).cast(t).alias(c)
                                 for c, t in ((f.name, f.dataType) for f in STATE_ROWS)]), states, 0)
    as_of = as_of or latest_stored(spark, states, STATE_ROWS, "ts")
    summary = db.plug_summary(served, as_of)
    ended = eg.minute_energy(readings, devices(spark, tables_dir), rooms(spark, tables_dir))
    if as_of is not None:
        ended = ended.filter(F.col("window_end") <= ts_literal(as_of))
    based = eg.hourly_base(ended)
    panels = stored_state_panels(spark, states, as_of) | {
        "current_total_power_latest": db.current_total_power_latest(summary, as_of),
        "zone_power_share_latest": db.zone_power_share_latest(summary, as_of),
        "current_zone_power_latest": db.current_zone_power_latest(summary, as_of),
        "idle_device_count": db.idle_device_count(summary, as_of),
        "essential_device_last_state": db.essential_device_last_state(summary),
        "device_current_status": db.device_current_status(summary),
    }
    if based is not None:
        panels["hourly_zone_energy"] = eg.top_hourly_energy(None, ["zone_name"], 6, based=based)
        panels["hourly_appliance_energy"] = eg.top_hourly_energy(
            None, ["zone_name", "appliance"], 100, based=based)
    listing = []
    for name, panel in panels.items():
        path = f"{out}/{name}"
        panel.write.mode("overwrite").parquet(path)
        listing.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(listing, "panel string, n_rows bigint, path string")
