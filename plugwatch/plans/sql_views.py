"""DuckDB definitions of the shared steps, for checking the Spark queries.

Each constant is a list of common table expressions over the project's
tables (registered as views under their own names).  The per-query SQL in
the plan modules builds on them; tests compare every such query with its
Spark result.  Timestamps come out as UTC wall-clock TIMESTAMP values.
"""

from __future__ import annotations

from plugwatch.functions.bands import OTHER, POWER_BANDS
from plugwatch.functions.json_text import JSON_NUMBER
from plugwatch.functions.power import ENERGY_FACTOR_PER_MINUTE, NUMBER_TEXT, UNSIGNED_DECIMAL_TEXT
from plugwatch.functions.states import ALWAYS_ACTIVE_APPLIANCES
from plugwatch.functions.timestamps import ISO_INSTANT


def _member_text(text: str, key: str) -> str:
    token = (f"nullif(regexp_extract({text}, '[{{,]\\s*\"{key}\"\\s*:\\s*({JSON_NUMBER})\\s*[,}}]', 1), '')")
    parsed = f"json_extract_string({text}, '$.{key}')"
    return (f"CASE WHEN {parsed} IS NOT NULL AND {token} IS NOT NULL "
            f"AND try_cast({token} AS DOUBLE) = try_cast({parsed} AS DOUBLE) THEN {token} ELSE {parsed} END")


def iso_instant(text: str) -> str:
    """An ISO-8601 text to a UTC TIMESTAMP, null for other forms."""
    zoned = f"{text} || CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN '' ELSE 'Z' END"
    return (f"CASE WHEN regexp_matches({text}, '{ISO_INSTANT}') "
            f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END")


def _power(value: str) -> str:
    return (f"CASE WHEN regexp_matches({value}, '{NUMBER_TEXT}') OR {value} = 'NaN' "
            f"THEN try_cast({value} AS DOUBLE) END")


def band_state_sql(appliance: str, power: str) -> str:
    """The fixed-band label as a CASE expression."""
    parts = [f"CASE WHEN {appliance} = '{OTHER}' THEN CASE WHEN {power} > 0 THEN 'Active' ELSE 'Unknown' END"]
    for name, alo, ahi, ilo, ihi in POWER_BANDS:
        inner = f"WHEN {power} BETWEEN {alo} AND {ahi} THEN 'Active' "
        if ilo is not None:
            inner += f"WHEN {power} BETWEEN {ilo} AND {ihi} THEN 'Idle' "
        parts.append(f"WHEN {appliance} = '{name}' THEN CASE {inner}ELSE 'Strange' END")
    return " ".join(parts) + " ELSE 'Unknown' END"


def served_state_sql(power: str, appliance: str, label: str) -> str:
    names = ", ".join(f"'{n}'" for n in ALWAYS_ACTIVE_APPLIANCES)
    return (f"CASE WHEN {power} > -1 AND {power} < 1 THEN 'OFF' WHEN {power} = -1 THEN 'DISCONNECTED' "
            f"WHEN {appliance} IN ({names}) THEN 'Active' WHEN {label} IS NOT NULL THEN {label} "
            f"ELSE 'Unknown' END")


def _decoded_from(source: str, text: str, keep: str) -> str:
    return f"""
  SELECT broker_partition, record_offset, broker_ts,
    {iso_instant('ts_text')} AS ts, zone_id, device_id, value, {_power('value')} AS power_w
  FROM (
    SELECT {keep},
      CASE WHEN is_obj THEN json_extract_string(t, '$.timestamp') END AS ts_text,
      CASE WHEN is_obj THEN {_member_text('t', 'zona')} END AS zone_id,
      CASE WHEN is_obj THEN {_member_text('t', 'prodotto_id')} END AS device_id,
      CASE WHEN is_obj THEN {_member_text('t', 'value')} END AS value
    FROM (SELECT *, {text} AS t, coalesce(try(json_type({text})) = 'OBJECT', false) AS is_obj FROM {source}) s
  ) d"""


_REASON = """CASE WHEN zone_id IS NULL AND device_id IS NULL AND value IS NULL AND ts IS NULL THEN 'bad_payload'
       WHEN ts IS NULL THEN 'no_time' WHEN power_w IS NULL THEN 'no_power'
       WHEN isnan(power_w) OR isinf(power_w) THEN 'non_finite_power' END"""

# Broker records decoded into readings, with the rejection reason.
DECODED_CTE = f"""decoded AS ({_decoded_from(
    "plug_messages", "decode(payload)",
    "broker_partition, record_offset, timezone('UTC', broker_ts) AS broker_ts")}
),
checked AS (SELECT *, {_REASON} AS reason FROM decoded),
valid AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL)"""

# Registry rows whose key occurs once.
REGISTRY_CTE = """devices_loaded AS (
  SELECT zone_id, device_id, any_value(appliance) AS appliance, any_value(role) AS role
  FROM plug_devices GROUP BY zone_id, device_id HAVING count(*) = 1
),
rooms_loaded AS (
  SELECT zone_id, any_value(zone_name) AS zone_name FROM plug_rooms GROUP BY zone_id HAVING count(*) = 1
)"""

# Valid readings with appliance (default Other), role and room name.
ENRICHED_CTE = f"""enriched AS (
  SELECT v.broker_partition, v.record_offset, v.ts, v.zone_id, v.device_id, r.zone_name,
         coalesce(d.appliance, '{OTHER}') AS appliance, d.role, v.power_w
  FROM valid v
  LEFT JOIN devices_loaded d ON v.zone_id = d.zone_id AND v.device_id = d.device_id
  LEFT JOIN rooms_loaded r ON v.zone_id = r.zone_id
)"""

# Served state rows with the band labeller as scorer.
BAND_STATES_CTE = f"""band_states AS (
  SELECT broker_partition, record_offset, ts, zone_id, device_id, zone_name, appliance, role,
         CASE WHEN power_w = -1 THEN 0.0 ELSE power_w END AS power_w,
         {served_state_sql('power_w', 'appliance', band_state_sql('appliance', 'power_w'))} AS state
  FROM enriched
)"""


def minutes_cte(readings: str = "valid") -> str:
    """Per plug-minute energy of non-negative readings of ``readings``."""
    return f"""minutes AS (
  SELECT m.zone_id, m.device_id, m.window_start, m.window_start + INTERVAL 1 MINUTE AS window_end,
         r.zone_name, d.appliance, m.avg_power_w, m.n_samples,
         m.avg_power_w * {ENERGY_FACTOR_PER_MINUTE} AS energy_wh
  FROM (SELECT zone_id, device_id, date_trunc('minute', ts) AS window_start,
               avg(power_w) AS avg_power_w, count(*) AS n_samples
        FROM {readings} WHERE power_w >= 0 GROUP BY ALL) m
  LEFT JOIN devices_loaded d ON m.zone_id = d.zone_id AND m.device_id = d.device_id
  LEFT JOIN rooms_loaded r ON m.zone_id = r.zone_id
)"""


# Default hour range of the energy panels over minutes.
HOUR_RANGE_CTE = """hour_range AS (
  SELECT date_trunc('hour', min(window_end)) AS range_start,
         date_trunc('hour', max(window_end)) + INTERVAL 1 HOUR AS range_end FROM minutes
),
hours AS (
  SELECT unnest(generate_series(range_start, range_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM hour_range
),
in_range AS (
  SELECT m.*, date_trunc('hour', m.window_end) AS hour_start FROM minutes m, hour_range h
  WHERE m.window_end >= h.range_start AND m.window_end < h.range_end
)"""

# Counted state-log lines as typed rows.
LOG_ROWS_CTE = f"""log_lines AS (
  SELECT * FROM state_log_lines
  WHERE regexp_matches(file_name, '^part-.*\\.json$') AND coalesce(try(json_type(line)) = 'OBJECT', false)
),
log_rows AS (
  SELECT run_id, file_name, line_no,
    {iso_instant("json_extract_string(line, '$.timestamp')")} AS ts,
    json_extract_string(line, '$.nome_zona') AS zone_name,
    json_extract_string(line, '$.elettrodomestico') AS appliance,
    try_cast(json_extract_string(line, '$.potenza_istantanea') AS DOUBLE) AS power_w,
    try_cast(json_extract_string(line, '$.probability_percentages') AS DOUBLE) AS confidence_pct,
    json_extract_string(line, '$.state') AS state,
    json_extract_string(line, '$.role') AS role
  FROM log_lines
)"""


def with_views(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


NUMERIC_VALUE_PATTERN = UNSIGNED_DECIMAL_TEXT
REPLAYED_BODIES = "gateway_events WHERE http.method = 'POST' AND message IS NOT NULL AND message <> ''"


def replayed_valid_cte() -> str:
    """Valid readings decoded straight from the gateway's POST bodies."""
    decoded = _decoded_from(f"(SELECT * FROM {REPLAYED_BODIES})", "message",
                            "NULL::INTEGER AS broker_partition, NULL::BIGINT AS record_offset, "
                            "timezone('UTC', received_at) AS broker_ts")
    return f"""replayed AS ({decoded}
),
replayed_valid AS (SELECT * FROM replayed WHERE ({_REASON}) IS NULL)"""
