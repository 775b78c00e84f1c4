"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these schemas, so a malformed file gives
nulls in known columns instead of a different table shape.
"""

from pyspark.sql import types as T

S, TS, D, L, I = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Broker records of plug posts: payload is the UTF-8 JSON text of the record.
PLUG_MESSAGES = _struct(
    ("record_offset", L), ("broker_partition", I), ("topic", S),
    ("record_key", T.BinaryType()), ("payload", T.BinaryType()), ("broker_ts", TS))

# HTTP events the gateway logged while the broker was unreachable.
GATEWAY_EVENTS = _struct(
    ("received_at", TS), ("version", S), ("message", S),
    ("host", _struct(("ip", S))),
    ("url", _struct(("domain", S), ("port", I), ("path", S))),
    ("http", _struct(("method", S), ("mime_type", S), ("body_bytes", L), ("version", S))),
    ("user_agent", _struct(("original", S))))

# Registry of rooms and of plugs; every field is text, ids included.
PLUG_ROOMS = _struct(("zone_id", S), ("zone_name", S))
PLUG_DEVICES = _struct(
    ("zone_id", S), ("device_id", S), ("appliance", S), ("role", S),
    ("connection", S), ("device_ip", S), ("device_name", S))
DEVICE_FIELDS = [f.name for f in PLUG_DEVICES.fields]

# Change requests posted to the registry form.
REGISTRY_REQUESTS = _struct(
    ("requested_at", TS), ("action", S), ("zone_id", S), ("device_id", S),
    ("zone_name", S), ("appliance", S), ("role", S), ("connection", S),
    ("device_ip", S), ("device_name", S))

# Lines of the scoring job's JSON Lines logs.
STATE_LOG_LINES = _struct(("run_id", S), ("file_name", S), ("line_no", I), ("line", S))

# Labelled training rows of the appliance-state classifier.
TRAINING_ROWS = _struct(("appliance", S), ("power_w", D), ("state", S))

TABLES = {
    "plug_messages": PLUG_MESSAGES,
    "gateway_events": GATEWAY_EVENTS,
    "plug_rooms": PLUG_ROOMS,
    "plug_devices": PLUG_DEVICES,
    "registry_requests": REGISTRY_REQUESTS,
    "state_log_lines": STATE_LOG_LINES,
    "training_rows": TRAINING_ROWS,
}

# Keys of one gateway post read from a record payload, all as text.
READING_KEYS = _struct(("zona", S), ("prodotto_id", S), ("value", S), ("timestamp", S))

# Decoded readings, the common input of scoring and energy.
READINGS = _struct(
    ("broker_partition", I), ("record_offset", L), ("broker_ts", TS), ("ts", TS),
    ("zone_id", S), ("device_id", S), ("value", S), ("power_w", D))

# One state-log record as the scoring job writes it (wire names).
STATE_LOG_RECORD = _struct(
    ("timestamp", S), ("nome_zona", S), ("elettrodomestico", S),
    ("potenza_istantanea", S), ("probability_percentages", S), ("state", S), ("role", S))

# Served state rows (plug ids kept next to the seven wire columns).
STATE_ROWS = _struct(
    ("broker_partition", I), ("record_offset", L), ("ts", TS), ("zone_id", S),
    ("device_id", S), ("zone_name", S), ("appliance", S), ("role", S),
    ("power_w", D), ("confidence_pct", D), ("state", S))

# Per plug-minute energy rows.
MINUTE_ENERGY = _struct(
    ("zone_id", S), ("device_id", S), ("window_start", TS), ("window_end", TS),
    ("zone_name", S), ("appliance", S), ("avg_power_w", D), ("n_samples", L),
    ("energy_wh", D))
ENERGY_KEY = ["zone_id", "device_id", "window_start"]
