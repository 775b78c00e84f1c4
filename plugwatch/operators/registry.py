"""The registry of rooms and plugs: loading it safely and changing it.

Keys compare as exact text.  A key that occurs more than once is set aside
and reported instead of loaded, so joining readings to the registry never
multiplies rows.  Change requests are validated, checked for duplicate
names (ignoring case), given ids that continue after the numeric maximum,
and applied as deletes (cascading from rooms to their plugs) and appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.operators.numbering import number_in_order
from plugwatch.schemas import DEVICE_FIELDS
from plugwatch.sources.csv_text import CSV_WRITE

DEVICE_KEY = ["zone_id", "device_id"]
ROOM_KEY = ["zone_id"]

# Lists the registry form accepts for a plug's role and connection.
ROLES = ("essential", "utility", "svago", "other")
CONNECTIONS = ("simulation", "tapo", "meross")

_PLAIN_INTEGER = r"^[0-9]+\z"


def _unique_keys(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    grouped = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.first(c).alias(c) for c in columns])
    return grouped.filter(F.col("_n") == 1).select(*key, *columns)


def load_devices(devices: DataFrame) -> DataFrame:
    """Plugs whose (zone_id, device_id) occurs once, with appliance and role."""
    return _unique_keys(devices, DEVICE_KEY, ["appliance", "role"])


def load_rooms(rooms: DataFrame) -> DataFrame:
    """Rooms whose zone_id occurs once, with the name unchanged."""
    return _unique_keys(rooms, ROOM_KEY, ["zone_name"])


def _conflicts(rows: DataFrame, key: list[str]) -> DataFrame:
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (whole.groupBy(*key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_rows") > 1))


def key_conflicts(rooms: DataFrame, devices: DataFrame) -> DataFrame:
    """Keys found in more than one registry row, with row and distinct counts."""
    room_keys = _conflicts(rooms, ROOM_KEY).select(
        F.lit("rooms").alias("registry"), "zone_id", F.lit(None).cast("string").alias("device_id"),
        "n_rows", "n_distinct")
    device_keys = _conflicts(devices, DEVICE_KEY).select(
        F.lit("plugs").alias("registry"), "zone_id", "device_id", "n_rows", "n_distinct")
    return room_keys.unionByName(device_keys)


def requests_of(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(F.col("action") == F.lit(action))


# White space for "empty after trimming": space, tab, line feed, vertical tab,
# form feed and carriage return.
BLANK_TEXT = r"^[ \t\n\x0B\f\r]*$"


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(BLANK_TEXT)


def validate_device_requests(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each add_device request with the first failing check as its reason."""
    known = rooms.select("zone_id").dropna().distinct().withColumn("_known", F.lit(True))
    adds = requests_of(requests, "add_device").join(known, "zone_id", "left")
    reason = (F.when(F.col("zone_id").isNull() | F.col("_known").isNull(), F.lit("unknown_zone"))
              .when(_blank(F.col("appliance")), F.lit("no_appliance"))
              .when(_blank(F.col("device_ip")), F.lit("no_address"))
              .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("bad_role"))
              .when(~F.coalesce(F.col("connection").isin(*CONNECTIONS), F.lit(False)),
                    F.lit("bad_connection")))
    return adds.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()) \
        .drop("_known")


def reject_duplicate_zones(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """add_zone requests refused when the name exists, ignoring case."""
    existing = rooms.select(F.lower("zone_name").alias("_name")).dropna().distinct() \
        .withColumn("_exists", F.lit(True))
    adds = requests_of(requests, "add_zone").withColumn("_name", F.lower("zone_name"))
    order = Window.partitionBy("_name").orderBy("requested_at", "zone_name")
    marked = adds.join(existing, "_name", "left").withColumn("_rn", F.row_number().over(order))
    reason = (F.when(_blank(F.col("zone_name")), F.lit("empty_name"))
              .when(F.col("_exists").isNotNull() | (F.col("_rn") > 1), F.lit("duplicate_name")))
    return marked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("_name", "_exists", "_rn")


def reject_duplicate_devices(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """add_device requests refused when the room already has that name, ignoring case."""
    existing = devices.select("zone_id", F.lower("appliance").alias("_name")).dropna().distinct() \
        .withColumn("_exists", F.lit(True))
    adds = requests_of(requests, "add_device").withColumn("_name", F.lower("appliance"))
    order = Window.partitionBy("zone_id", "_name").orderBy("requested_at", "appliance", "device_ip")
    marked = adds.join(existing, ["zone_id", "_name"], "left") \
        .withColumn("_rn", F.row_number().over(order))
    duplicate = F.col("_name").isNotNull() & (F.col("_exists").isNotNull() | (F.col("_rn") > 1))
    reason = F.when(duplicate, F.lit("duplicate_name"))
    return marked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("_name", "_exists", "_rn")


def numeric_id(c: Column) -> Column:
    return F.when(c.rlike(_PLAIN_INTEGER), c.try_cast("decimal(38,0)"))


def assign_zone_ids(accepted: DataFrame, rooms: DataFrame) -> DataFrame:
    """New room ids continuing after the numerically largest existing id.

    Accepted requests are numbered by (requested_at, zone_name) with a
    distributed ordered numbering, so a large batch is not numbered in one task.
    """
    top = rooms.agg(F.max(numeric_id(F.col("zone_id"))).alias("_max")).first()["_max"]
    start = F.lit(str(top or 0)).cast("decimal(38,0)")
    numbered = number_in_order(accepted, ["requested_at", "zone_name"], "_i")
    return numbered.select(
        (start + F.col("_i")).cast("decimal(38,0)").cast("string").alias("zone_id"),
        "requested_at", "zone_name")


def assign_device_ids(accepted: DataFrame, devices: DataFrame) -> DataFrame:
    """New plug ids continuing, per room, after that room's largest numeric id."""
    tops = devices.groupBy("zone_id").agg(F.max(numeric_id(F.col("device_id"))).alias("_max"))
    order = Window.partitionBy("zone_id").orderBy("requested_at", "appliance", "device_ip")
    numbered = accepted.withColumn("_i", F.row_number().over(order)).join(tops, "zone_id", "left")
    new_id = (F.coalesce(F.col("_max"), F.lit(0).cast("decimal(38,0)")) + F.col("_i"))
    return numbered.select(
        "zone_id", new_id.cast("decimal(38,0)").cast("string").alias("device_id"), "requested_at",
        "appliance", "role", "connection", "device_ip", "device_name")


def remove_devices(devices: DataFrame, keys: DataFrame) -> DataFrame:
    """Plugs left after deleting every row of the given (zone_id, device_id) keys."""
    return devices.join(keys.select(*DEVICE_KEY).dropna().distinct(), DEVICE_KEY, "left_anti")


def remove_zones(rooms: DataFrame, devices: DataFrame, zone_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rooms and plugs left after deleting rooms, cascading to their plugs."""
    gone = zone_ids.select("zone_id").dropna().distinct()
    return rooms.join(gone, "zone_id", "left_anti"), devices.join(gone, "zone_id", "left_anti")


def registry_snapshot(rooms: DataFrame, devices: DataFrame) -> DataFrame:
    """Rooms and plugs in one table, tagged by registry."""
    null = F.lit(None).cast("string")
    room_rows = rooms.select(F.lit("rooms").alias("registry"), "zone_id", "zone_name",
                             *[null.alias(c) for c in DEVICE_FIELDS if c != "zone_id"])
    device_rows = devices.select(F.lit("plugs").alias("registry"), "zone_id", null.alias("zone_name"),
                                 *[c for c in DEVICE_FIELDS if c != "zone_id"])
    return room_rows.unionByName(device_rows)


def append_devices(devices: DataFrame, assigned: DataFrame) -> DataFrame:
    """The plug registry with the newly assigned plugs added."""
    return devices.select(*DEVICE_FIELDS).unionByName(assigned.select(*DEVICE_FIELDS))


def write_registry(rooms: DataFrame, devices: DataFrame, snapshot_dir: str,
                   single_file: bool = False) -> None:
    """Write rooms and plugs as header CSV into a new snapshot folder; one file each only on request."""
    tables = {"rooms": rooms.select("zone_id", "zone_name"), "plugs": devices.select(*DEVICE_FIELDS)}
    for name, rows in tables.items():
        (rows.coalesce(1) if single_file else rows).write.mode("errorifexists") \
            .options(**CSV_WRITE).csv(f"{snapshot_dir}/{name}")
