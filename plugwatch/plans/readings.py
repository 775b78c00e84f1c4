"""Queries over broker records: decoding, quarantine, registry and enrichment."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.operators import enrich as en
from plugwatch.operators import readings as rd
from plugwatch.operators import registry as rg
from plugwatch.plans import sql_views as _v
from plugwatch.session import new_work_dir, written_once
from plugwatch.sources.broker import write_records
from plugwatch.sources.tables import read_table, spread_over_cores


def decode_evenly(records: DataFrame) -> DataFrame:
    """The records decoded on every core."""
    return rd.decode_readings(spread_over_cores(records))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_evenly(read_table(spark, tables_dir, "plug_messages"))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.valid_readings(decoded(spark, tables_dir))


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded plug registry.

    Batch joins leave the broadcast decision to the planner: it broadcasts
    the registry only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution checks
    the real size at run time; otherwise the join shuffles.
    """
    return rg.load_devices(read_table(spark, tables_dir, "plug_devices"))


def rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded room registry (broadcast decided by the planner, as for plugs)."""
    return rg.load_rooms(read_table(spark, tables_dir, "plug_rooms"))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_readings(valid(spark, tables_dir), devices(spark, tables_dir),
                              rooms(spark, tables_dir))


def band_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served state rows with the band labeller as scorer, in batch."""
    return en.band_served_states(enriched(spark, tables_dir))


def decode_plug_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every broker record; unparsable fields are null."""
    return decoded(spark, tables_dir).select(*rd.READING_COLUMNS)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str,
                            quarantine_table: str | None = None) -> DataFrame:
    """Every decoded record with its rejection reason (null when valid).

    The records are decoded once; the rejected ones, with every decoded field
    and the reason, are written to a quarantine table partitioned by UTC
    broker day, and the reason of every record to a narrow table that is
    read back as the result.
    """
    work = new_work_dir(spark, "quarantine")
    checked = rd.with_rejection_reason(decoded(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rd.write_quarantine(checked.filter(F.col("reason").isNotNull()),
                            quarantine_table or f"{work}/table")
        checked.select("broker_partition", "record_offset", "reason") \
            .write.mode("errorifexists").parquet(f"{work}/reasons")
    finally:
        checked.unpersist()
    return spark.read.schema("broker_partition int, record_offset bigint, reason string") \
        .parquet(f"{work}/reasons")


def quarantine_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected broker records per UTC day and reason."""
    return rd.daily_rejections(decoded(spark, tables_dir))


def numeric_value_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose raw value text is an unsigned decimal."""
    return rd.keep_numeric_values(decoded(spark, tables_dir)) \
        .select("broker_partition", "record_offset", "value")


def publish_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Valid readings as unkeyed wire-format JSON records, also written to a file sink."""
    records = written_once(rd.wire_payload(valid(spark, tables_dir)), "wire-records")
    write_records(records, folder or new_work_dir(spark, "published") + "/records")
    return records


def device_registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plug registry rows whose key occurs once."""
    return devices(spark, tables_dir)


def room_registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room registry rows whose id occurs once."""
    return rooms(spark, tables_dir)


def registry_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry keys occurring more than once, with their counts."""
    return rg.key_conflicts(read_table(spark, tables_dir, "plug_rooms"),
                            read_table(spark, tables_dir, "plug_devices"))


def unregistered_plug_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of plugs missing from the registry, per plug.

    Readings are aggregated per plug before the registry is consulted, so the
    anti-join sees one row per plug.
    """
    per_plug = valid(spark, tables_dir).groupBy("zone_id", "device_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    missing = per_plug.join(devices(spark, tables_dir).select("zone_id", "device_id"),
                            ["zone_id", "device_id"], "left_anti")
    known = rooms(spark, tables_dir).select("zone_id").withColumn("_known", F.lit(True))
    return missing.join(known, "zone_id", "left").select(
        "zone_id", "device_id", F.coalesce(F.col("_known"), F.lit(False)).alias("zone_known"),
        "n_readings", "first_ts", "last_ts")


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with appliance (default Other), role and room name."""
    return enriched(spark, tables_dir).select(*en.ENRICHED_COLUMNS)


def band_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings labelled from the fixed power bands."""
    return en.band_labels(enriched(spark, tables_dir))


# DuckDB statements of the same queries, used by the tests as an independent check.

DECODED_READINGS_SQL = _v.with_views(_v.DECODED_CTE) + """
SELECT broker_partition, record_offset, broker_ts, ts, zone_id, device_id, value, power_w FROM decoded"""

REJECTION_REASONS_SQL = _v.with_views(_v.DECODED_CTE) + """
SELECT broker_partition, record_offset, reason FROM checked"""

DAILY_REJECTIONS_SQL = _v.with_views(_v.DECODED_CTE) + """
SELECT CAST(broker_ts AS DATE) AS day, reason, count(*) AS n_records FROM checked
WHERE reason IS NOT NULL GROUP BY ALL"""

NUMERIC_VALUES_SQL = _v.with_views(_v.DECODED_CTE) + f"""
SELECT broker_partition, record_offset, value FROM decoded
WHERE regexp_matches(value, '{_v.NUMERIC_VALUE_PATTERN}')"""

LOADED_DEVICES_SQL = _v.with_views(_v.REGISTRY_CTE) + "SELECT * FROM devices_loaded"

LOADED_ROOMS_SQL = _v.with_views(_v.REGISTRY_CTE) + "SELECT * FROM rooms_loaded"

REGISTRY_CONFLICTS_SQL = """
SELECT 'rooms' AS registry, zone_id, NULL::VARCHAR AS device_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct
FROM (SELECT zone_id, zone_name, count(*) AS c FROM plug_rooms GROUP BY ALL) GROUP BY zone_id HAVING sum(c) > 1
UNION ALL
SELECT 'plugs', zone_id, device_id, sum(c)::BIGINT, count(*)
FROM (SELECT *, count(*) AS c FROM plug_devices GROUP BY ALL) GROUP BY zone_id, device_id HAVING sum(c) > 1"""

UNREGISTERED_PLUGS_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE) + """
SELECT v.zone_id, v.device_id, bool_or(r.zone_id IS NOT NULL) AS zone_known,
       count(*) AS n_readings, min(v.ts) AS first_ts, max(v.ts) AS last_ts
FROM valid v
LEFT JOIN rooms_loaded r ON v.zone_id = r.zone_id
WHERE NOT EXISTS (SELECT 1 FROM devices_loaded d WHERE d.zone_id = v.zone_id AND d.device_id = v.device_id)
GROUP BY v.zone_id, v.device_id"""

ENRICHED_READINGS_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE) + """
SELECT * FROM enriched"""

BAND_LABELS_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE) + f"""
SELECT broker_partition, record_offset, appliance, power_w,
       {_v.band_state_sql('appliance', 'power_w')} AS band_state FROM enriched"""

BAND_STATES_SQL = _v.with_views(_v.DECODED_CTE, _v.REGISTRY_CTE, _v.ENRICHED_CTE,
                                _v.BAND_STATES_CTE) + "SELECT * FROM band_states"
