"""Decoding broker records into readings, and setting bad ones aside.

Only the four keys a gateway post adds at the top of its record are read
(``zona``, ``prodotto_id``, ``value``, ``timestamp``); whatever cannot be
parsed becomes null, field by field.  Rows with no time or no finite power
are rejected with a reason instead of reaching scoring or energy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.json_text import as_elements, member_text
from plugwatch.functions.power import is_finite, is_unsigned_decimal, parse_power
from plugwatch.functions.timestamps import parse_iso_instant, utc_date
from plugwatch.schemas import READING_KEYS

READING_COLUMNS = ["broker_partition", "record_offset", "broker_ts", "ts",
                   "zone_id", "device_id", "value", "power_w"]


def decode_readings(records: DataFrame) -> DataFrame:
    """One typed reading per broker record, repeated payloads included.

    The payload is parsed once per record.  The decoded fields leave through a
    one-row generator, so later filters (such as the validity check) are
    evaluated on the decoded columns instead of being pushed below the
    decoding and parsing the payload again for every field they mention.
    """
    text = F.col("payload").cast("string")
    parsed = records.select("broker_partition", "record_offset", "broker_ts",
                            text.alias("_text")) \
        .withColumn("_found", as_elements(F.col("_text"), READING_KEYS)) \
        .withColumn("_j", F.when(F.size("_found") == 1, F.col("_found")[0]))
    value = member_text(F.col("_text"), F.col("_j.value"), "value")
    fields = F.struct(
        F.col("broker_partition"), F.col("record_offset"), F.col("broker_ts"),
        parse_iso_instant(F.col("_j.timestamp")).alias("ts"),
        member_text(F.col("_text"), F.col("_j.zona"), "zona").alias("zone_id"),
        member_text(F.col("_text"), F.col("_j.prodotto_id"), "prodotto_id").alias("device_id"),
        value.alias("value"))
    decoded = parsed.select(F.inline(F.array(fields)))
    return decoded.withColumn("power_w", parse_power(F.col("value")))


def rejection_reason() -> Column:
    """The first failing check of a decoded reading, or null when it is valid."""
    all_null = (F.col("zone_id").isNull() & F.col("device_id").isNull()
                & F.col("value").isNull() & F.col("ts").isNull())
    return (F.when(all_null, F.lit("bad_payload"))
            .when(F.col("ts").isNull(), F.lit("no_time"))
            .when(F.col("power_w").isNull(), F.lit("no_power"))
            .when(~is_finite(F.col("power_w")), F.lit("non_finite_power")))


def with_rejection_reason(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reason", rejection_reason())


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a time and a finite power; negative powers stay."""
    return readings.filter(rejection_reason().isNull())


def rejected_readings(readings: DataFrame) -> DataFrame:
    """The side output: every rejected reading with its reason."""
    return with_rejection_reason(readings).filter(F.col("reason").isNotNull())


def write_quarantine(rejects: DataFrame, table_path: str) -> None:
    """Append rejected readings, with their reason, partitioned by UTC broker day."""
    (rejects.withColumn("day", utc_date(F.col("broker_ts")))
     .write.mode("append").partitionBy("day").parquet(table_path))


def daily_rejections(readings: DataFrame) -> DataFrame:
    """Rejected records per UTC broker day and reason, for watching data quality."""
    rejects = rejected_readings(readings)
    return rejects.groupBy(utc_date(F.col("broker_ts")).alias("day"), "reason") \
        .agg(F.count(F.lit(1)).alias("n_records"))


def keep_numeric_values(readings: DataFrame) -> DataFrame:
    """Optional gateway check: keep unsigned decimal value text only."""
    return readings.filter(is_unsigned_decimal(F.col("value")))


def drop_negative_power(readings: DataFrame) -> DataFrame:
    """Energy input: keep power >= 0, so zeros stay and -1 goes."""
    return readings.filter(F.col("power_w") >= 0)


def wire_payload(readings: DataFrame) -> DataFrame:
    """Readings in the clients' wire format, as unkeyed UTF-8 JSON text."""
    body = F.to_json(F.struct(
        F.col("zone_id").alias("zona"), F.col("device_id").alias("prodotto_id"),
        F.col("power_w").alias("value"), F.col("ts").alias("timestamp")),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"})
    return readings.select("broker_partition", "record_offset", body.alias("payload"))
