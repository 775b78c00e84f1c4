"""Instants and UTC time buckets, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an optional fraction and an optional offset.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; no offset means UTC; other forms give null."""
    zoned = F.concat(text, F.when(text.rlike(_HAS_OFFSET), F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` holding ``ts`` (epoch-aligned)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, used to partition stored series."""
    days = F.floor(F.unix_micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def seconds_before(as_of: dt.datetime, seconds: float) -> dt.datetime:
    return as_of - dt.timedelta(seconds=seconds)


def as_utc(value: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime for literals (naive means UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """An aware UTC datetime from microseconds since the epoch."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=int(micros))


def collect_instants(rows, *columns: Column) -> list[dt.datetime | None]:
    """Aggregate timestamp expressions over ``rows`` and bring them back as UTC instants.

    They travel as epoch microseconds, because Spark hands timestamps to
    Python as naive local times of the driver machine.
    """
    row = rows.agg(*[F.unix_micros(c).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    return [from_micros(row[f"_{i}"]) for i in range(len(columns))]


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant, whatever the session time zone."""
    micros = round(as_utc(value).timestamp() * MICROS_PER_SECOND)
    return F.timestamp_micros(F.lit(micros))
