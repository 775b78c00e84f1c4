"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from plugwatch.schemas import PLUG_DEVICES, PLUG_MESSAGES, PLUG_ROOMS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 10, 20, 12, 0, 0, tzinfo=UTC)


def records(spark, payloads, partition: int = 0, broker_ts=None):
    """Broker records with the given payload texts (or dicts), offsets 0, 1, ..."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) or p is None else json.dumps(p)
        rows.append((i, partition, "plug-readings", None,
                     None if text is None else bytearray(text.encode("utf-8")),
                     (broker_ts or T0) + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, PLUG_MESSAGES)


def gateway_payload(body: dict, **extra) -> dict:
    """A record as the gateway forwards it: the raw body plus its fields."""
    payload = {"message": json.dumps(body)}
    payload.update(body)
    payload.update(extra)
    return payload


def reading(zone, device, value, ts: str) -> dict:
    return gateway_payload({"zona": zone, "prodotto_id": device, "value": value, "timestamp": ts})


def rooms(spark, rows):
    return spark.createDataFrame(rows, PLUG_ROOMS)


def devices(spark, rows):
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, PLUG_DEVICES)
