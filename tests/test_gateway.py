"""Replaying the gateway's logged posts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from plugwatch.operators import gateway as gw
from plugwatch.operators import readings as rd
from plugwatch.schemas import GATEWAY_EVENTS

T = dt.datetime(2025, 10, 23, 6, 0, tzinfo=dt.timezone.utc)


def _events(spark, bodies):
    rows = []
    for i, (method, body) in enumerate(bodies):
        rows.append((T + dt.timedelta(seconds=i), "1", body, ("192.168.0.10",), ("10.0.0.5", 9001, "/"),
                     (method, "application/json", len(body or ""), "1.1"), ("python-requests",)))
    return spark.createDataFrame(rows, GATEWAY_EVENTS)


# made-up request bodies and a made-up shared secret for the test
BODY = {"zona": "1", "prodotto_id": "2", "value": -0.000755, "timestamp": "2025-10-23T08:00:49+02:00"}
BODIES = [
    ("POST", json.dumps(BODY)),
    ("POST", json.dumps({**BODY, "secr": "fca94b30"})),
    ("POST", '{"secr": "fca94b30", "zona": "3", "value": 120.50, "timestamp": "2025-10-23T08:00:49Z"}'),
    ("POST", '{"zona": "1", "prodotto_id": "1", "value": 9.08144'),
    ("POST", ""),
    ("GET", ""),
    ("POST", json.dumps({**BODY, "secr": 12345})),
]


def test_replay_removes_secret_and_tags_broken_bodies(spark):
    out = [r.payload for r in gw.replay_posts(_events(spark, BODIES)).orderBy("received_at").collect()]
    assert len(out) == 5
    assert json.loads(out[0]) == BODY
    assert json.loads(out[1]) == BODY and "fca94b30" not in out[1]
    assert json.loads(out[2]) == {"zona": "3", "value": 120.5, "timestamp": "2025-10-23T08:00:49Z"}
    assert "120.50" in out[2]
    assert json.loads(out[3]) == {"message": BODIES[3][1], "tags": ["_jsonparsefailure"]}
    assert json.loads(out[4]) == BODY and "12345" not in out[4]


def test_decoding_replay_equals_decoding_bodies(spark):
    events = _events(spark, BODIES)
    replayed = rd.decode_readings(gw.replayed_records(events))
    bodies = rd.decode_readings(events.filter(F.col("http.method") == "POST").filter(F.col("message") != "")
                                .select(F.lit(None).cast("int").alias("broker_partition"),
                                        F.lit(None).cast("bigint").alias("record_offset"),
                                        F.col("received_at").alias("broker_ts"),
                                        F.col("message").cast("binary").alias("payload")))
    cols = ["broker_ts", "ts", "zone_id", "device_id", "value", "power_w"]
    assert sorted(map(tuple, replayed.select(cols).collect()), key=str) == \
        sorted(map(tuple, bodies.select(cols).collect()), key=str)


def test_skip_causes(spark):
    got = {r.cause: r.n_events for r in gw.skip_causes(_events(spark, BODIES)).collect()}
    assert got == {"ok": 1, "secret_removed": 3, "not_json": 1, "empty_body": 1, "not_post": 1}


def test_only_whole_objects_are_forwarded_and_secrets_of_any_kind_go(spark):
    # made-up bodies and secrets for the test
    bodies = {
        '{"value": 5} junk': None, "{'value': 5}": None, '[{"value": 5}]': None,
        '{"value": 120.0, "secr": 77}': '{"value": 120.0}',
        '{"secr": true, "value": 1e-06}': '{"value": 1e-06}',
        '{"secr": {"k": ["}", 7]}, "value": 1.50}': ' "value": 1.50}',
        '{"extra": {"secr": "abc", "n": 1.50}, "value": 2}': '{"extra": { "n": 1.50}, "value": 2}',
        '{"b": {"\\u0073ecr": "S2"}, "value": 1.50}': '{"b": {}, "value": 1.50}',
        '{"value": 7, "b": [{"secr": [[[[[["S3", {"x": "}"}]]]]]]}]}': '{"value": 7, "b": [{}]}',
        '{"note": "\\"secr\\": 5, kept"}': '{"note": "\\"secr\\": 5, kept"}',
    }
    events = _events(spark, [("POST", body) for body in bodies])
    out = [r.payload for r in gw.replay_posts(events).orderBy("received_at").collect()]
    for payload, (body, left) in zip(out, bodies.items(), strict=True):
        if left is None:
            assert json.loads(payload) == {"message": body, "tags": ["_jsonparsefailure"]}
        else:
            assert payload.replace(" ", "").lstrip("{") == left.replace(" ", "").lstrip("{")
            json.loads(payload)
    causes = {r.cause: r.n_events for r in gw.skip_causes(events).collect()}
    assert causes["not_json"] == 3


def test_number_beyond_range_is_not_finite(spark):
    rows = spark.createDataFrame(
        [(0, 1, T, bytearray(b'{"zona":"1","prodotto_id":"1","value":1e400,"timestamp":"2025-10-23T08:00:49Z"}'))],
        "broker_partition int, record_offset bigint, broker_ts timestamp, payload binary")
    row = rd.with_rejection_reason(rd.decode_readings(rows)).first()
    assert (row.value, row.reason) == ("1e400", "non_finite_power")
