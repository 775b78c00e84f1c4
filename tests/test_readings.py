"""Decoding broker records and setting bad readings aside."""

from __future__ import annotations

import datetime as dt

import pytest

from plugwatch.operators import readings as rd
from plugwatch.operators.state_logs import is_json_object
from tests.builders import UTC, records, reading


def _decode(spark, payloads):
    rows = rd.decode_readings(records(spark, payloads)).orderBy("record_offset").collect()
    return rows


def test_typed_fields_and_offsets(spark):
    [r] = _decode(spark, [reading("1", "2", 120.5, "2025-10-20T22:00:01.123456+01:00")])
    assert (r.zone_id, r.device_id, r.value, r.power_w) == ("1", "2", "120.5", 120.5)
    assert r.ts == dt.datetime(2025, 10, 20, 21, 0, 1, 123456)


@pytest.mark.parametrize("text, expected", [
    ("2025-10-20T22:00:01+01:00", dt.datetime(2025, 10, 20, 21, 0, 1)),
    ("2025-10-20T21:00:01Z", dt.datetime(2025, 10, 20, 21, 0, 1)),
    ("2025-10-20T21:00:01.5", dt.datetime(2025, 10, 20, 21, 0, 1, 500000)),
    ("2025-10-26T02:30:00+02:00", dt.datetime(2025, 10, 26, 0, 30)),
    ("2025-10-26T02:30:00+01:00", dt.datetime(2025, 10, 26, 1, 30)),
    ("20/10/2025 21:00:01", None),
    ("2025-10-20 21:00:01", None),
    ("2025-13-40T21:00:01Z", None),
    (None, None),
])
def test_timestamp_forms(spark, text, expected):
    [r] = _decode(spark, [reading("1", "1", 5, text)])
    assert r.ts == expected
    assert r.power_w == 5.0


@pytest.mark.parametrize("value, text, power", [
    (214.38639, "214.38639", 214.38639),
    (-0.000755, "-0.000755", -0.000755),
    (1e-06, "1e-06", 1e-06),
    (124, "124", 124.0),
    (-1, "-1", -1.0),
    ("337.2", "337.2", 337.2),
    ("NaN", "NaN", "nan"),
    ("abc", "abc", None),
    ("", "", None),
    (None, None, None),
])
def test_value_text_as_written(spark, value, text, power):
    [r] = _decode(spark, [reading("1", "1", value, "2025-10-20T21:00:01Z")])
    assert r.value == text
    if power == "nan":
        assert r.power_w != r.power_w
    else:
        assert r.power_w == power


def test_value_text_of_the_outermost_member(spark):
    rows = _decode(spark, ['{"extra":{"value":1.50},"value":1.5}', '{"value":2.50,"extra":{"value":2.5}}',
                           '{"extra":[{"value":3.50}]}', '{"message":"{\\"value\\": 4.50}","value":4.5}'])
    assert [r.value for r in rows] == ["1.5", "2.50", None, "4.5"]


def test_ids_as_numbers_and_missing_zone(spark):
    body = {"prodotto_id": 3, "value": 1, "timestamp": "2025-10-20T21:00:01Z"}
    [numeric, missing] = _decode(spark, [reading(4, 3, 1, "2025-10-20T21:00:01Z"),
                                         {"message": "x", **body}])
    assert (numeric.zone_id, numeric.device_id) == ("4", "3")
    assert (missing.zone_id, missing.device_id) == (None, "3")


def test_unparsable_payloads_give_nulls(spark):
    # made-up broken payloads for the test
    rows = _decode(spark, ['{"message": "{\\"zona\\": 1", "tags": ["_jsonparsefailure"]}',
                           "not json at all", "[1, 2]", '{"zona": "1", "value": 5,'])
    for r in rows:
        assert (r.ts, r.zone_id, r.device_id, r.value, r.power_w) == (None,) * 5


def test_embedded_message_is_not_read(spark):
    payload = {"message": '{"zona": "9", "value": 999}', "zona": "1", "prodotto_id": "1",
               "value": 5, "timestamp": "2025-10-20T21:00:01Z", "note": "long ñ text " * 50}
    [r] = _decode(spark, [payload])
    assert (r.zone_id, r.value) == ("1", "5")


def test_rejection_reasons(spark):
    payloads = [
        "garbage",
        reading("1", "1", 5, "bad time"),
        reading("1", "1", "abc", "2025-10-20T21:00:01Z"),
        reading("1", "1", "NaN", "2025-10-20T21:00:01Z"),
        reading("1", "1", "1e400", "2025-10-20T21:00:01Z"),
        reading(None, None, -1, "2025-10-20T21:00:01Z"),
        reading("1", "1", -2.5, "2025-10-20T21:00:01Z"),
    ]
    checked = rd.with_rejection_reason(rd.decode_readings(records(spark, payloads)))
    reasons = [r.reason for r in checked.orderBy("record_offset").collect()]
    assert reasons == ["bad_payload", "no_time", "no_power", "non_finite_power",
                       "non_finite_power", None, None]
    assert rd.valid_readings(rd.decode_readings(records(spark, payloads))).count() == 2


def test_numeric_value_filter(spark):
    values = ["120", "120.5", "0", "-1", "1e-06", "NaN", "", None, " 5", "5."]
    payloads = [reading("1", "1", v, "2025-10-20T21:00:01Z") for v in values]
    kept = rd.keep_numeric_values(rd.decode_readings(records(spark, payloads)))
    assert sorted(r.value for r in kept.collect()) == ["0", "120", "120.5"]


def test_wire_payload_round_trip(spark):
    payloads = [reading("1", "2", 120.5, "2025-10-20T22:00:01.123456+01:00"),
                reading(None, "7", -0.000755, "2025-10-26T02:30:00+02:00"),
                reading("3", None, 0, "2025-10-20T21:00:01Z")]
    valid = rd.valid_readings(rd.decode_readings(records(spark, payloads)))
    wire = rd.wire_payload(valid).withColumnRenamed("payload", "text")
    again = rd.decode_readings(wire.selectExpr(
        "record_offset", "broker_partition", "'t' AS topic", "CAST(NULL AS BINARY) AS record_key",
        "CAST(text AS BINARY) AS payload", "CAST(NULL AS TIMESTAMP) AS broker_ts"))
    first = {(r.record_offset): (r.ts, r.zone_id, r.device_id, r.power_w) for r in valid.collect()}
    second = {(r.record_offset): (r.ts, r.zone_id, r.device_id, r.power_w) for r in again.collect()}
    assert first == second and len(first) == 3


def test_decoded_filter_does_not_reparse(spark):
    plan = rd.valid_readings(rd.decode_readings(records(spark, ["{}"])))._jdf \
        .queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_instants_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        [r] = rd.decode_readings(records(spark, [reading("1", "1", 5, "2025-10-20T21:00:01")])) \
            .selectExpr("unix_micros(ts) AS us").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.us == int(dt.datetime(2025, 10, 20, 21, 0, 1, tzinfo=UTC).timestamp()) * 1_000_000


def test_only_whole_json_objects_are_read(spark):
    good = '{"zona": "1", "prodotto_id": "2", "value": "5", "timestamp": "2025-10-20T12:00:00Z"}'
    texts = [good, good + " junk", good.replace('"', "'"), good + "," + good, f"[{good}]", "null", "", "{}"]
    got = [r.zone_id for r in rd.decode_readings(records(spark, texts)).orderBy("record_offset").collect()]
    assert got == ["1"] + [None] * 7
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r[0] for r in lines.select(is_json_object(lines.line)).collect()] == [True] + [False] * 6 + [True]
