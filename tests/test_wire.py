"""Tests for reading and alert JSON serialization. Payloads are synthetic; many are deliberately malformed."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airwarden.analytics.topic_audit import profile_payload_fields
from airwarden.functions.times import epoch_micros, from_epoch_micros, utc_literal
from airwarden.operators import wire
from tests.builders import alert_json, at, reading_json, readings, records, table
from tests.comparison import assert_rows_equal

T = at(5)
NULL_READING = (None, None, None, None)
READING_COLUMNS = ["sensor_id", "ts", "temperature", "humidity"]
ALERT_COLUMNS = [
    "window_start",
    "window_end",
    "t_avg",
    "h_avg",
    "code",
    "message",
    "emitted_at",
]
ROUTED_ALERT_SCHEMA = """
    topic string, window_start timestamp_ntz, window_end timestamp_ntz,
    t_avg double, h_avg double, code string, message string
"""


def payload(sensor="1", time='"2024-01-01 00:00:05"', temperature="41", more=""):
    fields = f'"sensor_id":{sensor},"timestamp":{time},"temperature":{temperature},"humidity":20'
    return "{" + fields + more + "}"


def assert_decoded(spark, decode, columns, expected):
    decoded_df = decode(records(spark, expected)).select("record_offset", *columns)
    assert_rows_equal(
        decoded_df, [(offset, *row) for offset, row in enumerate(expected.values())]
    )


def assert_decoded_field(spark, field_name, expected):
    expected_rows = {text: (value, 20.0) for text, value in expected.items()}
    assert_decoded(spark, wire.decode_readings, [field_name, "humidity"], expected_rows)


def test_decoding_ignores_formatting_and_unknown_fields(spark):
    equivalent_payloads = [
        payload(),
        f" \n{payload()}\t\r\n",
        payload(more=',"probe":{"temperature":99,"sensor_id":[2]},"note":"}{,:\\""'),
        payload(more=f',"log":"{"é" * 30_000}"'),
        payload(more=',"Temperature":7'),
        payload(temperature="7", more=',"temperature":41'),
        payload().replace("humidity", "hum\\u0069dity"),
        json.dumps(dict(reversed(json.loads(payload()).items())), indent=1),
    ]
    expected = dict.fromkeys(equivalent_payloads, (1, T, 41.0, 20.0))
    assert_decoded(spark, wire.decode_readings, READING_COLUMNS, expected)


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    invalid_payloads = [
        None,
        "",
        " ",
        "not json",
        "null",
        "41",
        f"[{payload()}]",
        payload()[:-1],
        payload() + "x",
        payload() + payload(),
        payload() + ",null",
        payload() + ",null]",
        payload() + "]",
        payload().replace('"', "'"),
        payload(temperature="NaN"),
        payload(temperature="041"),
        payload(more=","),
        payload(time='"2024-01-01 00:00:05\n'),
        payload(more=',"note":"?"').encode().replace(b"?", b"\xff"),
    ]
    expected = {
        **dict.fromkeys(invalid_payloads, (*NULL_READING, False)),
        "{}": (*NULL_READING, True),
    }
    assert_decoded(spark, wire.decode_readings, [*READING_COLUMNS, "is_json"], expected)


def test_sensor_id_must_be_32_bit_integer(spark):
    valid = {"0": 0, "-7": -7, "2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        ["2147483648", "1" * 30, "1.5", '"1"', "true", "null", "[1]", '{"a":1}']
    )
    assert_decoded_field(
        spark, "sensor_id", {payload(sensor=k): v for k, v in (valid | invalid).items()}
    )


def test_metric_accepts_numbers_and_nan_or_infinity_strings(spark):
    valid = {"-0.25": -0.25, "4.1e1": 41.0, "1" + "0" * 25: 1e25}
    non_finite = {'"NaN"': math.nan, '"Infinity"': math.inf, '"-Infinity"': -math.inf}
    invalid = dict.fromkeys(
        ['"41"', '""', '"nan"', '"INF"', "false", "null", "[41]", '{"c":41}']
    )
    cases = valid | non_finite | invalid
    assert_decoded_field(
        spark, "temperature", {payload(temperature=k): v for k, v in cases.items()}
    )


def test_timestamp_accepts_only_supported_formats(spark):
    valid = {
        '"2024-01-01T00:00:05"': T,
        '"2024-01-01T00:00:05.25Z"': at(5.25),
        '"2024-01-01T00:00:05.123456789Z"': at(5.123456),
        '"2024-01-01T02:00:05+02:00"': T,
        '"2023-12-31T18:30:05.5-0530"': at(5.5),
        "1704067205": T,
        "-1": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        '"noon"',
        '"2024-01-01"',
        '"2024-02-30 00:00:05"',
        '"1704067205"',
        "1704067205.5",
    ]
    cases = valid | dict.fromkeys(
        [*invalid, "1704067205.0", "9" * 18, "9" * 40, "true", "{}"]
    )
    assert_decoded_field(
        spark, "ts", {payload(time=text): time for text, time in cases.items()}
    )


_timestamp_strategy = st.datetimes(datetime(1990, 1, 1), datetime(2090, 1, 1))
_json_value_strategy = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats(-1e9, 1e9)
    | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)
_payload_strategy = st.fixed_dictionaries(
    {
        "sensor_id": st.integers(1, 9999) | _json_value_strategy,
        "timestamp": _timestamp_strategy.map(
            lambda time: time.replace(tzinfo=UTC).isoformat()
        )
        | _timestamp_strategy.map(datetime.isoformat),
        "temperature": st.integers(25, 45) | _json_value_strategy,
        "humidity": st.floats(0, 100),
    },
    optional={"extra": _json_value_strategy},
)


@given(st.lists(_payload_strategy, min_size=30, max_size=40), st.booleans())
def test_decoding_matches_standard_library(spark, bodies, ensure_ascii):
    def to_expected_row(body):
        sensor_id = body["sensor_id"]
        temperature = body["temperature"]
        is_number = type(temperature) in (int, float)
        return (
            (
                sensor_id
                if type(sensor_id) is int and -(2**31) <= sensor_id < 2**31
                else None
            ),
            datetime.fromisoformat(body["timestamp"]).replace(tzinfo=None),
            (
                float(temperature)
                if is_number or temperature in ("NaN", "Infinity")
                else None
            ),
            body["humidity"],
        )

    expected = {
        json.dumps(body, ensure_ascii=ensure_ascii): to_expected_row(body)
        for body in bodies
    }
    assert_decoded(spark, wire.decode_readings, READING_COLUMNS, expected)


def test_reading_round_trip_loses_only_fractional_seconds(spark):
    rows = [
        (1, 5.999, 0.1 + 0.2, math.nan),
        (None, None, None, -math.inf),
        (2, -2e9, 1e-7, 1e300),
    ]
    encoded_df = wire.encode_readings(readings(spark, rows * 2))
    truncated_rows = [
        (s, None if t is None else at(math.floor(t)), *rest) for s, t, *rest in rows
    ]
    assert_rows_equal(
        wire.decode_readings(encoded_df).select(READING_COLUMNS), truncated_rows * 2
    )
    assert (
        len({uuid.UUID(row.record_key.decode()) for row in encoded_df.collect()}) == 6
    )


def test_alert_serializes_to_expected_bytes(spark):
    rows = [
        ("temperature_alerts", at(30), at(90), 45.0, 70.0, "104", "It's too hot"),
        ("humidity_alerts", at(90), at(150), None, 36.0, "101", "It's too dry"),
    ]
    encoded_df = wire.encode_alerts(
        table(spark, ROUTED_ALERT_SCHEMA, rows), utc_literal(datetime(2024, 1, 2))
    )
    hot_payload = (
        b'{"window":{"start":"2024-01-01T00:00:30","end":"2024-01-01T00:01:30"},"t_avg":45.0,'
        b'"h_avg":70.0,"code":"104","message":"It\'s too hot",'
        b'"timestamp":"2024-01-02T00:00:00.000Z"}'
    )
    dry_payload = (
        b'{"window":{"start":"2024-01-01T00:01:30","end":"2024-01-01T00:02:30"},"h_avg":36.0,'
        b'"code":"101","message":"It\'s too dry","timestamp":"2024-01-02T00:00:00.000Z"}'
    )
    expected = [
        ("temperature_alerts", None, hot_payload, at(30)),
        ("humidity_alerts", None, dry_payload, at(90)),
    ]
    assert_rows_equal(encoded_df, expected)


def test_window_timestamps_round_trip_outside_four_digit_years(spark):
    instants = [1_704_067_200_000 * 10**6, -70_000_000_000 * 10**6, 9 * 10**18]
    rows = [
        (micros, message) for micros in instants for message in ("plain", "not «plain»")
    ]
    time = from_epoch_micros(col("micros"))
    fields = {"topic": "t", "t_avg": 45.0, "h_avg": 50.0, "code": "104"}
    routed_df = table(spark, "micros bigint, message string", rows).withColumns(
        {
            "window_start": time,
            "window_end": time,
            **{k: lit(v) for k, v in fields.items()},
        }
    )
    decoded_df = wire.decode_alerts(wire.encode_alerts(routed_df))
    assert_rows_equal(
        decoded_df.select(epoch_micros(col("window_start")), "message"), rows
    )


@given(
    st.lists(
        st.tuples(st.floats(), st.none() | st.text(), st.none() | st.text()),
        min_size=20,
    )
)
def test_alert_round_trip_preserves_all_fields(spark, generated_cases):
    json_like_cases = [
        (1.0, "message", '"code":"x"'),
        (1.0, "}", None),
        (1.0, "", "t_avg: 5, }"),
    ]
    alerts = [
        (at(0), at(60), mean, 50.5, *texts)
        for mean, *texts in generated_cases + json_like_cases
    ]
    routed_df = table(spark, ROUTED_ALERT_SCHEMA, [("t", *alert) for alert in alerts])
    decoded_df = wire.decode_alerts(
        wire.encode_alerts(routed_df, utc_literal(at(70.125)))
    )
    assert_rows_equal(
        decoded_df.select(ALERT_COLUMNS), [(*alert, at(70.125)) for alert in alerts]
    )


def test_invalid_alert_fields_decode_to_null_independently(spark):
    valid_json = alert_json(at(0), "104", emitted_at=at(71))
    values = dict(
        zip(ALERT_COLUMNS, (at(0), at(60), 45.0, 50.0, "104", "check the room", at(71)))
    )
    null_cols_by_payload = {
        valid_json: [],
        valid_json.replace('"104"', "104"): ["code"],
        valid_json.replace("45.0", '"45"'): ["t_avg"],
        valid_json.replace("T00:01:00", "T25:01:00"): ["window_end"],
        json.dumps({**json.loads(valid_json), "window": [1]}): [
            "window_start",
            "window_end",
        ],
        valid_json[:-1]: ALERT_COLUMNS,
    }
    expected = {
        text: (values | dict.fromkeys(cols)).values()
        for text, cols in null_cols_by_payload.items()
    }
    assert_decoded(spark, wire.decode_alerts, ALERT_COLUMNS, expected)


def test_encoded_alert_includes_current_timestamp_and_headers(spark):
    routed_df = table(spark, ROUTED_ALERT_SCHEMA, [("t", at(0), at(60))])
    decoded_df = wire.decode_alerts(wire.encode_alerts(routed_df, site=lit(7)))
    row = decoded_df.select(
        "emitted_at", wire.header("site"), wire.header("other")
    ).first()
    assert abs(row.emitted_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    assert row[1:] == ("7", None)


def test_payload_profile_uses_last_value_of_each_top_level_field(spark):
    payloads = [
        reading_json(1, T, 41, 20),
        '{"temperature": 1, "temperature": "41", "a\\u0020b": null, "": {"x": 1}, "s": [true]}',
        '{"temperature": "tr',
    ]
    profile_df = profile_payload_fields(records(spark, payloads)).drop(
        "last_seen", "n_records"
    )
    numeric_fields = [
        (name, "number", True, at(0))
        for name in ("sensor_id", "temperature", "humidity")
    ]
    string_fields = [
        ("timestamp", "string", True, at(0)),
        ("temperature", "string", True, at(1)),
    ]
    unknown_fields = [
        (*field, False, at(1))
        for field in [("a b", "null"), ("", "object"), ("s", "array")]
    ]
    assert_rows_equal(profile_df, numeric_fields + string_fields + unknown_fields)
