"""Generate a small synthetic test dataset with a high rate of edge cases.

The data is heavily skewed toward one sensor, one building, one partition and one alert topic.
Bursts, stuck-value runs and episodes span processing block boundaries.
Values are multiples of 1/8, so that sums are exact and means can exactly equal a threshold.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import RULE_HEADER, alert_json, reading_json

_ARCHIVE_START = datetime(2025, 3, 3)
_TOPIC_START = datetime(2025, 3, 6, 1)
_HOT_SENSOR_ID = 1000
_SENSOR_IDS = [*range(1, 15), -3, 2**40]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    999.0,
    -0.0,
    0.0,
    100.0,
    300.0,
]

_TIME = pa.timestamp("us")
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_RECORD_COLUMNS = {
    "topic": _TEXT,
    "partition_id": _LONG,
    "record_offset": _LONG,
    "appended_at": _TIME,
    "record_key": pa.binary(),
    "payload": pa.binary(),
}
_TABLE_COLUMNS = {
    "readings": {
        "sensor_id": _LONG,
        "ts": _TIME,
        "temperature": _DOUBLE,
        "humidity": _DOUBLE,
        "received_at": _TIME,
    },
    "reading_records": _RECORD_COLUMNS,
    "alert_records": _RECORD_COLUMNS,
    "alert_rules": dict(
        zip(RULE_HEADER.split(","), [_LONG, *[_DOUBLE] * 4, _TEXT, _TEXT])
    ),
    "rule_files": {"revision_id": _LONG, "saved_at": _TIME, "csv_text": _TEXT},
    "sensors": {
        "sensor_id": _LONG,
        "building_id": _LONG,
        "floor_no": pa.int32(),
        "place": _TEXT,
    },
}

_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b"probe warming up",
    b"\xff\xfe{",
]

_RULES = [
    (1, 0, 40, -999, -999, "101", "dry"),
    (1, 0, 40, -999, -999, "101", "dry"),
    (2, 30, 45, None, None, "101", None),
    (3, 60, math.inf, -999, -999, "102", 'wet, "very"'),
    (4, -999, -999, -math.inf, 30, "103", "холодно"),
    (5, 55, 70, 40, 300, "104", "hot or damp"),
    (6, -999, -999, 35, math.nan, "104", "a bound that is no number"),
    (7, math.nan, 50, 41, -999, "102", "inverted"),
    (8, -999, -999, -999, 28, "0103", "a lone sentinel"),
    (9, 45, 55, 200, 2000, "h7", "beyond every band"),
    (None, 45, 55, None, 50, None, "no code"),
    (None, None, None, None, None, None, None),
]

_RULE_FILES = [
    (
        9,
        datetime(2025, 3, 3, 6),
        f"{RULE_HEADER}\n1,0,45,-999,-999,101,dry\n2,,,-300,33,103,cold",
    ),
    (
        4,
        datetime(2025, 3, 3, 18),
        f'\r\n{RULE_HEADER}\r\n\r\n1,0,4O,,,101,"a, b"\r\n2,,,36,99,104',
    ),
    (
        5,
        datetime(2025, 3, 3, 18),
        f"{RULE_HEADER}\n3,55,99,,,102, wet ,extra\n3,55,99,,,102, wet ",
    ),
    (6, datetime(2025, 3, 4), ""),
    (
        7,
        datetime(2025, 3, 4, 6),
        "1,0,99,,,101,no header\n99999999999,0,50,,,H7,書庫\n,,,,,,\n",
    ),
    (8, datetime(2025, 3, 4, 12), f"{RULE_HEADER}\n"),
    (
        2,
        datetime(2025, 3, 5),
        f'{RULE_HEADER}\n1,0,48,30,34,101,"say ""dry"""\n2,,,3.5e1,99,104,',
    ),
    (3, datetime(2025, 3, 5), f"{RULE_HEADER}\n1,52,99,,,102,wet\n1,52,99,,,102,wet\n"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all six tables to `output_dir`. The rows are deterministic for a given `seed`."""
    rng = random.Random(seed)
    sensor_rows = [
        (i, [1, 1, 1, 2, None][i % 5], [0, -1, None][i % 3], "room")
        for i in range(-3, 13)
    ]
    tables = {
        "readings": list(_generate_archived_readings(rng)),
        "reading_records": _assign_partitions_and_offsets(
            rng, _generate_reading_messages(rng)
        ),
        "alert_records": _assign_partitions_and_offsets(
            rng, _generate_alert_messages(rng)
        ),
        "alert_rules": list(_RULES),
        "rule_files": list(_RULE_FILES),
        "sensors": [*sensor_rows, (_HOT_SENSOR_ID, 2, 0, None)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        _write(output_dir, name, rows)


def write_empty_tables(output_dir: Path) -> None:
    """Write all tables with no rows, as in a new deployment."""
    for name in _TABLE_COLUMNS:
        _write(output_dir, name, [])


def _write(output_dir: Path, name: str, rows: list[tuple]) -> None:
    columns = _TABLE_COLUMNS[name]
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, output_dir / f"{name}.parquet")


def _add_seconds(ts: datetime, seconds: float) -> datetime:
    return ts + timedelta(seconds=seconds)


def _random_measurement(
    rng: random.Random, mean: float, stddev: float, edge_case_rate: float = 0.03
):
    if rng.random() < edge_case_rate:
        return rng.choice(_EDGE_CASE_VALUES)
    return round(rng.gauss(mean, stddev) * 8) / 8


def _generate_timestamps(
    rng: random.Random, start: datetime, duration_s: int, gaps: list
) -> Iterator[datetime]:
    ts = start
    while ts < _add_seconds(start, duration_s):
        yield ts
        ts = _add_seconds(ts, rng.choice(gaps))


def _generate_archived_readings(rng: random.Random) -> Iterator[tuple]:
    gaps = [0, 300, 300, 600, 600, 900, 901, 1234.5, 1800, 1801, 3600]
    for sensor_id in _SENSOR_IDS:
        for ts in _generate_timestamps(rng, _ARCHIVE_START, 72 * 3600, gaps):
            hours = (ts - _ARCHIVE_START) / timedelta(hours=1)
            mean_temp = (
                33 + sensor_id % 4 + 7 * math.sin(hours / 24 * math.tau + sensor_id % 2)
            )
            edge_case_rate = 0.05 if sensor_id % 4 == 0 else 0
            values = _random_measurement(
                rng, mean_temp, 0.5, edge_case_rate
            ), _random_measurement(rng, 35 + sensor_id % 7 * 5, 6)
            if sensor_id == 5 and 9 < hours < 31:
                values = 41.0, 60.0
            lag = rng.choice([0, 0.0005, 1, 10, 10.001, 45, -10, 3600]) - 7200 * (
                sensor_id == 6
            )
            yield sensor_id, ts, *values, _add_seconds(ts, lag)
    for boundary_hours in (6, 24, 48):
        start = _add_seconds(_ARCHIVE_START, boundary_hours * 3600 - 300)
        for ts in _generate_timestamps(rng, start, 600, [0, 0.000001, 0.25, 1, 2]):
            values = _random_measurement(rng, 39, 2, 0.01), _random_measurement(
                rng, 60, 5, 0.01
            )
            yield _HOT_SENSOR_ID, ts, *values, _add_seconds(ts, 2)
    noon = _add_seconds(_ARCHIVE_START, 12 * 3600)
    yield from [(2, noon, 55.0, 40.0, noon)] * 200
    for ts in (None, noon, datetime(2000, 1, 1), datetime(2036, 2, 7)):
        yield from [(None, ts, 30.0, None, noon), (3, ts, math.nan, 20.0, noon)] * 2


def _generate_reading_messages(rng: random.Random) -> Iterator[tuple]:
    for sensor_id in [*_SENSOR_IDS, None, _HOT_SENSOR_ID]:
        gaps = [0, 2, 2, 30, 60, 61] + (
            [] if sensor_id == _HOT_SENSOR_ID else [300, 1800, 1801]
        )
        for ts in _generate_timestamps(rng, _TOPIC_START, 5 * 3600, gaps):
            text = reading_json(
                sensor_id,
                ts,
                _random_measurement(rng, 35, 6),
                _random_measurement(rng, 50, 12),
            )
            key = rng.choice([None, b"reused", *[rng.randbytes(8).hex().encode()] * 20])
            payload = _maybe_mutate_payload(rng, text, ts)
            for _ in range(rng.choice([1] * 20 + [2, 3])):
                delay = rng.choice([0, 0, 0, 1, 1.5, 12, 45, 80, 400, 8000])
                yield "climate_readings", _add_seconds(ts, delay), key, payload
    noon = _add_seconds(_ARCHIVE_START, 12 * 3600)
    for ts in (noon, datetime(2000, 1, 1)):
        payload = reading_json(2, ts, 20.0, math.nan).encode()
        yield from [("old_readings", _TOPIC_START, b"stuck", payload)] * 100


def _generate_alert_messages(rng: random.Random) -> Iterator[tuple]:
    codes_by_topic = {
        "temperature_alerts": ["103", "104", "h7"],
        "humidity_alerts": ["101", "H7", None],
    }
    for site_prefix in ["busy."] * 4 + ["a.b.", "Zürich.", ".", ""]:
        for base_topic, codes in codes_by_topic.items():
            start = _add_seconds(_ARCHIVE_START, -1500)
            for ts in _generate_timestamps(
                rng, start, 3000, [0, 0, 1, 30, 30, 30, 30, 59, 60, 300]
            ):
                emitted_at = _add_seconds(
                    ts, rng.choice([59.9995, 70.25, 72, 120, 120.001, 4000])
                )
                code = rng.choice([codes[0]] * 5 + codes)
                means = _random_measurement(rng, 35, 6, 0.1), _random_measurement(
                    rng, 50, 12, 0.1
                )
                text = alert_json(
                    ts, code, *means, rng.choice([emitted_at] * 9 + [None])
                )
                yield site_prefix + base_topic, emitted_at, None, _maybe_mutate_payload(
                    rng, text, emitted_at
                )


def _maybe_mutate_payload(rng: random.Random, text: str, ts: datetime) -> bytes | None:
    """Encode the payload, reformatting, extending or corrupting it 20% of the time."""
    if rng.random() < 0.8:
        return text.encode()
    body = json.loads(text)
    variants = [
        json.dumps(dict(reversed(body.items())), indent=2),
        json.dumps(
            {**body, "timestamp": (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)}
        ),
        json.dumps(
            {**body, "timestamp": _add_seconds(ts, 19800).isoformat() + "+05:30"}
        ),
        json.dumps({**body, "timestamp": _add_seconds(ts, 0.125).isoformat() + "Z"}),
        json.dumps(
            {**body, "timestamp": "noon", "Température": None}, ensure_ascii=False
        ),
        json.dumps({**body, "temperature": "41", "t_avg": "41", "message": 'a "b" ü'}),
        json.dumps({**body, "probe": {"temperature": 99}, "tags": [True], "code": 104}),
        text[: len(text) // 2],
        text + " and more",
    ]
    return rng.choice(
        [variant.encode() for variant in variants] * 2 + _MALFORMED_PAYLOADS
    )


def _assign_partitions_and_offsets(
    rng: random.Random, messages: Iterator[tuple]
) -> list[tuple]:
    """Assign partitions and offsets to messages in arrival order, with occasional offset gaps."""
    last_offset = {}
    records = []
    for topic, appended_at, key, payload in sorted(
        messages, key=lambda message: message[1]
    ):
        topic_partition = topic, rng.choice([0, 0, 0, 1, 2])
        step = rng.choice([1] * 60 + [2, 7, 300_000])
        last_offset[topic_partition] = (
            last_offset.get(topic_partition, 2**18 - 50) + step
        )
        records.append(
            (*topic_partition, last_offset[topic_partition], appended_at, key, payload)
        )
    return records
