"""Serialize readings and alerts to JSON topic records, and deserialize them.

All operations are projections, and all except `pack_readings` support both batch and streaming.
Decoders keep the input columns, and Spark prunes those that are not used.

Decoding dominates the cost of the alert job. Payloads in the canonical producer format therefore
take a fast path of substring extraction in generated code; the rest fall back to the JSON parser.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode_outer,
    get,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)

from airwarden.functions.json_fields import (
    UTC_TIME_PATTERN,
    extract_between,
    parse_number_field,
    parse_json_object,
    parse_string_field,
    parse_timestamp_field,
)
from airwarden.functions.times import format_timestamp, to_instant

READINGS_TOPIC = "climate_readings"

_READING_JSON_SCHEMA = """struct<
    sensor_id: int, timestamp: variant, temperature: double, humidity: double
>"""

_ALERT_JSON_SCHEMA = """struct<
    window: struct<start: variant, end: variant>, t_avg: double, h_avg: double,
    code: variant, message: variant, timestamp: variant
>"""

# Canonical formats: only the declared fields, in order and correctly typed, in unescaped ASCII.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?"
_TIME_PATTERN = f'"{UTC_TIME_PATTERN}"'
_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'
_CANONICAL_READING_PATTERN = (
    rf'\A\{{"sensor_id": ?[1-9]\d{{0,8}}, ?"timestamp": ?{_TIME_PATTERN}, ?'
    rf'"temperature": ?{_NUMBER_PATTERN}, ?"humidity": ?{_NUMBER_PATTERN}\}}\z'
)
_CANONICAL_ALERT_PATTERN = (
    rf'\A\{{"window":\{{"start":{_TIME_PATTERN},"end":{_TIME_PATTERN}\}},"t_avg":{_NUMBER_PATTERN},"h_avg":{_NUMBER_PATTERN},'
    rf'"code":{_STRING_PATTERN},(?:"message":{_STRING_PATTERN},)?"timestamp":{_TIME_PATTERN}\}}\z'
)

# Alert window bounds are written without a time zone, and emission times with milliseconds and Z.
_ALERT_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

_Fields = Mapping[str, Column]
_Decoder = Callable[[DataFrame], DataFrame]


def payload_text() -> Column:
    """Return a record's payload as a string."""
    return col("payload").cast("string")


def is_canonical_reading() -> Column:
    """Return whether a record's payload is a reading in the canonical format."""
    return payload_text().rlike(_CANONICAL_READING_PATTERN)


def decode_readings(records: DataFrame) -> DataFrame:
    """Add `sensor_id`, `ts`, `temperature`, `humidity` and `is_json` to reading records.

    Malformed payloads never fail the job or drop rows. A missing or mistyped value nulls only
    that field. If the payload is not a complete JSON object, `is_json` is false and the other
    four fields are null.
    """
    return _with_pushdown_barrier(records.transform(_build_reading_decoder()), "ts")


def encode_readings(
    readings: DataFrame, topic: str = READINGS_TOPIC, *extra_cols: Column
) -> DataFrame:
    """Encode readings as records for `topic` with random UUID keys, appending `extra_cols`.

    Random keys spread each sensor's records over all topic partitions, which avoids skew.
    """
    key = F.uuid().cast("binary")
    payload = _reading_json(col)
    return _build_reading_records(readings, topic, key, payload, *extra_cols)


def pack_readings(
    readings: DataFrame, topic: str = READINGS_TOPIC, *extra_cols: Column
) -> tuple[DataFrame, _Fields]:
    """Split `encode_readings` into two steps so a batch can be shuffled before serialization.

    Return records with a numeric ID as the key and a struct as the payload, along with the
    expressions that serialize those columns: the payload as JSON, and the key as a name-based
    UUID of the ID in a new random namespace.
    """
    payload = struct("sensor_id", "ts", "temperature", "humidity")
    packed = _build_reading_records(
        readings, topic, monotonically_increasing_id(), payload, *extra_cols
    )
    return packed, {
        "record_key": _named_uuid(uuid.uuid4(), col("record_key").cast("string")).cast(
            "binary"
        ),
        "payload": _reading_json(col("payload").getField),
    }


def _build_reading_records(
    readings: DataFrame, topic: str, key: Column, payload: Column, *extra_cols: Column
) -> DataFrame:
    return readings.select(
        lit(topic).alias("topic"),
        key.alias("record_key"),
        payload.alias("payload"),
        col("ts").alias("event_at"),
        *extra_cols,
    )


def _reading_json(get_field: Callable[[str], Column]) -> Column:
    body = struct(
        get_field("sensor_id").alias("sensor_id"),
        format_timestamp(get_field("ts")).alias("timestamp"),
        get_field("temperature").alias("temperature"),
        get_field("humidity").alias("humidity"),
    )
    return to_json(body).cast("binary")


def _named_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Compute `uuid.uuid3(namespace, name)` as a string column."""
    digest = md5(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("3"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )


def decode_alerts(records: DataFrame) -> DataFrame:
    """Add the seven alert JSON fields to alert records, with nulls for unparseable values.

    They are `window_start`, `window_end`, `t_avg`, `h_avg`, `code`, `message`, `emitted_at`.
    """
    return _with_pushdown_barrier(
        records.transform(_build_alert_decoder()), "window_start"
    )


def encode_alerts(
    alerts: DataFrame, emitted_at: Column | None = None, **headers: Column
) -> DataFrame:
    """Encode routed alerts as records with a null key and a JSON payload.

    Null fields are omitted. `emitted_at` defaults to the current time, which on a stream is the
    start of the micro-batch. `headers` are sent outside the payload, so consumers can ignore them.
    """
    emitted_ts = current_timestamp() if emitted_at is None else to_instant(emitted_at)
    bounds = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    body = struct(
        bounds.alias("window"),
        "t_avg",
        "h_avg",
        "code",
        "message",
        emitted_ts.alias("timestamp"),
    )
    columns = [
        col("topic"),
        lit(None).cast("binary").alias("record_key"),
        to_json(body, _ALERT_JSON_OPTIONS).cast("binary").alias("payload"),
        col("window_start").alias("event_at"),
    ]
    if headers:
        entries = [
            struct(
                lit(key).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for key, value in headers.items()
        ]
        columns.append(array(*entries).alias("headers"))
    return alerts.select(*columns)


def header(key: str) -> Column:
    """Return the record header named `key` as a string, or null if it is missing."""
    return get(F.filter("headers", lambda entry: entry["key"] == key), 0)["value"].cast(
        "string"
    )


def site_of(topic: str) -> Column:
    """Extract the site from a topic name of the form `<site>.<topic>`; null for other topics."""
    record_topic, suffix = col("topic"), f".{topic}"
    return when(
        record_topic.endswith(suffix),
        left(record_topic, length(record_topic) - len(suffix)),
    )


@cache
def _build_reading_decoder() -> _Decoder:
    text = payload_text()
    id_and_ts_text = substring_index(text, '",', 1)
    fast_path_fields = {
        "sensor_id": extract_between(id_and_ts_text, '"sensor_id":', ",").try_cast(
            "int"
        ),
        "ts": substring_index(id_and_ts_text, '"', -1).try_cast("timestamp_ntz"),
        "temperature": extract_between(text, '"temperature":', ",").try_cast("double"),
        "humidity": extract_between(text, '"humidity":', "}").try_cast("double"),
        "is_json": lit(True),
    }

    def parse_fields(body: Column) -> _Fields:
        return {
            "sensor_id": body["sensor_id"],
            "ts": parse_timestamp_field(body["timestamp"]),
            "temperature": parse_number_field(body, text, "temperature"),
            "humidity": parse_number_field(body, text, "humidity"),
            "is_json": body.isNotNull(),
        }

    return _build_decoder(
        is_canonical_reading(), fast_path_fields, _READING_JSON_SCHEMA, parse_fields
    )


@cache
def _build_alert_decoder() -> _Decoder:
    text = payload_text()
    window_text = substring_index(text, "}", 1)
    fast_path_fields = {
        "window_start": extract_between(window_text, '"start":"', '"').try_cast(
            "timestamp_ntz"
        ),
        "window_end": extract_between(window_text, '"end":"', '"').try_cast(
            "timestamp_ntz"
        ),
        "t_avg": extract_between(text, '"t_avg":', ",").try_cast("double"),
        "h_avg": extract_between(text, '"h_avg":', ",").try_cast("double"),
        "code": extract_between(text, '"code":"', '"'),
        "message": when(
            text.contains('"message":'), extract_between(text, '"message":"', '"')
        ),
        "emitted_at": extract_between(text, '"timestamp":"', '"').try_cast(
            "timestamp_ntz"
        ),
    }

    def parse_fields(body: Column) -> _Fields:
        return {
            "window_start": parse_timestamp_field(body["window"]["start"]),
            "window_end": parse_timestamp_field(body["window"]["end"]),
            "t_avg": parse_number_field(body, text, "t_avg"),
            "h_avg": parse_number_field(body, text, "h_avg"),
            "code": parse_string_field(body["code"]),
            "message": parse_string_field(body["message"]),
            "emitted_at": parse_timestamp_field(body["timestamp"]),
        }

    return _build_decoder(
        text.rlike(_CANONICAL_ALERT_PATTERN),
        fast_path_fields,
        _ALERT_JSON_SCHEMA,
        parse_fields,
    )


def _build_decoder(
    is_canonical: Column,
    fast_path_fields: _Fields,
    schema: str,
    parse_fields: Callable[[Column], _Fields],
) -> _Decoder:
    """Build a decoder that uses `fast_path_fields` for canonical payloads, else `parse_fields`."""

    def to_struct(body: Column) -> Column:
        return struct(
            *[field.alias(name) for name, field in parse_fields(body).items()]
        )

    fallback = when(is_canonical, None).otherwise(
        parse_json_object(payload_text(), schema, to_struct)
    )
    parsed = col("parsed")
    fields = {
        name: when(parsed.isNull(), field).otherwise(parsed[name])
        for name, field in fast_path_fields.items()
    }

    def decode(records: DataFrame) -> DataFrame:
        parsed_records = _with_pushdown_barrier(
            records.withColumn("parsed", fallback), "parsed"
        )
        return parsed_records.withColumns(fields).drop("parsed")

    return decode


def _with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Pass a column through a generator so that predicate pushdown does not recompute it."""
    return df.withColumn(col_name, explode_outer(array(col_name)))
