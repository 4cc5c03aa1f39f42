"""Strict, field-by-field parsing of JSON payloads.

By default, `from_json` accepts single quotes, ignores anything after the first object and
keeps the leading fields of a truncated payload. Here a payload parses to null unless it is
exactly one complete UTF-8 JSON object, and an invalid field becomes null without affecting others.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    left,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from airwarden.functions.times import MICROS_PER_SECOND, from_epoch_micros, from_instant

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# String encodings of the numbers that JSON cannot represent.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

# ISO 8601 years over four digits are signed. They occur when epoch millis are read as seconds.
_DATE = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
UTC_TIME_PATTERN = rf"{_DATE}(?: {_TIME_OF_DAY}|T{_TIME_OF_DAY}(?:\.\d+)?Z?)"
_UTC_TIME = rf"\A{UTC_TIME_PATTERN}\z"
_OFFSET_TIME = rf"\A{_DATE}T{_TIME_OF_DAY}(?:\.\d+)?[+-]\d\d(?::?\d\d)?\z"

# Epoch seconds beyond this overflow a 64-bit microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(
    text: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse `text` once with `schema` and pass `extract` the object, or null if it is malformed.

    The text is parsed as the first element of a two-element array. The parser reaches the second
    only if the object is complete and nothing follows it. Because the parser recovers from some
    syntax errors, and the text could close the array itself, `[text]` must also have length 1.
    """

    def wrap_in_array(suffix: str) -> Column:
        return concat(lit("["), try_validate_utf8(text), lit(suffix))

    def get_first_if_complete(items: Column) -> Column:
        is_complete = (size(items) == 2) & (json_array_length(wrap_in_array("]")) == 1)
        return when(is_complete, get(items, 0))

    parsed = array(
        from_json(wrap_in_array(",null]"), f"array<{schema}>", _STRICT_JSON_OPTIONS)
    )
    return transform(transform(parsed, get_first_if_complete), extract)[0]


def extract_between(text: Column, prefix: str, suffix: str) -> Column:
    """Extract the substring between `prefix` and the next `suffix` from text of a known format."""
    return substring_index(substring_index(text, prefix, -1), suffix, 1)


def parse_number_field(body: Column, text: Column, field_name: str) -> Column:
    """Return the double field `field_name` of `body`, also accepting quoted NaN and infinities.

    Those strings are rare, so they are recovered by reparsing `text`, the raw JSON of `body`.
    """
    raw_value = from_json(text, f"{field_name} string", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    non_finite = when(raw_value.isin(*_NON_FINITE_LITERALS), raw_value.cast("double"))
    return when(body.isNotNull(), coalesce(body[field_name], non_finite))


def parse_string_field(field: Column) -> Column:
    """Return the value of a variant field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def parse_timestamp_field(field: Column) -> Column:
    """Parse a variant field as a UTC timestamp, returning null if it is invalid.

    Supported formats are `yyyy-MM-dd HH:mm:ss`, ISO 8601 with `T` and optional fraction and zone,
    and unquoted integer epoch seconds.
    """
    text = field.try_cast("string")
    epoch_seconds = text.try_cast("bigint")
    is_epoch = (schema_of_variant(field) == "BIGINT") & epoch_seconds.between(
        -_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS
    )
    return (
        when(text.rlike(_UTC_TIME), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_OFFSET_TIME), from_instant(text.try_cast("timestamp_ltz")))
        .when(is_epoch, from_epoch_micros(epoch_seconds * MICROS_PER_SECOND))
    )


def extract_field_types(text: Column) -> Column:
    """Return each top-level field's `field_name` and `json_kind`, keeping order and duplicates.

    Parsing into strings makes `41` and `"41"` indistinguishable, so every JSON string is first
    prefixed with `s`. The result is null unless `text` is exactly one complete object.
    """

    def describe_field(entry: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_kind"))

    tagged = regexp_replace(try_validate_utf8(text), _STRING_TOKEN, '"s$1"')
    return parse_json_object(
        tagged,
        "map<string, string>",
        lambda body: transform(map_entries(body), describe_field),
    )
