"""UTC time arithmetic that gives the same result under any session time zone.

Timestamps are `timestamp_ntz` values in UTC. Casts, `date_trunc` and `date_format` would
interpret them in the session time zone, so use these helpers instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    unix_micros,
    window,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR

# Given a pattern, Spark changes a timestamp's type and preserves its microsecond value.
# Without one it casts, which applies the session time zone and is far slower.
_UNUSED_PATTERN = "yyyy"


def utc_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a naive datetime in UTC."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def seconds(count: int) -> Column:
    """Create an interval literal of `count` seconds."""
    return expr(f"INTERVAL '{int(count)}' SECOND")


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def to_instant(ts: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only type that watermarks accept."""
    return to_timestamp_ltz(ts, lit(_UNUSED_PATTERN))


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`; the inverse of `to_instant`."""
    return to_timestamp_ntz(instant, lit(_UNUSED_PATTERN))


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since 1970-01-01 UTC."""
    return unix_micros(to_instant(ts))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC `timestamp_ntz`; the inverse of `epoch_micros`."""
    return from_instant(timestamp_micros(micros))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return epoch_micros(end) - epoch_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def floor_time(ts: Column | str, step_s: int) -> Column:
    """Round a timestamp down to a multiple of `step_s` seconds since the epoch.

    This is a tumbling window's start, which costs two integer operations. As with any
    window, rows with a null timestamp are dropped, and a projection can use only one step size.
    """
    return window(ts, f"{step_s} seconds")["start"]


def period_number(ts_col: str, period_s: int) -> Column:
    """Return the index, from the epoch, of the `period_s`-second period containing `ts_col`."""
    return floor_div(epoch_micros(col(ts_col)), period_s * MICROS_PER_SECOND)


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)
