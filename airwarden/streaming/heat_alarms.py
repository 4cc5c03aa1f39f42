"""Per-sensor heat alarms, raised above one temperature threshold and cleared below a lower one.

This hysteresis keeps an alarm from flapping while the temperature hovers around the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from airwarden.functions.metrics import has, is_valid
from airwarden.functions.times import HOUR, seconds
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_block, with_running_aggregates
from airwarden.sources.stored import BatchTable
from airwarden.sources.tables import conform_to_schema
from airwarden.streaming.carry import (
    state_table,
    read_current_rows,
    start_with_state_table,
)
from airwarden.streaming.runs import StreamRun

HEAT_ALARM_SCHEMA = """
    sensor_id bigint, raised_at timestamp_ntz, cleared_at timestamp_ntz,
    n_points bigint, peak double
"""

LATE_POINT_SCHEMA = (
    "sensor_id bigint, ts timestamp_ntz, temperature double, batch_no bigint"
)

# A state row is an alarm, a point retained for the next micro-batch, both, or a late point.
_STATE_SCHEMA = f"""
    {HEAT_ALARM_SCHEMA}, ts timestamp_ntz, temperature double, weight bigint, trusted_ts timestamp_ntz,
    refused boolean
"""

_POINT_COLUMNS = ("sensor_id", "ts", "temperature", "weight", "trusted_ts")


@dataclass(frozen=True)
class Hysteresis:
    """Thresholds for raising and clearing an alarm; both comparisons are strict.

    A reading may arrive up to `lateness_s` behind its sensor's latest reading and still update
    the alarms, regardless of other sensors' clocks. Later arrivals are rejected but still stored.
    """

    raise_above: float = 40.0
    clear_below: float = 38.0
    lateness_s: int = HOUR

    def __post_init__(self) -> None:
        if self.clear_below > self.raise_above:
            raise ValueError("an alarm must clear below the temperature that raises it")


DEFAULT_HYSTERESIS = Hysteresis()


def heat_alarm_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the state table for `start_heat_alarms`. Read it with `read_heat_alarms`."""
    return state_table(spark, path, _STATE_SCHEMA)


def read_heat_alarms(table: BatchTable) -> DataFrame:
    """Return one `HEAT_ALARM_SCHEMA` row per alarm; `cleared_at` is null while it is active.

    `n_points` and `peak` cover the distinct event times from `raised_at` (inclusive) to
    `cleared_at` (exclusive). For readings that share a timestamp, the highest temperature is used.
    """
    return conform_to_schema(
        read_current_rows(table).filter(has("raised_at")), HEAT_ALARM_SCHEMA
    )


def read_late_points(table: BatchTable) -> DataFrame:
    """Return the points rejected as late, in `LATE_POINT_SCHEMA`, for a batch job to backfill."""
    return conform_to_schema(
        read_current_rows(table).filter("refused"), LATE_POINT_SCHEMA
    )


def start_heat_alarms(
    readings: DataFrame,
    table: BatchTable,
    run: StreamRun,
    limits: Hysteresis = DEFAULT_HYSTERESIS,
    arrival: str = "received_at",
) -> StreamingQuery:
    """Monitor each sensor's valid temperatures and maintain its alarms in `table`.

    A reading is evaluated at its event time, but that time is capped at `arrival` for the sensor's
    watermark. A fast clock therefore never makes readings late, even if many devices share an ID.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sensor_id", "ts").agg(
            F.max("temperature").alias("temperature"),
            lit(1).alias("weight"),
            F.max(least("ts", arrival)).alias("trusted_ts"),
        )

    def update_state(state: DataFrame, new_points: DataFrame) -> DataFrame:
        old_points = state.filter(has("ts")).select(
            *_POINT_COLUMNS, lit(True).alias("is_carried")
        )
        all_points = old_points.union(new_points.select(*_POINT_COLUMNS, lit(False)))
        deduplicated = (
            _with_lateness_flags(all_points, limits.lateness_s)
            .groupBy("sensor_id", "ts", "weight", "refused", "is_final")
            .agg(
                F.max("temperature").alias("temperature"),
                F.max("trusted_ts").alias("trusted_ts"),
            )
        )
        is_late = col("refused")
        retained_points = deduplicated.filter(is_late | ~col("is_final")).withColumn(
            "settled", is_late
        )
        alarms = _detect_alarms(
            with_block(deduplicated.filter(~is_late), all_points, ["sensor_id"], "ts"),
            limits,
        )
        return alarms.unionByName(retained_points, allowMissingColumns=True)

    valid_readings = readings.filter(has("sensor_id", "ts") & is_valid("temperature"))
    temperatures = valid_readings.select("sensor_id", "ts", "temperature", arrival)
    return start_with_state_table(
        temperatures, table, aggregate_batch, update_state, run
    )


def _with_lateness_flags(points: DataFrame, lateness_s: int) -> DataFrame:
    """Add the flags `refused` (arrived too late) and `is_final` (no new point can precede it)."""
    ts = col("ts")
    trusted_ts = col("trusted_ts")
    is_carried = col("is_carried")
    watermarks = points.groupBy("sensor_id").agg(
        (F.max(when(is_carried, trusted_ts)) - seconds(lateness_s)).alias(
            "old_horizon"
        ),
        (F.max(trusted_ts) - seconds(lateness_s)).alias("horizon"),
    )
    flags = {
        "refused": ~is_carried & coalesce(ts < col("old_horizon"), lit(False)),
        "is_final": ts < col("horizon"),
    }
    return lookup_join(points, watermarks, ["sensor_id"]).withColumns(flags)


def _detect_alarms(points: DataFrame, limits: Hysteresis) -> DataFrame:
    """Detect the alarms in `points`. Each unfinalized alarm also summarizes its final points.

    An alarm is active just before a point if the last hot point is more recent than the last cool
    one, and all points of an alarm share that last cool point. The summary is a single point with
    the raise time, the peak and a weight, so it raises the same alarm in the next micro-batch.
    """
    ts = col("ts")
    temperature = col("temperature")
    is_final = col("is_final")
    is_hot = temperature > limits.raise_above
    is_cool = temperature < limits.clear_below
    annotated_points = with_running_aggregates(
        points,
        ["sensor_id"],
        "ts",
        col("block"),
        F.max,
        last_hot=when(is_hot, ts),
        last_cool=when(is_cool, ts),
    )
    was_active = col("last_hot") == greatest("last_hot", "last_cool")
    by_alarm = annotated_points.filter(is_hot | was_active).groupBy(
        "sensor_id", "last_cool"
    )
    return by_alarm.agg(
        F.min(ts).alias("raised_at"),
        F.max(when(is_cool, ts)).alias("cleared_at"),
        F.sum(when(~is_cool, col("weight"))).alias("n_points"),
        F.max(temperature).alias("peak"),
        F.max(is_cool & is_final).alias("settled"),
        F.min(when(is_final, ts)).alias("ts"),
        F.max(when(is_final, temperature)).alias("temperature"),
        F.sum(when(is_final, col("weight"))).alias("weight"),
    ).drop("last_cool")
