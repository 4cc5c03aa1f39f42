"""Per-sensor time series analytics: resampling, smoothing and time-weighted aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
)

from airwarden.functions.metrics import (
    MEAN_COLUMN_BY_METRIC,
    METRICS,
    has,
    is_valid,
    valid,
)
from airwarden.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from airwarden.operators.ordered import with_block, with_running_aggregates
from airwarden.operators.rules import match_codes
from airwarden.operators.smoothing import with_ewma
from airwarden.sources.storage import snapshot


def resample(
    readings: DataFrame, step_s: int = 300, max_gap_s: int = 1800
) -> DataFrame:
    """Resample each sensor's valid values at multiples of `step_s` using linear interpolation.

    Each metric is interpolated independently. Gaps longer than `max_gap_s` are not filled, and
    there is no extrapolation beyond a sensor's first or last value.
    """
    step = step_s * MICROS_PER_SECOND
    max_gap = max_gap_s * MICROS_PER_SECOND
    slot = col("slot")
    next_slot = col("next_slot")
    grid_time = col("tick")
    sensor_window = Window.partitionBy("sensor_id")
    ffill_window = sensor_window.orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)
    bfill_window = sensor_window.orderBy(slot.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbours = {"next_slot": F.min(slot).over(bfill_window)}
    for name in (*METRICS, *[f"{metric}_at" for metric in METRICS]):
        neighbours[f"before_{name}"] = last(f"last_{name}", ignorenulls=True).over(
            ffill_window
        )
        neighbours[f"after_{name}"] = last(f"first_{name}", ignorenulls=True).over(
            bfill_window
        )

    # Each slot emits its own grid time and those of the empty slots after it, avoiding duplicates.
    last_grid_time = when(
        next_slot - slot <= max_gap + step, next_slot - step
    ).otherwise(slot)

    def interpolate(metric: str) -> Column:
        prev_value = col(f"before_{metric}")
        next_value = col(f"after_{metric}")
        elapsed = grid_time - col(f"before_{metric}_at")
        gap = col(f"after_{metric}_at") - col(f"before_{metric}_at")
        interpolated = prev_value + (next_value - prev_value) * elapsed / gap
        return (
            when(elapsed == 0, prev_value)
            .when(gap <= max_gap, interpolated)
            .alias(metric)
        )

    return (
        _get_slot_endpoints(readings, step)
        .withColumns(neighbours)
        .withColumn("tick", explode(sequence(slot, last_grid_time, lit(step))))
        .withColumn("grid_time", from_epoch_micros(grid_time))
        .select("sensor_id", "grid_time", *map(interpolate, METRICS))
        .filter(coalesce(*METRICS).isNotNull())
    )


def _get_slot_endpoints(readings: DataFrame, step_micros: int) -> DataFrame:
    """Return each metric's first and last point per grid interval; `slot` is the interval's end.

    Interpolation only needs these points, so even high-volume sensors have one row per slot.
    """
    points = (
        readings.filter(
            has("sensor_id", "ts") & (is_valid("temperature") | is_valid("humidity"))
        )
        .groupBy("sensor_id", epoch_micros(col("ts")).alias("micros"))
        .agg(*[avg(valid(metric)).alias(metric) for metric in METRICS])
    )
    micros = col("micros")
    endpoint_aggs = []
    for metric in METRICS:
        observed_at = when(has(metric), micros)
        for endpoint, time_agg, value_agg in (
            ("first", F.min, min_by),
            ("last", F.max, max_by),
        ):
            endpoint_aggs.append(time_agg(observed_at).alias(f"{endpoint}_{metric}_at"))
            endpoint_aggs.append(
                value_agg(metric, observed_at).alias(f"{endpoint}_{metric}")
            )
    slot = micros + pmod(-micros, lit(step_micros))
    return points.groupBy("sensor_id", slot.alias("slot")).agg(*endpoint_aggs)


def smooth_temperature(readings: DataFrame, weight: float = 0.2) -> DataFrame:
    """Exponentially smooth each sensor's valid temperatures, returning one row per timestamp.

    Readings with the same timestamp are averaged first. Gaps never reset the moving average.
    """
    points = (
        readings.filter(has("sensor_id", "ts") & is_valid("temperature"))
        .groupBy("sensor_id", "ts")
        .agg(avg("temperature").alias("temperature"))
    )
    bucketed = with_block(points, readings, ["sensor_id"], "ts")
    return with_ewma(bucketed, "sensor_id", "ts", "temperature", weight)


def compute_time_in_range(
    readings: DataFrame, rules: DataFrame, max_hold_s: int = 900
) -> DataFrame:
    """Compute how long each sensor's values matched each code, and its total observed time.

    Each value is carried forward to the sensor's next timestamp, for at most `max_hold_s`.
    Time weighting prevents bursts of readings from outweighing sparsely sampled periods.
    """
    points = (
        readings.filter(has("sensor_id", "ts"))
        .groupBy("sensor_id", "ts")
        .agg(
            *[
                avg(metric).alias(mean_col)
                for metric, mean_col in MEAN_COLUMN_BY_METRIC.items()
            ]
        )
        .withColumn("age", -epoch_micros(col("ts")))
    )
    # In descending time order, the max age over preceding rows belongs to the sensor's next point.
    age = col("age")
    bucketed = with_block(points, readings, ["sensor_id"], "ts")
    with_next_age = with_running_aggregates(
        bucketed, ["sensor_id"], "age", -col("block"), F.max, next_age=age
    )
    gap_micros = coalesce(age - col("next_age"), lit(0))
    hold_micros = least(gap_micros, lit(max_hold_s * MICROS_PER_SECOND))
    value_durations = snapshot(
        with_next_age.groupBy("sensor_id", *MEAN_COLUMN_BY_METRIC.values()).agg(
            count("*").alias("n_points"), F.sum(hold_micros).alias("held")
        )
    )
    total_s = F.sum("held") / MICROS_PER_SECOND
    observed_time = value_durations.groupBy("sensor_id").agg(
        total_s.alias("seconds_observed")
    )
    return (
        match_codes(value_durations, rules)
        .groupBy("sensor_id", "code")
        .agg(F.sum("n_points").alias("n_points"), total_s.alias("seconds_in_range"))
        .join(observed_time, "sensor_id")
    )
