"""Diagnostics for the global (all-sensor) mean: top contributors, masked alerts, coverage gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from airwarden.functions.metrics import (
    MEAN_COLUMN_BY_METRIC,
    METRICS,
    finite_or_null,
    has,
    is_finite,
    unpivot_metrics,
)
from airwarden.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds,
    truncating_div,
)
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_running_aggregates
from airwarden.operators.rules import (
    default_rules,
    match_codes,
    matches_metric,
    match_rules,
)
from airwarden.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    aggregate_windows,
    window_means,
)
from airwarden.sources.storage import snapshot

# The built-in codes that mean "too low"; the other two mean "too high".
_LOW_CODES = ("101", "103")

# Tolerances that stop rounding errors from discarding a value exactly on a clipping limit. The
# first is absolute (degrees); the second is relative to the value range, for very large ranges.
_CLIP_SLACK = 1e-6
_RELATIVE_CLIP_SLACK = 1e-14


def compute_sensor_balanced_means(
    readings: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute each window's means of finite values, both plain and weighting sensors equally."""
    per_sensor = aggregate_windows(
        readings.filter(has("sensor_id")),
        *[F.sum(finite_or_null(metric)).alias(f"{metric}_sum") for metric in METRICS],
        *[
            F.count(finite_or_null(metric)).alias(f"{metric}_count")
            for metric in METRICS
        ],
        by=["sensor_id"],
        windowing=windowing,
    )
    agg_exprs = [F.count("*").alias("n_sensors")]
    for metric, balanced_name in {
        "temperature": "t_balanced",
        "humidity": "h_balanced",
    }.items():
        total = col(f"{metric}_sum")
        count = col(f"{metric}_count")
        agg_exprs.append(
            try_divide(F.sum(total), F.sum(count)).alias(MEAN_COLUMN_BY_METRIC[metric])
        )
        agg_exprs.append(avg(try_divide(total, count)).alias(balanced_name))
    return per_sensor.groupBy("window_start").agg(*agg_exprs)


def find_masked_alerts(
    readings: DataFrame,
    rules: DataFrame,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count alerts per sensor and code that fire on the sensor's means but not the global means."""
    sensor_means = window_means(
        readings.filter(has("sensor_id")), ["sensor_id"], windowing
    )
    global_alerts = match_codes(
        window_means(readings, windowing=windowing), rules
    ).select("window_start", "code", lit(True).alias("was_raised"))
    sensor_alerts = match_codes(sensor_means, rules)
    joined = lookup_join(
        sensor_alerts, snapshot(global_alerts), ["window_start", "code"], "left"
    )
    is_masked = col("was_raised").isNull()
    return joined.groupBy("sensor_id", "code").agg(
        F.count("*").alias("n_windows"),
        count_if(is_masked).alias("n_masked"),
        F.max(when(is_masked, col("window_start"))).alias("last_masked"),
    )


def find_top_contributors(
    readings: DataFrame, top_n: int = 3, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """For each built-in rule alert, return the `top_n` most extreme sensors in its direction.

    Ties are broken by lowest sensor id. Spark applies the limit within each task before ranking,
    so a window with many sensors is not shuffled in full to a single partition.
    """
    global_means = window_means(readings, windowing=windowing)
    is_temperature_rule = matches_metric("temperature")
    alerts = match_rules(global_means, default_rules(readings.sparkSession)).select(
        "window_start",
        "code",
        is_temperature_rule.alias("on_temperature"),
        when(is_temperature_rule, col("t_avg"))
        .otherwise(col("h_avg"))
        .alias("overall_mean"),
    )
    sensor_means = window_means(
        readings.filter(has("sensor_id")), ["sensor_id"], windowing
    )
    sensor_mean = when(col("on_temperature"), col("t_avg")).otherwise(col("h_avg"))
    sort_key = when(col("code").isin(*_LOW_CODES), sensor_mean).otherwise(-sensor_mean)
    rank_window = Window.partitionBy("window_start", "code").orderBy(
        "mildness", "sensor_id"
    )
    return (
        lookup_join(sensor_means, snapshot(alerts), ["window_start"])
        .withColumns({"sensor_mean": sensor_mean, "mildness": sort_key})
        .filter(has("sensor_mean"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "window_start",
            "code",
            "rank_no",
            "sensor_id",
            "sensor_mean",
            "overall_mean",
        )
    )


def find_coverage_gaps(
    readings: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Find each run of consecutive unusable windows between two usable ones, per metric.

    A window is unusable for alerting if it has no value for the metric, or any NaN or infinite one.
    Empty windows are counted by subtraction rather than generated, so long gaps add no cost.
    """
    windows = aggregate_windows(
        readings,
        *[bool_and(is_finite(m)).alias(m) for m in METRICS],
        windowing=windowing,
    )
    start = col("window_start")
    is_usable = col("value").eqNullSafe(True)
    with_last_usable = with_running_aggregates(
        snapshot(windows).select("window_start", unpivot_metrics(*map(col, METRICS))),
        ["metric"],
        "window_start",
        floor_time("window_start", DAY),
        F.max,
        seen_until=when(is_usable, start),
    )
    candidate_gaps = with_last_usable.groupBy("metric", "seen_until").agg(
        F.max(when(is_usable, start)).alias("seen_again"),
        count_if(~is_usable).alias("n_spoiled"),
    )
    prev_usable = col("seen_until")
    next_usable = col("seen_again")
    slide = seconds(windowing.slide_s)
    n_slides = truncating_div(
        micros_between(prev_usable, next_usable), windowing.slide_s * MICROS_PER_SECOND
    )
    return candidate_gaps.filter(n_slides > 1).select(
        "metric",
        (prev_usable + slide).alias("first_start"),
        (next_usable - slide).alias("last_start"),
        (n_slides - 1).alias("n_windows"),
        (n_slides - 1 - col("n_spoiled")).alias("n_empty"),
    )


def compute_sigma_clipped_means(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_iterations: int = 5,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Compute each window's mean temperature before and after iterative sigma clipping.

    Each iteration discards finite values more than `sigmas` population standard deviations from
    the mean of the remaining values; `n_rounds` counts the iterations that discarded any.

    Iterations run over a per-window histogram that stays distributed across the cluster.
    A window's min and max determine whether the next iteration will change it, and only the
    affected windows are re-aggregated.
    """
    start = windowing.over("ts")["start"].alias("window_start")
    finite_readings = readings.filter(is_finite("temperature"))
    histogram = snapshot(
        finite_readings.groupBy(start, col("temperature").alias("value")).count()
    )
    baseline_cols = ["window_start", "n_values", "t_avg"]

    def select_result(windows: DataFrame, n_rounds: int) -> DataFrame:
        return windows.select(
            *baseline_cols, "n_kept", "t_clipped", lit(n_rounds).alias("n_rounds")
        )

    stats = _compute_clipping_limits(histogram, ["window_start"], sigmas).withColumns(
        {"n_values": col("n_kept"), "t_avg": col("t_clipped")}
    )
    converged = []
    while len(converged) < max_iterations and not stats.filter("has_outlier").isEmpty():
        converged.append(
            select_result(stats.filter(~col("has_outlier")), len(converged))
        )
        is_inlier = F.abs(_min_max_scale_value() - col("centre")) <= col("reach")
        values = histogram.select("window_start", "value", "count")
        limits = stats.filter("has_outlier")
        inliers = lookup_join(values, limits, ["window_start"], condition=is_inlier)
        histogram = snapshot(inliers.select(*baseline_cols, "value", "count"))
        stats = _compute_clipping_limits(histogram, baseline_cols, sigmas)
    return reduce(DataFrame.union, converged, select_result(stats, len(converged)))


def _min_max_scale_value() -> Column:
    """Scale `value` to [-1, 1] using its window's min and max."""
    return coalesce(try_divide(col("value") - col("middle"), "half_range"), lit(0.0))


def _compute_clipping_limits(
    histogram: DataFrame, group_keys: list[str], sigmas: float
) -> DataFrame:
    """Compute each window's count, mean and scaled clipping limits (`centre` +/- `reach`).

    Min-max scaling avoids overflow and catastrophic cancellation when computing the variance.
    """
    value = col("value")
    count = col("count")
    scaled = _min_max_scale_value()
    low, high = F.min(value), F.max(value)
    scale_exprs = {"middle": low / 2 + high / 2, "half_range": high / 2 - low / 2}
    scale_params = histogram.groupBy("window_start").agg(
        *[c.alias(name) for name, c in scale_exprs.items()]
    )

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * count) / F.sum(count)

    scaled_mean = weighted_mean(scaled)
    raw_mean = weighted_mean(value)
    stddev = sqrt(
        greatest(weighted_mean(scaled * scaled) - scaled_mean * scaled_mean, lit(0.0))
    )
    tolerance = greatest(
        try_divide(lit(_CLIP_SLACK), "half_range"), lit(_RELATIVE_CLIP_SLACK)
    )
    threshold = sigmas * stddev + tolerance
    max_deviation = greatest(scaled_mean - F.min(scaled), F.max(scaled) - scaled_mean)
    rescaled_mean = col("middle") + col("half_range") * scaled_mean
    return snapshot(
        lookup_join(histogram, scale_params, ["window_start"])
        .groupBy(*group_keys, *scale_exprs)
        .agg(
            F.sum(count).alias("n_kept"),
            when(is_finite(raw_mean), raw_mean)
            .otherwise(rescaled_mean)
            .alias("t_clipped"),
            scaled_mean.alias("centre"),
            threshold.alias("reach"),
            (max_deviation > threshold).alias("has_outlier"),
        )
    )
