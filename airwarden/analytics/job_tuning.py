"""What-if reports for tuning the alert job's windows, watermark delay and rate limit."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
)

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, METRICS, has
from airwarden.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    floor_time,
    from_epoch_micros,
    period_number,
    seconds,
)
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_overlapping_blocks, with_running_aggregates
from airwarden.operators.rules import match_codes
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from airwarden.sources.storage import snapshot

CANDIDATE_WINDOWS = (
    WindowConfig(60, 30),
    WindowConfig(60, 60),
    WindowConfig(300, 60),
    WindowConfig(900, 300),
)

CANDIDATE_DELAYS_S = (0, 10, 30, 60, 300, 3600)

CANDIDATE_RATE_LIMITS = (10, 30, 100, 1000, 10_000, 100_000, 1_000_000)


def compare_window_settings(
    readings: DataFrame,
    rules: DataFrame,
    settings: Sequence[WindowConfig] = CANDIDATE_WINDOWS,
) -> DataFrame:
    """Count the windows and episodes that would fire for each window setting and code."""
    setting_cols = ["length_s", "slide_s"]
    means = snapshot(_compute_means_by_setting(readings, settings))
    max_slide_s = max(candidate.slide_s for candidate in settings)
    window_spec = Window.partitionBy(*setting_cols, "code", "block").orderBy("micros")
    gap_micros = col("micros") - lag("micros").over(window_spec)
    is_consecutive = gap_micros.eqNullSafe(_seconds_to_micros("slide_s"))
    firing_counts = (
        with_overlapping_blocks(
            match_codes(means, rules), "window_start", back_s=max_slide_s
        )
        .withColumn("continues", is_consecutive)
        .filter("owned")
        .groupBy(*setting_cols, "code")
        .agg(
            count("*").alias("n_firing"),
            count_if(~col("continues")).alias("n_episodes"),
        )
    )
    window_counts = means.groupBy(*setting_cols).agg(count("*").alias("n_windows"))
    codes = rules.filter(has("code")).select("code").distinct()
    return (
        codes.select(_explode_settings(settings), "code")
        .join(window_counts, setting_cols, "left")
        .join(firing_counts, [*setting_cols, "code"], "left")
        .fillna(0, ["n_windows", "n_firing", "n_episodes"])
    )


def _seconds_to_micros(seconds_col: str) -> Column:
    return col(seconds_col).cast("bigint") * MICROS_PER_SECOND


def _explode_settings(settings: Sequence[WindowConfig]) -> Column:
    durations = sorted({(setting.length_s, setting.slide_s) for setting in settings})
    structs = [struct(lit(length_s), lit(slide_s)) for length_s, slide_s in durations]
    return inline(array(*structs)).alias("length_s", "slide_s")


def _compute_means_by_setting(
    readings: DataFrame, settings: Sequence[WindowConfig]
) -> DataFrame:
    """Compute window means for all settings in one scan by pre-aggregating into shared panes."""
    pane_s = math.gcd(
        *[duration for s in settings for duration in (s.length_s, s.slide_s)]
    )
    panes = readings.groupBy(floor_time("ts", pane_s).alias("pane")).agg(
        *[F.sum(metric).alias(f"{metric}_sum") for metric in METRICS],
        *[count(metric).alias(f"{metric}_count") for metric in METRICS],
    )
    pane = epoch_micros(col("pane"))
    length = _seconds_to_micros("length_s")
    slide = _seconds_to_micros("slide_s")
    window_starts = sequence(pane - pmod(pane, slide), pane - length + 1, -slide)
    mean_exprs = [
        try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(mean_col)
        for metric, mean_col in MEAN_COLUMN_BY_METRIC.items()
    ]
    return (
        panes.select("*", _explode_settings(settings))
        .withColumn("start", explode(window_starts))
        .groupBy(
            "length_s", "slide_s", from_epoch_micros(col("start")).alias("window_start")
        )
        .agg(*mean_exprs)
    )


def find_alert_corrections(
    readings: DataFrame,
    rules: DataFrame,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Find alerts that late-arriving readings would have changed.

    A reading is on time for a window if it was received before the window end plus the
    allowed lateness. A code is `missed` if it fires only on the means of all readings, and
    `spurious` if it fires only on the means of on-time readings.
    """
    deadline = col("window.end") + seconds(window_config.lateness_s)
    on_time_mean_cols = {"temperature": "t_prompt", "humidity": "h_prompt"}
    means = (
        readings.withColumn("window", window_config.over("ts"))
        .withColumn("is_prompt", col("received_at") < deadline)
        .groupBy(col("window.start").alias("window_start"))
        .agg(
            *[
                avg(metric).alias(mean_col)
                for metric, mean_col in MEAN_COLUMN_BY_METRIC.items()
            ],
            *[
                avg(when(col("is_prompt"), col(metric))).alias(mean_col)
                for metric, mean_col in on_time_mean_cols.items()
            ],
        )
    )
    scenarios = stack(
        lit(2),
        lit("missed"),
        *MEAN_COLUMN_BY_METRIC.values(),
        lit("spurious"),
        *on_time_mean_cols.values(),
    ).alias("verdict", *MEAN_COLUMN_BY_METRIC.values())
    all_means = struct(
        *MEAN_COLUMN_BY_METRIC.values(), *on_time_mean_cols.values()
    ).alias("means")
    return (
        match_codes(means.select("window_start", all_means, scenarios), rules)
        .groupBy("window_start", "code", "means")
        .agg(F.max("verdict").alias("verdict"), count("*").alias("n_views"))
        .filter(col("n_views") == 1)
        .select("window_start", "code", "verdict", "means.*")
    )


def estimate_watermark_losses(
    readings: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    slide_s: int = DEFAULT_WINDOW_CONFIG.slide_s,
) -> DataFrame:
    """Estimate the worst-case number of dropped readings for each candidate watermark delay.

    Assumes windows are two slides long and the watermark advances immediately: a window closes
    when the first reading with an event time at least `delay_s` past its end is appended.
    Readings appended strictly later are dropped from that window.

    The close-time table grows only with the time range, so the readings are never sorted. They are
    counted by arrival and event time, then joined to one row holding the close times for all delays.
    """
    candidates = sorted(set(delays_s))
    delays = lit(candidates)
    step_s = math.gcd(slide_s, *delays_s)
    event_time_s = (period_number("ts", step_s) * step_s).alias("time_s")
    reading_counts = snapshot(
        readings.filter(has("ts")).groupBy("appended_at", event_time_s).count()
    )
    arrivals = reading_counts.withColumn("pane", floor_div(col("time_s"), slide_s))

    def count_late_readings(delay_index: int) -> Column:
        close_times = col("closings")[delay_index]
        n_late = [
            F.sum(
                when(col("appended_at") > close_times[name], col("count")).otherwise(0)
            )
            for name in ("first_closes", "both_closed")
        ]
        return struct(
            delays[delay_index].alias("delay_s"), array(*n_late).alias("n_late")
        )

    by_delay = array(*map(count_late_readings, range(len(candidates))))
    missed_first = col("n_late")[0]
    missed_both = col("n_late")[1]
    pane = col("pane")
    panes = (
        lookup_join(
            arrivals,
            snapshot(_compute_window_close_times(arrivals, delays, slide_s)),
            ["pane"],
        )
        .groupBy(pane)
        .agg(F.sum("count").alias("n_readings"), by_delay.alias("by_delay"))
        .select(pane, "n_readings", inline("by_delay"))
        .select(
            "delay_s",
            "n_readings",
            (missed_first - missed_both).alias("n_missing_one"),
            missed_both.alias("n_missing_both"),
            when(missed_first > 0, pane - 1).alias("first_hit"),
            when(missed_both > 0, pane).alias("second_hit"),
        )
    )
    count_cols = ["n_readings", "n_missing_one", "n_missing_both"]
    all_delays = readings.sparkSession.tvf.explode(delays).toDF("delay_s")
    return (
        panes.select(
            "*", posexplode(array("first_hit", "second_hit")).alias("side", "hit")
        )
        .unionByName(all_delays, allowMissingColumns=True)
        .groupBy("delay_s")
        .agg(
            *[
                F.sum(when(col("side") == 0, col(name))).alias(name)
                for name in count_cols
            ],
            count_distinct("hit").alias("n_windows_hit"),
        )
        .fillna(0, count_cols)
    )


def _compute_window_close_times(
    arrivals: DataFrame, delays: Column, slide_s: int
) -> DataFrame:
    """Compute the close times of each pane's two windows for every delay, as `closings`.

    A running minimum of arrival time, in descending event-time order, gives the time at which
    the stream first reached each event time.
    """
    first_arrivals = snapshot(
        arrivals.groupBy("pane", "time_s").agg(F.min("appended_at").alias("since"))
    )
    close_threshold_s = (col("pane") + col("slides")) * slide_s + col("delay_s")
    close_thresholds = (
        first_arrivals.select("pane")
        .distinct()
        .withColumn("delay_s", explode(delays))
        .withColumn("slides", explode(lit([1, 2])))
        .withColumn("time_s", close_threshold_s)
    )
    negated_time = -col("time_s")
    timeline = first_arrivals.unionByName(
        close_thresholds, allowMissingColumns=True
    ).withColumn("turn", struct(negated_time, "delay_s", "slides"))
    with_close_times = with_running_aggregates(
        timeline, [], "turn", floor_div(negated_time, DAY), F.min, closes=col("since")
    )
    close_times = struct(
        "delay_s",
        min_by("closes", "slides").alias("first_closes"),
        max_by("closes", "slides").alias("both_closed"),
    )
    per_delay = (
        with_close_times.filter(has("delay_s"))
        .groupBy("pane", "delay_s")
        .agg(close_times.alias("one"))
    )
    return per_delay.groupBy("pane").agg(
        sort_array(collect_list("one")).alias("closings")
    )


def estimate_backlog_by_limit(
    records: DataFrame,
    limits: Sequence[int] = CANDIDATE_RATE_LIMITS,
    interval_s: int = 10,
) -> DataFrame:
    """Estimate the alert job's peak backlog for each candidate rate limit.

    Assumes a micro-batch starts every `interval_s` and consumes at most `max_per_batch` pending
    records. `peak_backlog` is the largest number of records still pending after any batch, and
    `peak_wait_s` is the time needed to drain that backlog.

    The backlog is the cumulative sum of arrivals minus capacity, relative to its running minimum.
    """
    batch_index = col("tick")
    limit = col("max_per_batch")
    n_new = col("count")
    day = floor_div(batch_index * interval_s, DAY)
    arrival_counts = records.groupBy(
        period_number("appended_at", interval_s).alias("tick")
    ).count()
    scenarios = (
        with_running_aggregates(
            snapshot(arrival_counts), [], "tick", day, F.sum, n_before=n_new
        )
        .withColumn("max_per_batch", explode(lit(sorted(set(limits)))))
        .withColumn("balance", coalesce("n_before", lit(0)) - batch_index * limit)
    )
    with_min_balance = with_running_aggregates(
        scenarios, ["max_per_batch"], "tick", day, F.min, lowest=col("balance")
    )
    n_pending = col("balance") - least("lowest", "balance") + n_new
    peak_backlog = greatest(F.max(n_pending) - limit, lit(0))
    return with_min_balance.groupBy(limit).agg(
        F.sum(n_new).alias("n_records"),
        peak_backlog.alias("peak_backlog"),
        (ceil(peak_backlog / limit) * interval_s).alias("peak_wait_s"),
    )
