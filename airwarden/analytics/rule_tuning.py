"""What-if reports for tuning alert rules.

Each report reads the window means table, which grows only with the time range: two rows per
minute, regardless of the number of sensors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from airwarden.functions.metrics import (
    MEAN_COLUMN_BY_METRIC,
    METRICS,
    is_finite,
    unpivot_metrics,
)
from airwarden.functions.times import seconds
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_overlapping_blocks
from airwarden.operators.rules import (
    BOUND_COLUMNS,
    DEFAULT_ROUTES,
    Routes,
    can_fire,
    match_codes,
    matches_metric,
    has_nonempty_interval,
    match_rules,
    rule_predicate,
    topic_for_code,
)
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG
from airwarden.sources.storage import snapshot

CANDIDATE_THRESHOLDS = {"temperature": range(25, 46), "humidity": range(15, 86)}


def explain_matches(
    means: DataFrame, rules: DataFrame, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Return each window-rule match with per-metric match flags and its topic (null if unrouted)."""
    return match_rules(means, rules).select(
        "window_start",
        *MEAN_COLUMN_BY_METRIC.values(),
        col("id").alias("rule_id"),
        "code",
        *[matches_metric(metric).alias(f"{metric}_hit") for metric in METRICS],
        topic_for_code(routes).alias("topic"),
    )


def find_boundary_misses(means: DataFrame, rules: DataFrame) -> DataFrame:
    """Find windows where a mean exactly equals a rule's `bound` and the rule did not fire.

    Bounds are exclusive, so a rule for 60 to 100 percent humidity does not match exactly 100.
    """
    bounds = [
        struct(
            lit(metric).alias("metric"),
            when(has_nonempty_interval(metric), col(bound_col)).alias("value"),
        )
        for metric in METRICS
        for bound_col in (f"{metric}_min", f"{metric}_max")
    ]
    values = means.select("*", unpivot_metrics(col("t_avg"), col("h_avg")))
    boundary_matches = lookup_join(
        values, rules.select("*", inline(array(*bounds))), ["metric", "value"]
    )
    return boundary_matches.filter(~rule_predicate()).select(
        "window_start",
        col("id").alias("rule_id"),
        "code",
        "metric",
        col("value").alias("bound"),
    )


def backtest_rules(
    means: DataFrame, rules: DataFrame, slide_s: int = DEFAULT_WINDOW_CONFIG.slide_s
) -> DataFrame:
    """Count the windows and episodes in which each rule would have fired.

    Rules that never fired are included, and `can_fire` indicates whether they ever could.
    """
    window_spec = Window.partitionBy("block").orderBy("window_start")
    is_consecutive = lag("window_start").over(window_spec) == col(
        "window_start"
    ) - seconds(slide_s)
    prev_means = {
        f"before_{m}": when(is_consecutive, lag(m).over(window_spec))
        for m in MEAN_COLUMN_BY_METRIC.values()
    }
    bucketed = with_overlapping_blocks(means, "window_start", back_s=slide_s)
    with_prev_means = bucketed.withColumns(prev_means).filter("owned")

    bounds = struct(*BOUND_COLUMNS).alias("bounds")
    matches = match_rules(with_prev_means, rules.select(*BOUND_COLUMNS).distinct())
    match_stats = matches.groupBy(bounds).agg(
        count("*").alias("n_windows"),
        count_if(~rule_predicate(mean_prefix="before_")).alias("n_episodes"),
        F.min("window_start").alias("first_start"),
        F.max("window_start").alias("last_start"),
    )
    return (
        rules.select(
            col("id").alias("rule_id"), "code", can_fire().alias("can_fire"), bounds
        )
        .join(match_stats, "bounds", "left")
        .drop("bounds")
        .fillna(0, ["n_windows", "n_episodes"])
    )


def compute_code_cooccurrence(means: DataFrame, rules: DataFrame) -> DataFrame:
    """Return pairs of codes that fire in the same windows, with Jaccard similarity as `overlap`.

    Windows are first counted by their set of firing codes, so pairs are generated from a few
    distinct sets rather than from every window.
    """
    per_window = match_codes(means, rules).groupBy("window_start")
    code_sets = per_window.agg(sort_array(collect_list("code")).alias("codes"))
    exploded = snapshot(code_sets.groupBy("codes").count()).withColumn(
        "code_a", explode("codes")
    )
    totals = exploded.groupBy("code_a").agg(F.sum("count").alias("n_a"))
    greater_codes = F.filter("codes", lambda code: code > col("code_a"))
    pairs = (
        exploded.withColumn("code_b", explode(greater_codes))
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_both"))
        .join(totals, "code_a")
        .join(totals.toDF("code_b", "n_b"), "code_b")
    )
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    return pairs.select(
        "code_a", "code_b", "n_a", "n_b", "n_both", jaccard.alias("overlap")
    )


def sweep_thresholds(
    means: DataFrame, candidates: Mapping[str, range] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the finite means below and above each candidate integer threshold.

    Only a mean's floor and ceiling matter, so windows are pre-aggregated by those values.
    """
    values = means.select(unpivot_metrics(col("t_avg"), col("h_avg"))).filter(
        is_finite("value")
    )
    histogram = values.groupBy(
        "metric", floor("value").alias("floor"), ceil("value").alias("ceiling")
    ).count()
    all_metrics = means.sparkSession.tvf.explode(lit(list(candidates))).toDF("metric")
    thresholds = lit(None)
    for metric, limits in candidates.items():
        metric_thresholds = sequence(lit(limits[0]), lit(limits[-1]), lit(limits.step))
        thresholds = when(col("metric") == metric, metric_thresholds).otherwise(
            thresholds
        )

    def count_windows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        histogram.unionByName(all_metrics, allowMissingColumns=True)
        .withColumn("threshold", explode(thresholds))
        .groupBy("metric", "threshold")
        .agg(
            count_windows(lit(True)).alias("n_windows"),
            count_windows(col("floor") < col("threshold")).alias("n_below"),
            count_windows(col("ceiling") > col("threshold")).alias("n_above"),
        )
    )
