"""Reports on decoded alerts. Delivery is at-least-once, so an alert may have duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    grouping_id,
    inline,
    lit,
    min_by,
    struct,
    substring_index,
    transform,
    when,
)

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, finite_or_null, has
from airwarden.functions.times import millis_between, period_number, seconds
from airwarden.operators.ordered import BLOCK_S, collapse_runs
from airwarden.operators.ranks import percentile_rank, values_at_ranks
from airwarden.operators.rules import (
    DEFAULT_ROUTES,
    Routes,
    match_codes,
    route,
    topic_for_code,
)
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from airwarden.operators.wire import site_of
from airwarden.sources.storage import snapshot

_LATENCY_BUCKET_MS = 1024

# Grouping columns for each grain of the volume report, ordered by grouping ID.
_GRAINS = {
    "day_code": ["window_day", "code"],
    "day": ["window_day"],
    "code": ["code"],
    "all": [],
}


def aggregate_alert_episodes(
    alerts: DataFrame,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    n_alerts: int | None = None,
) -> DataFrame:
    """Merge alerts in consecutive windows into episodes per topic and code, with min/max means.

    Pass `n_alerts`, if known, to skip the extra pass used to size the tasks.
    """
    min_max_aggs = {"t_min": F.min, "t_max": F.max, "h_min": F.min, "h_max": F.max}
    key_cols = ["topic", "code"]
    windows = alerts.filter(has("window_start", "code")).groupBy(
        *key_cols, "window_start"
    )
    window_stats = windows.agg(
        period_number("window_start", BLOCK_S).alias("block"),
        lit(1).alias("n_windows"),
        count("*").alias("n_records"),
        F.min(finite_or_null("t_avg")).alias("t_min"),
        F.max(finite_or_null("t_avg")).alias("t_max"),
        F.min(finite_or_null("h_avg")).alias("h_min"),
        F.max(finite_or_null("h_avg")).alias("h_max"),
    )
    measures = {"n_windows": F.sum, "n_records": F.sum, **min_max_aggs}
    runs = collapse_runs(
        window_stats,
        key_cols,
        "window_start",
        measures,
        max_gap_s=window_config.slide_s,
        n_rows=n_alerts,
    )
    return runs.select(
        *key_cols,
        col("run_start").alias("episode_start"),
        (col("run_end") + seconds(window_config.length_s)).alias("episode_end"),
        *measures,
    )


def compute_latency_by_topic(alerts: DataFrame, slow_ms: int = 60_000) -> DataFrame:
    """Compute exact latency percentiles per topic, from window end to an alert's first emission."""
    latencies = (
        alerts.filter(has("window_end", "code", "emitted_at"))
        .groupBy("topic", "window_end", "code")
        .agg(millis_between(col("window_end"), F.min("emitted_at")).alias("value"))
    )
    summary = values_at_ranks(
        snapshot(latencies.select("topic", "value")).withColumn("n", lit(1)),
        ["topic"],
        _LATENCY_BUCKET_MS,
        ranks={"p50_ms": percentile_rank(50), "p95_ms": percentile_rank(95)},
        tallies={"n_slow": col("value") > slow_ms},
    )
    renamed = summary.withColumnsRenamed(
        {"n_values": "n_alerts", "max_value": "max_ms"}
    )
    return renamed.select("topic", "n_alerts", "p50_ms", "p95_ms", "max_ms", "n_slow")


def compute_daily_volume(alerts: DataFrame) -> DataFrame:
    """Count alerts by day and code, by day, by code and overall, with each group's top topic."""
    by_alert = alerts.filter(has("window_start", "code")).groupBy(
        "topic", "window_start", "code"
    )
    daily_counts = (
        by_alert.count()
        .groupBy("topic", col("window_start").cast("date").alias("window_day"), "code")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_alerts"))
    )
    grouping_sets = [["topic", *columns] for columns in _GRAINS.values()]
    per_topic = daily_counts.groupingSets(
        grouping_sets, "topic", "window_day", "code"
    ).agg(
        lit(list(_GRAINS))[grouping_id().cast("int")].alias("grain"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_alerts").alias("n_alerts"),
    )
    return per_topic.groupBy("grain", "window_day", "code").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_alerts").alias("n_alerts"),
        count("*").alias("n_topics"),
        min_by("topic", struct(-col("n_alerts"), "topic")).alias("top_topic"),
    )


def find_misrouted_alerts(
    alerts: DataFrame, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Count records per topic and code that `routes` would have sent elsewhere or dropped.

    Topic names may have a `<site>.` prefix. `expected_topic` is null for a code without a route.
    Consumers subscribed only to the expected topic never receive these alerts.
    """
    base_topic = substring_index("topic", ".", -1)
    return (
        alerts.withColumn("expected_topic", topic_for_code(routes))
        .filter(has("code") & ~base_topic.eqNullSafe(col("expected_topic")))
        .groupBy("topic", "code", "expected_topic")
        .agg(
            count("*").alias("n_records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def disagreements(
    alerts: DataFrame, rules: DataFrame, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Reconcile each site's alerts against the central `rules`, using the means in the alerts.

    Per site and window, a routed code is `missing` if any record's means match it but it was not
    published, and `unfounded` if it was published but no record's means match it. `n_records`
    counts all records for the site and window, across all topics and codes, including null codes.
    """
    key_cols = ["site", "window_start"]
    mean_cols = list(MEAN_COLUMN_BY_METRIC.values())
    site_alerts = alerts.withColumn("site", coalesce(*map(site_of, routes))).filter(
        has(*key_cols)
    )
    routed_code = when(topic_for_code(routes).isNotNull(), col("code")).alias(
        "published"
    )
    actual = snapshot(site_alerts.groupBy(*key_cols, *mean_cols, routed_code).count())
    expected = match_codes(
        actual.select(*key_cols, *mean_cols), route(rules, routes)
    ).select(*key_cols, "code")

    def diff_codes(left_col: str, right_col: str, verdict: str) -> Column:
        codes = array_except(collect_set(left_col), collect_set(right_col))
        label = lit(verdict).alias("verdict")
        return transform(codes, lambda code: struct(code.alias("code"), label))

    verdicts = concat(
        diff_codes("code", "published", "missing"),
        diff_codes("published", "code", "unfounded"),
    )
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(verdicts.alias("verdicts"), F.sum("count").alias("n_records"))
        .select(*key_cols, inline("verdicts"), "n_records")
    )
