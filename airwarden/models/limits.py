"""Per-sensor alert limits learned from historical readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from airwarden.functions.metrics import METRICS, has, unpivot_metrics, valid
from airwarden.functions.times import utc_literal
from airwarden.operators.joins import lookup_join
from airwarden.operators.ranks import percentile_rank, values_at_ranks
from airwarden.sources.storage import snapshot

_BUCKET_WIDTH = 0.25


def fit_limits(
    readings: DataFrame,
    test_from: datetime,
    percentiles: tuple[int, int] = (1, 99),
    min_values: int = 100,
) -> DataFrame:
    """Fit exact percentile limits per sensor and metric, and count test-set violations.

    Valid values received before `test_from` form the training set; the rest form the test set.
    The readings are scanned once to build a histogram that both steps reuse.
    """
    keys = ["sensor_id", "metric"]
    is_training = col("received_at") < utc_literal(test_from)
    histogram = snapshot(
        readings.select(
            "sensor_id", "received_at", unpivot_metrics(*map(valid, METRICS))
        )
        .filter(has("sensor_id", "value"))
        .groupBy(*keys, "value")
        .agg(count_if(is_training).alias("n"), count_if(~is_training).alias("n_later"))
    )
    low_rank, high_rank = map(percentile_rank, percentiles)
    ranks = {"low_limit": low_rank, "high_limit": high_rank}
    limits = (
        values_at_ranks(histogram.filter("n > 0"), keys, _BUCKET_WIDTH, ranks)
        .filter(col("n_values") >= min_values)
        .select(*keys, col("n_values").alias("n_train"), "low_limit", "high_limit")
    )

    def count_test_values(condition: Column) -> Column:
        return F.sum(when(condition, col("n_later")).otherwise(0))

    return (
        lookup_join(histogram, snapshot(limits), keys)
        .groupBy(*limits.columns)
        .agg(
            F.sum("n_later").alias("n_test"),
            count_test_values(col("value") < col("low_limit")).alias("n_too_low"),
            count_test_values(col("value") > col("high_limit")).alias("n_too_high"),
        )
    )
