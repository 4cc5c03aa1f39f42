"""Definitions and validity checks for the two sensor metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, stack, when

METRICS = ("temperature", "humidity")

# The column name for each metric's mean.
MEAN_COLUMN_BY_METRIC = {"temperature": "t_avg", "humidity": "h_avg"}

# Valid ranges for a working sensor. They exclude error sentinels such as -999 and 999.
TEMPERATURE_LIMITS = (-300, 300)
HUMIDITY_LIMITS = (0, 100)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def is_valid(metric: str) -> Column:
    """Check that a metric is in range: exclusive for temperature, inclusive for humidity."""
    value = col(metric)
    if metric == "humidity":
        return value.between(*HUMIDITY_LIMITS)
    low, high = TEMPERATURE_LIMITS
    return (value > low) & (value < high)


def valid(metric: str) -> Column:
    """Return the metric's value if it is valid, otherwise null."""
    return when(is_valid(metric), col(metric))


def clamped_mean(col_name: str) -> Column:
    """Average finite values, clamping to [min, max] so the mean of identical values is exact."""
    return least(greatest(avg(col_name), F.min(col_name)), F.max(col_name))


def has(*col_names: str) -> Column:
    """Check that all of the named columns are non-null."""
    all_not_null = col(col_names[0]).isNotNull()
    for col_name in col_names[1:]:
        all_not_null &= col(col_name).isNotNull()
    return all_not_null


def unpivot_metrics(temperature: Column, humidity: Column) -> Column:
    """Unpivot temperature and humidity into two rows with the columns `metric` and `value`."""
    return stack(
        lit(2), lit("temperature"), temperature, lit("humidity"), humidity
    ).alias("metric", "value")
