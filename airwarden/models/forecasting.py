"""One-hour-ahead forecasts of each sensor's temperature and probability of overheating.

Both models are shared by the whole fleet, since one sensor has too little history of its own,
and are trained only on cells before `test_from`. Features use only earlier hours and the time
of day.
"""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count_if,
    lag,
    lit,
    pmod,
    sin,
    when,
)

from airwarden.functions.metrics import has
from airwarden.functions.times import utc_literal
from airwarden.models.cells import epoch_hour, aggregate_hourly, filter_by_clock_skew
from airwarden.sources.storage import snapshot

log = logging.getLogger(__name__)

_FEATURES = ("spike", "pull_to_mean", "day_sin", "day_cos")

# A light ridge penalty keeps the fits stable on short or uniform histories.
_REG_PARAM = 1e-3


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build `last_hour` and the features for cells whose sensor has a cell in the previous hour.

    `spike` is the previous hour's mean minus its mean without the minimum and maximum, which
    captures transient outliers. `pull_to_mean` is a mean-reversion term: the trailing 24-hour
    mean minus `last_hour`. `day_sin` and `day_cos` encode the time of day.
    """
    count = F.count("*")
    trimmed_sum = F.sum("temperature") - F.min("temperature") - F.max("temperature")
    spike = when(count > 2, avg("temperature") - trimmed_sum / (count - 2)).otherwise(
        0.0
    )
    cells = aggregate_hourly(filter_by_clock_skew(readings), spike.alias("own_spike"))

    window = Window.partitionBy("sensor_id").orderBy("hour")
    is_consecutive = lag("hour").over(window) == col("hour") - 1
    last_hour = when(is_consecutive, lag("cell").over(window))
    day_angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    examples = cells.withColumn("hour", epoch_hour()).select(
        "sensor_id",
        "hour_start",
        col("cell").alias("actual"),
        last_hour.alias("last_hour"),
        lag("own_spike").over(window).alias("spike"),
        (avg("cell").over(window.rangeBetween(-24, -1)) - last_hour).alias(
            "pull_to_mean"
        ),
        sin(day_angle).alias("day_sin"),
        cos(day_angle).alias("day_cos"),
    )
    return examples.filter(has("last_hour"))


def _train_test_split(
    examples: DataFrame, test_from: datetime, label: Column, *features: str
) -> tuple[DataFrame, DataFrame]:
    labelled = snapshot(examples).withColumns(
        {"label": label.cast("double"), "features": array_to_vector(array(*features))}
    )
    is_training = col("hour_start") < utc_literal(test_from)
    return labelled.filter(is_training), labelled.filter(~is_training)


def forecast_temperature(readings: DataFrame, test_from: datetime) -> DataFrame:
    """Return `predicted`, `actual` and `last_hour` temperatures for cells from `test_from` on.

    A linear model predicts the change from the previous hour. Without training data, it falls
    back to a persistence forecast (no change).
    """
    delta = col("actual") - col("last_hour")
    train, test = _train_test_split(
        _build_examples(readings), test_from, delta, *_FEATURES
    )
    if train.isEmpty():
        log.warning(
            "nothing to learn from before %s; repeating the last hour", test_from
        )
        scored = test.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=_REG_PARAM)
            .fit(train)
            .transform(test)
        )
    predicted = (col("last_hour") + col("prediction")).alias("predicted")
    return scored.select("sensor_id", "hour_start", "actual", "last_hour", predicted)


def predict_heat(
    readings: DataFrame, test_from: datetime, hot_above: float = 40.0
) -> DataFrame:
    """Return the `probability` of rising above `hot_above` in the next hour, and the outcome.

    The model is a logistic regression over sensors that are not already hot. If the training set
    has fewer than two classes, it falls back to the Laplace-smoothed positive rate.
    """
    became_hot = col("actual") > hot_above
    at_risk = _build_examples(readings).filter(col("last_hour") <= hot_above)
    train, test = _train_test_split(
        at_risk, test_from, became_hot, "last_hour", *_FEATURES
    )
    n_hot, n_train = train.agg(count_if(became_hot), F.count("*")).first()
    if 0 < n_hot < n_train:
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(train)
        hot_probability = vector_to_array("probability")[1]
        scored = model.transform(test).withColumn("probability", hot_probability)
    else:
        log.warning(
            "no mixed outcomes to learn from before %s; using their share", test_from
        )
        scored = test.withColumn("probability", lit((n_hot + 1) / (n_train + 2)))
    return scored.select(
        "sensor_id", "hour_start", became_hot.alias("became_hot"), "probability"
    )
