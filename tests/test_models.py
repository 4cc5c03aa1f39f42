"""Test models for holdout accuracy, temporal data leakage and invariance to partitioning."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airwarden import schemas
from airwarden.functions.times import utc_literal
from airwarden.models import anomalies, calibration, climates, forecasting, zones
from airwarden.plans.catalog import get_reference_sql
from airwarden.plans.learning import queries as learning
from airwarden.sources.tables import read_table
from tests.builders import at, readings, table
from tests.comparison import assert_matches_sql, assert_rows_equal

PREDICTORS = [forecasting.forecast_temperature, forecasting.predict_heat]


def test_forecast_outperforms_persistence_baseline(spark, data_dir):
    predictions = learning.forecast_sensor_temperature(
        spark, data_dir("sf0.01")
    ).toPandas()
    assert len(predictions) >= 1000 and np.isfinite(predictions.predicted).all()
    mse = (
        predictions[["predicted", "last_hour"]]
        .sub(predictions.actual, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted < mse.last_hour


def test_heat_predictions_meet_minimum_roc_auc(spark, data_dir):
    predictions = learning.predict_heat_alerts(spark, data_dir("sf0.01")).toPandas()
    assert predictions.probability.between(0, 1).all()
    pos_scores, neg_scores = (
        predictions.probability[predictions.became_hot == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(pos_scores), len(neg_scores)) >= 30
    roc_auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert roc_auc >= 0.8


@pytest.mark.parametrize("predict", PREDICTORS)
def test_prediction_ignores_readings_from_target_hour_onward(spark, data_dir, predict):
    readings_df = read_table(spark, data_dir("awkward"), "readings")
    target_hour = utc_literal(datetime(2025, 3, 5, 5))
    temperature_offset = when(col("ts") >= target_hour, 6).otherwise(0)
    baseline_df, perturbed_df = (
        predict(df, learning.TEST_FROM).where(col("hour_start") <= target_hour)
        for df in (
            readings_df,
            readings_df.withColumn(
                "temperature", col("temperature") + temperature_offset
            ),
        )
    )
    label_columns = ("actual", "became_hot")
    expected = baseline_df.drop(*label_columns).collect()
    assert expected
    assert_rows_equal(perturbed_df.drop(*label_columns), expected)


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize("past_hours", [0, 2, 5, 6])
def test_predictions_are_finite_with_short_or_constant_history(
    spark, predict, past_hours
):
    constant_df = readings(spark, [(1, hour * 3600, 30, 50) for hour in range(6)])
    predictions = [
        row[-1] for row in predict(constant_df, at(past_hours * 3600)).collect()
    ]
    assert len(predictions) == 6 - max(1, past_hours) and np.isfinite(predictions).all()


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_climate_clusters_converge_and_match_or_beat_quadrant_baseline(
    spark, data_dir, data
):
    sensors = learning.cluster_sensor_climates(spark, data_dir(data)).toPandas()
    means = sensors[["t_avg", "h_avg"]]
    points = (means - means.mean()) / means.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(sensors.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == sensors.cluster_no).mean() >= 0.99
    assert compute_inertia(sensors.cluster_no) <= compute_inertia(
        [points.t_avg > 0, points.h_avg > 0]
    )


@pytest.mark.parametrize(
    "levels", [[], [30.1] * 3, [20, 20, 21], [20] * 9 + [21, 22, 90]]
)
def test_cluster_count_equals_distinct_point_count_up_to_four(spark, levels):
    readings_df = readings(
        spark,
        [
            (sensor_id, 0, temperature, 50)
            for sensor_id, temperature in enumerate(levels)
        ],
    )
    cluster_ids = {
        row.cluster_no for row in climates.cluster_climates(readings_df).collect()
    }
    assert len(cluster_ids) == len(set(levels))


def test_constant_metric_produces_no_profile_across_partitions(spark):
    readings_df = spark.range(0, 9999, numPartitions=7).selectExpr(
        "id % 50 AS sensor_id",
        "20.1D + id % 50 AS temperature",
        "double(id % 97) AS humidity",
    )
    assert anomalies.fit_profiles(readings_df).isEmpty()


def read_input_tables(spark, input_dir):
    return read_table(spark, input_dir, "readings"), read_table(
        spark, input_dir, "sensors"
    )


def test_biases_match_reference_when_building_exceeds_task_limit(spark, data_dir):
    input_dir = data_dir("awkward")
    biases_df = calibration.calibrate_bias(
        *read_input_tables(spark, input_dir), max_cells_per_task=300
    )
    assert_matches_sql(
        biases_df, get_reference_sql(learning.sensor_bias_calibration), input_dir
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_zones_match_reference_when_split_into_shards_and_blocks(spark, data_dir, data):
    input_dir = data_dir(data)
    zones_df = zones.find_zones(
        *read_input_tables(spark, input_dir), sensors_per_shard=3, hours_per_block=7
    )
    assert not zones_df.where("zone_size > 2").isEmpty()
    assert_matches_sql(zones_df, get_reference_sql(learning.sensor_zones), input_dir)


@pytest.mark.parametrize("hours_per_block", [5, 1024])
def test_sensors_with_constant_hourly_means_have_no_links(spark, hours_per_block):
    def generate_temperature(sensor_id, hour, i):
        constant = 21.1
        alternating = 21.1 + i % 2 / 10
        varying_by_hour = 21.1 + hour % 5 / 1000
        return (constant, alternating, varying_by_hour)[sensor_id // 2]

    rows = [
        (sensor_id, hour * 3600 + i, generate_temperature(sensor_id, hour, i), 50)
        for sensor_id in range(6)
        for hour in range(30)
        for i in range(2 * (2 + hour % 9))
    ]
    sensors_df = table(
        spark, schemas.SENSOR_SCHEMA, [(sensor_id, 1) for sensor_id in range(6)]
    )
    zones_df = zones.find_zones(
        readings(spark, rows), sensors_df, hours_per_block=hours_per_block
    )
    expected = [(sensor_id, sensor_id, 0) for sensor_id in range(4)] + [
        (4, 4, 1),
        (5, 4, 1),
    ]
    assert_rows_equal(zones_df.select("sensor_id", "zone_id", "n_links"), expected)


def test_constant_metric_does_not_split_identical_climates(spark):
    rows = [
        (sensor_id, seconds, 21.1, 20 + 15 * (sensor_id % 4))
        for sensor_id in range(40)
        for seconds in range(sensor_id + 3)
    ]
    assignments = climates.cluster_climates(readings(spark, rows)).collect()
    assert (
        len({row.cluster_no for row in assignments})
        == len({row[2:] for row in assignments})
        == 4
    )
