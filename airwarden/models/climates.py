"""Cluster sensors into four climate types using k-means on mean temperature and humidity.

Clusters are initialised from the cold/warm and dry/humid quadrants, and each iteration improves
the fit. Unlike with random initialisation, the result is deterministic and never worse than the
quadrant split. Only the four centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, clamped_mean
from airwarden.models.anomalies import filter_complete_readings
from airwarden.sources.storage import snapshot

N_CLIMATES = 4

# A relative standard deviation below this is rounding error, so the feature counts as constant.
_CONSTANT_TOLERANCE = 1e-13

Centroids = dict[int, tuple[float, float]]


def cluster_climates(readings: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each sensor's `t_avg` and `h_avg` over its complete readings, and its `cluster_no`.

    Distances are computed after standardising both means. Iteration stops when the fraction of
    sensors closer to another cluster's centroid than to their own is at most `tolerance`.
    """
    means = [
        clamped_mean(metric).alias(name)
        for metric, name in MEAN_COLUMN_BY_METRIC.items()
    ]
    points = _standardise_features(
        snapshot(filter_complete_readings(readings).groupBy("sensor_id").agg(*means))
    )

    assignment = (col("x") > 0).cast("int") * 2 + (col("y") > 0).cast("int")
    centroids, _ = _compute_centroids(points, assignment, lit(False))
    while centroids:
        reseeded = _reseed_empty_cluster(points, centroids)
        distances = _squared_distances(reseeded)
        nearest = array_position(distances, array_min(distances)).cast("int") - 1
        is_reassigned = distances[nearest] < distances[assignment]
        new_centroids, reassigned_fraction = _compute_centroids(
            points, nearest, is_reassigned
        )
        if reseeded == centroids and reassigned_fraction <= tolerance:
            break
        assignment, centroids = nearest, new_centroids
    return points.select(
        "sensor_id", *MEAN_COLUMN_BY_METRIC.values(), assignment.alias("cluster_no")
    )


def _standardise_features(sensor_means: DataFrame) -> DataFrame:
    stats = sensor_means.agg(
        *[struct(avg(c), stddev_pop(c)) for c in MEAN_COLUMN_BY_METRIC.values()]
    ).first()
    features = {}
    for axis, name, (mean, stddev) in zip(
        "xy", MEAN_COLUMN_BY_METRIC.values(), stats, strict=True
    ):
        has_variance = stddev and stddev > _CONSTANT_TOLERANCE * abs(mean)
        features[axis] = (col(name) - mean) / stddev if has_variance else lit(0.0)
    return sensor_means.withColumns(features)


def _squared_distances(centroids: Centroids) -> Column:
    """Return a point's squared distance to each centroid, with null for empty clusters."""
    distances = [lit(None).cast("double")] * N_CLIMATES
    for cluster_no, (x, y) in centroids.items():
        distances[cluster_no] = (col("x") - x) ** 2 + (col("y") - y) ** 2
    return array(*distances)


def _compute_centroids(
    points: DataFrame, assignment: Column, is_reassigned: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the fraction of reassigned points."""
    centroid_aggs = [clamped_mean(axis).alias(axis) for axis in "xy"]
    summary = points.groupBy(assignment.alias("cluster_no")).agg(
        *centroid_aggs,
        count("*").alias("size"),
        count_if(is_reassigned).alias("n_moved")
    )
    clusters = summary.collect()
    fraction = sum(row.n_moved for row in clusters) / max(
        1, sum(row.size for row in clusters)
    )
    return {row.cluster_no: (row.x, row.y) for row in clusters}, fraction


def _reseed_empty_cluster(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster, if possible, with the point furthest from its nearest centroid."""
    empty_clusters = [
        cluster_no for cluster_no in range(N_CLIMATES) if cluster_no not in centroids
    ]
    if not empty_clusters:
        return centroids
    min_distance = array_min(_squared_distances(centroids)).alias("gap")
    furthest = points.agg(F.max(struct(min_distance, "x", "y"))).first()[0]
    return (
        {**centroids, empty_clusters[0]: (furthest.x, furthest.y)}
        if furthest.gap > 0
        else centroids
    )
