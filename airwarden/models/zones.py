"""Air zones: groups of sensors in a building whose temperatures are correlated.

Each sensor pair is correlated over its shared hours. These differ between pairs, so no index can
prune candidates, and the all-pairs comparison is kept cheap and balanced instead. Each building
is split into shards of bounded size, and a task compares two shards using matrix products, one
block of hours at a time. Tasks return only link counts and a spanning forest, never the full set
of pairs or links.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from airwarden.functions.times import floor_div
from airwarden.models import correlation
from airwarden.models.cells import (
    epoch_hour,
    aggregate_hourly,
    get_sensors_with_building,
)
from airwarden.operators.components import link_to_lowest
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

SENSORS_PER_SHARD = 1024
HOURS_PER_BLOCK = 1024

# Serialise the module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(correlation)


def find_zones(
    readings: DataFrame,
    sensors: DataFrame,
    min_correlation: float = 0.95,
    min_shared_hours: int = 24,
    sensors_per_shard: int = SENSORS_PER_SHARD,
    hours_per_block: int = HOURS_PER_BLOCK,
) -> DataFrame:
    """Return `zone_id`, `zone_size` and `n_links` for every sensor that has a building.

    Two sensors in a building are linked if they share at least `min_shared_hours` and reach
    `min_correlation` over those hours. A zone is a connected component, identified by its lowest
    sensor ID. A series that is constant over the shared hours (e.g. a stuck sensor) is not linked.
    """

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return correlation.correlate_shards(batches, min_correlation, min_shared_hours)

    building_sensors = get_sensors_with_building(sensors)
    shard_pairs = (
        _with_shard(building_sensors, sensors_per_shard)
        .join(_build_hourly_series(readings, hours_per_block), "sensor_id")
        .withColumn("partner", explode(sequence(lit(0), col("n_shards") - 1)))
        .withColumns(
            {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
        )
        .repartition(*correlation.SHARD_PAIR_KEYS)
        .sortWithinPartitions(*correlation.SHARD_PAIR_KEYS, "block")
    )
    linked = snapshot(
        shard_pairs.mapInPandas(correlate_partition, correlation.LINKED_SENSOR_SCHEMA)
    )

    forest = linked.where(col("root") < col("sensor_id")).select("sensor_id", "root")
    zone_members = link_to_lowest(forest.toDF("node", "root")).toDF(
        "sensor_id", "zone_id"
    )
    zone_sizes = zone_members.groupBy("zone_id").agg(
        (count("*") + 1).alias("zone_size")
    )
    link_counts = linked.groupBy("sensor_id").agg(F.sum("n_links").alias("n_links"))
    sensor_zones = (
        building_sensors.join(zone_members, "sensor_id", "left")
        .join(link_counts, "sensor_id", "left")
        .withColumn("zone_id", coalesce("zone_id", "sensor_id"))
    )
    return (
        lookup_join(sensor_zones, zone_sizes, ["zone_id"], "left")
        .fillna({"zone_size": 1, "n_links": 0})
        .select("sensor_id", "building_id", "zone_id", "zone_size", "n_links")
    )


def _build_hourly_series(readings: DataFrame, hours_per_block: int) -> DataFrame:
    """Collect hourly cells into parallel `hours` and `cells` arrays per sensor and `block`."""
    entries = collect_list(
        struct(epoch_hour().alias("hours"), col("cell").alias("cells"))
    )
    block = floor_div(epoch_hour(), hours_per_block).alias("block")
    series = (
        aggregate_hourly(readings)
        .groupBy("sensor_id", block)
        .agg(entries.alias("series"))
    )
    return series.select("sensor_id", "block", "series.hours", "series.cells")


def _with_shard(sensors: DataFrame, sensors_per_shard: int) -> DataFrame:
    n_shards = ceil(count("*") / sensors_per_shard).alias("n_shards")
    joined = lookup_join(
        sensors, sensors.groupBy("building_id").agg(n_shards), ["building_id"]
    )
    return joined.withColumn("shard", pmod(xxhash64("sensor_id"), col("n_shards")))
