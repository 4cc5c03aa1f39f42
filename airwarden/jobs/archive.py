"""Reading archive maintenance: upsert new readings and roll up old ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide

from airwarden import schemas
from airwarden.functions.metrics import has, valid
from airwarden.functions.times import DAY, HOUR, floor_time, period_number
from airwarden.operators.wire import decode_readings
from airwarden.sources.storage import held
from airwarden.sources.stored import BatchTable, UpsertTable
from airwarden.sources.tables import conform_to_schema

CURRENT_READING_SCHEMA = f"{schemas.ARCHIVED_READING_SCHEMA}, origin string"

BUCKET_SCHEMA = """
    sensor_id bigint, bucket_start timestamp_ntz, n_readings bigint,
    t_count bigint, t_min double, t_max double, t_sum double,
    h_count bigint, h_min double, h_max double, h_sum double
"""

_PREFIX_BY_METRIC = {"temperature": "t", "humidity": "h"}


class ReadingArchive:
    """A stored table with one current reading per sensor and timestamp, partitioned by hour.

    The last reading received is kept; ties prefer origin `topic`, then higher temperature, then
    higher humidity. Because this is a max aggregation, loads can be repeated, split or reordered
    safely. Readings with a null sensor id or timestamp go to `rejects`, once per `load_no`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        hour = period_number("ts", HOUR)
        self.table = UpsertTable(spark, f"{path}/current", CURRENT_READING_SCHEMA, hour)
        self.rejects = BatchTable(spark, f"{path}/rejects", CURRENT_READING_SCHEMA)

    def merge_readings(self, readings: DataFrame, load_no: int) -> None:
        """Upsert typed readings that have a `received_at`, with the origin `archive`."""
        self._merge(readings.withColumn("origin", lit("archive")), load_no)

    def merge_records(self, records: DataFrame, load_no: int) -> None:
        """Decode and upsert the records of a readings topic, with the origin `topic`."""
        metadata_cols = {"received_at": col("appended_at"), "origin": lit("topic")}
        decoded = conform_to_schema(
            decode_readings(records).withColumns(metadata_cols), CURRENT_READING_SCHEMA
        )
        with held(decoded):
            self._merge(decoded, load_no, is_held=True)

    def _merge(
        self, candidates: DataFrame, load_no: int, is_held: bool = False
    ) -> None:
        has_key = has("sensor_id", "ts")
        self.rejects.append(candidates.filter(~has_key), load_no)
        self.table.merge(
            candidates.filter(has_key), _get_latest_readings, is_held=is_held
        )


def _get_latest_readings(candidates: DataFrame) -> DataFrame:
    # Structs compare field by field, with null lowest and NaN highest; "topic" > "archive".
    sort_key = struct("received_at", "origin", "temperature", "humidity")
    latest = candidates.groupBy("sensor_id", "ts").agg(F.max(sort_key).alias("winner"))
    return latest.select("sensor_id", "ts", "winner.*")


class ArchiveRollups:
    """Hourly and daily rollups of each sensor's valid values, stored as two tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        day = period_number("bucket_start", DAY)
        self.hours = UpsertTable(spark, f"{path}/hour", BUCKET_SCHEMA, day)
        self.days = UpsertTable(spark, f"{path}/day", BUCKET_SCHEMA, day)

    def condense(self, readings: DataFrame) -> None:
        """Replace the hourly rollups covered by `readings` and recompute their daily rollups.

        The readings are scanned once. Daily rollups are aggregated from the stored hourly ones,
        so a rerun over part of a day preserves the rest of that day.
        """
        key_cols = ["sensor_id", "bucket_start"]
        row_stats = {"n_readings": lit(1)}
        for metric, prefix in _PREFIX_BY_METRIC.items():
            row_stats[f"{prefix}_count"] = valid(metric).isNotNull().cast("int")
            row_stats |= {
                f"{prefix}_{stat}": valid(metric) for stat in ("min", "max", "sum")
            }
        readings_with_stats = readings.filter(has("sensor_id")).withColumns(row_stats)
        changed_days = self.hours.replace(
            _roll_up_buckets(readings_with_stats, floor_time("ts", HOUR)), key_cols
        )
        hourly = self.hours.read(changed_days)
        self.days.replace(
            _roll_up_buckets(hourly, floor_time("bucket_start", DAY)), key_cols
        )

    def read(self) -> DataFrame:
        """Read both rollups, labelled by `tier`, with each metric's count, min, max and mean."""
        hourly = self.hours.read().select(lit("hour").alias("tier"), "*")
        rollups = hourly.union(self.days.read().select(lit("day"), "*"))
        for prefix in _PREFIX_BY_METRIC.values():
            mean = try_divide(f"{prefix}_sum", f"{prefix}_count")
            rollups = rollups.withColumn(f"{prefix}_sum", mean)
            rollups = rollups.withColumnRenamed(f"{prefix}_sum", f"{prefix}_avg")
        return rollups


def _roll_up_buckets(buckets: DataFrame, bucket_start: Column) -> DataFrame:
    agg_fns = {"count": F.sum, "min": F.min, "max": F.max, "sum": F.sum}
    agg_exprs = [
        agg_fn(f"{prefix}_{stat}").alias(f"{prefix}_{stat}")
        for prefix in _PREFIX_BY_METRIC.values()
        for stat, agg_fn in agg_fns.items()
    ]
    grouped = buckets.groupBy("sensor_id", bucket_start.alias("bucket_start"))
    return grouped.agg(F.sum("n_readings").alias("n_readings"), *agg_exprs)
