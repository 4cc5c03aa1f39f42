"""Deduplicate the at-least-once alert topics into a table with one current row per alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from airwarden.functions.metrics import has
from airwarden.functions.times import DAY, period_number
from airwarden.operators.wire import decode_alerts
from airwarden.sources.stored import UpsertTable
from airwarden.sources.tables import conform_to_schema

CURRENT_ALERT_SCHEMA = """
    topic string, window_start timestamp_ntz, code string, t_avg double, h_avg double,
    message string, emitted_at timestamp_ntz, n_deliveries bigint, first_appended_at timestamp_ntz
"""

# Also store the latest record's append time, partition and offset to break ties with later loads.
_STORED_ALERT_SCHEMA = f"{CURRENT_ALERT_SCHEMA}, appended_at timestamp_ntz, partition_id bigint, record_offset bigint"


class AlertTable:
    """A table with one row per topic, window start and code, partitioned by the window's day.

    Values come from the record with the latest emission time; ties are broken by latest append
    time, then by highest partition and offset. Loads can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(
            spark, path, _STORED_ALERT_SCHEMA, period_number("window_start", DAY)
        )

    def load(self, records: DataFrame, load_id: str) -> None:
        """Upsert alert records, which must not overlap other loads. Idempotent per `load_id`."""
        alerts = decode_alerts(records).filter(has("window_start", "code"))
        deliveries = alerts.withColumns(
            {"n_deliveries": lit(1), "first_appended_at": col("appended_at")}
        )
        self._table.merge(deliveries, _deduplicate_alerts, load_id)

    def read(self) -> DataFrame:
        """Read the table, conformed to `CURRENT_ALERT_SCHEMA`."""
        return conform_to_schema(self._table.read(), CURRENT_ALERT_SCHEMA)


def _deduplicate_alerts(deliveries: DataFrame) -> DataFrame:
    order_cols = ["emitted_at", "appended_at", "partition_id", "record_offset"]
    alerts = deliveries.groupBy("topic", "window_start", "code").agg(
        F.max(struct(*order_cols, "t_avg", "h_avg", "message")).alias("winner"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("first_appended_at").alias("first_appended_at"),
    )
    return alerts.select("*", "winner.*").drop("winner")
