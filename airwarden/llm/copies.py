"""Identify exact duplicates before a near-duplicate search, and label all rows afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot


def with_canonical_id(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add `original`, the minimum id among the rows with the same `key`. Scans `df` twice.

    Duplicates are aggregated map-side first, and only duplicate keys are joined back.
    """
    groups = df.groupBy(key).agg(
        F.min(id_column).alias("original"), count("*").alias("n")
    )
    duplicate_keys = snapshot(groups.filter(col("n") > 1).drop("n"))
    joined = lookup_join(df, duplicate_keys, [key], "left")
    return joined.withColumn("original", coalesce("original", id_column))


def with_component(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Add `component_id` by looking up `node_column` in `roots`, defaulting to the node itself."""
    components = roots.select(
        col("node").alias(node_column), col("root").alias("component_id")
    )
    joined = lookup_join(df, components, [node_column], "left")
    return joined.withColumn("component_id", coalesce("component_id", node_column))
