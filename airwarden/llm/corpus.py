"""Input preprocessing and offset assignment shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_running_aggregates
from airwarden.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON sorts first.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    non_null = df.filter(col(id_column).isNotNull())
    id_counts = non_null.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = id_counts.filter(col("count") > 1).select("id")
    if duplicate_ids.isEmpty():
        return non_null
    packed = non_null.select(col(id_column).alias("id"), struct("*").alias("row"))
    duplicates = lookup_join(packed, duplicate_ids, ["id"], "left_semi")
    deduplicated = duplicates.groupBy("id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return (
        lookup_join(packed, duplicate_ids, ["id"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and `extra_columns`."""
    doc_id = col("doc_id").cast("bigint")
    return deduplicate_by_id(
        documents.select(doc_id, text_or_empty().alias("text"), *extra_columns)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def with_shuffled_offset(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    size: Column,
    seed: int = 0,
) -> DataFrame:
    """Add the offset `begins`: the exclusive running sum of `size` per key, in seeded random order.

    The order depends only on `id_columns` and the seed. To handle skew, every key is summed in
    more blocks than there are shuffle partitions, so a hot key is distributed like any other.
    Scans `df` twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = xxhash64(*id_columns, lit(seed))
    block = shiftright(sort_hash, 64 - n_partitions.bit_length())
    with_sort_key = df.withColumn("turn", struct(sort_hash.alias("draw"), *id_columns))
    with_offsets = with_running_aggregates(
        with_sort_key, keys, "turn", block, F.sum, begins=size.cast("bigint")
    )
    return with_offsets.fillna({"begins": 0}).drop("turn")
