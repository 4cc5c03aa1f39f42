"""Joins between a large, possibly skewed fact table and a smaller lookup table of unknown size."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DatetimeType,
    IntegralType,
    StringType,
    StructField,
)

from airwarden.settings import BROADCAST_LIMIT, ROWS_PER_SALT, STREAM_SALTS

_SLOT_BYTES = 8
_HASH_ENTRY_BYTES = 32

# Keys ranked beyond this limit hold too small a fraction of the rows to cause skew.
_MAX_HOT_KEYS = 10_000


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_SLOT_BYTES)
    else:
        content = to_json(field.name)
    return coalesce(octet_length(content), lit(0)).cast("bigint") + _SLOT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of `df` with one aggregation and check it against the broadcast limit."""
    row_bytes = reduce(
        add, map(_estimate_field_bytes, df.schema.fields), lit(_HASH_ENTRY_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT.of(
        df.sparkSession
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join batch or streaming `facts` to a static `lookup` on the `on` keys and any `condition`.

    A small lookup table is broadcast to avoid shuffling the facts. A larger one is joined on a
    salted key, so that no task receives all the rows of a hot key. AQE skew handling is not
    enough, as it does not apply to streaming queries or ahead of some aggregations.

    `how` must be an inner join or any kind of left join. Size estimation evaluates `lookup`, so
    checkpoint it first if it is expensive, or pass an earlier `fits_broadcast` result as `small`.
    """
    join_keys = list(on)
    if fits_broadcast(lookup) if small is None else small:
        lookup = broadcast(lookup)
    else:
        facts, lookup = _salt_join_inputs(facts, lookup, join_keys)
        join_keys.append("salt")
    key_aliases = {key: f"side_{key}" for key in join_keys}
    predicates = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = facts.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    )
    return joined.drop("salt", *key_aliases.values())


def _salt_join_inputs(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each fact row and replicate each lookup row for every salt of its key.

    For batch input, only the detected hot keys get multiple salts. Hot keys in a stream cannot
    be known in advance, so every key gets the same number of salts.
    """
    spark = facts.sparkSession
    n_salts = col("n_salts")
    hot_keys = None if facts.isStreaming else _find_hot_keys(facts, keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("n_salts", lit(STREAM_SALTS.of(spark)))
        return df.join(broadcast(hot_keys), keys, "left").fillna({"n_salts": 1})

    fact_salt = pmod(_salt_hash(facts), n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    return (
        with_salt_count(facts).select(*facts.columns, fact_salt.alias("salt")),
        with_salt_count(lookup).select(
            *lookup.columns, explode(all_salts).alias("salt")
        ),
    )


def _salt_hash(facts: DataFrame) -> Column:
    """Return a hash that varies across a key's rows and is stable across task retries.

    Integer and datetime columns distinguish rows within an input partition, and the partition ID
    spreads even identical rows. Fractional columns are excluded because a recomputed sum may
    round differently.
    """
    hash_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, (IntegralType, DatetimeType))
    ]
    return F.hash(lit(0), *hash_cols).cast("bigint") + spark_partition_id()


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hottest keys and their `n_salts`, materialised so that both join sides agree."""
    spark = facts.sparkSession
    n_salts = ceil(count("*") / ROWS_PER_SALT.of(spark)).alias("n_salts")
    hot_keys = facts.groupBy(*keys).agg(n_salts).filter(col("n_salts") > 1)
    return spark.createDataFrame(
        hot_keys.orderBy(desc("n_salts")).limit(_MAX_HOT_KEYS).toArrow()
    )
