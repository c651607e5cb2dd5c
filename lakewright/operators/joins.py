"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lakewright.session import MIN_TASK_ROWS, get_conf_bytes, get_shuffle_parallelism
from lakewright.workspace import Stored, store

# The minimum support that `freqItems` accepts.
MIN_HOT_KEY_FRACTION = 1e-4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def broadcast_if_small(table: Stored) -> DataFrame:
    """Hint a broadcast join if the table's measured size is within the threshold, otherwise a sort-merge join."""
    return table.rows.hint(
        "broadcast"
        if table.size_bytes <= get_broadcast_threshold(table.rows.sparkSession)
        else "merge"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, which has at most one row per key. `how` is inner, left, left_semi or left_anti.

    The lookup is materialized, and broadcast if its size is within the session's threshold. Otherwise one pass over
    the join keys of `df` finds the hot keys. There are at most 10,000 of them, so their lookup rows are broadcast
    and their rows in `df` are not shuffled. All other keys use a regular shuffle join.
    """
    keys = list(keys)
    table = lookup if isinstance(lookup, Stored) else store(lookup)
    if table.size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(table.rows), keys, how)

    support = max(0.5 / get_shuffle_parallelism(df.sparkSession), MIN_HOT_KEY_FRACTION)
    key_hash = xxhash64(
        *[col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    is_hot_key = key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )
    hot_joined_df = df.filter(is_hot_key).join(
        broadcast(table.rows.filter(is_hot_key)), keys, how
    )
    # Without the hint, Spark would estimate the size from the compressed files and might still broadcast.
    return hot_joined_df.unionByName(
        df.filter(~is_hot_key).join(table.rows.hint("merge"), keys, how)
    )


def salted_join(
    df: DataFrame, other: Stored, key: str, rows_per_task: int = MIN_TASK_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    If `other` is too large to broadcast, each hot key's rows in `df` are spread over enough salt buckets to hold
    about `rows_per_task` rows each, and the key's rows in `other` are replicated to every bucket.
    """
    if other.size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(other.rows), key)
    df, num_salts = store(df).rows, coalesce("_tasks", lit(1))
    hot_keys = store(
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_task).alias("_tasks"))
        .filter("_tasks > 1")
    )
    salted_df, replicated_df = (
        lookup_join(side, hot_keys, [key], "left") for side in (df, other.rows)
    )
    salted_df = salted_df.withColumn("_salt", pmod(xxhash64(*df.columns), num_salts))
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"]).drop(
        "_tasks", "_salt"
    )
