"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from tillhouse.functions.names import quoted
from tillhouse.operators.frames import estimated_bytes, shuffle_partitions
from tillhouse.operators.key_filter import might_match

_KEY_HASH = "_key_hash"
# Limit the hash to two bytes because it is shuffled with every row and doesn't compress.
_KEY_HASH_MASK = 0xFFFF
_SALT = "_salt"
_MIN_SALTS = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _with_key_hash(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _KEY_HASH, xxhash64(*map(quoted, join_keys)).bitwiseAND(_KEY_HASH_MASK)
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    n_salts: int,
    how: str = "inner",
) -> DataFrame:
    """Join by salting each key in `rows` into `n_salts` buckets and replicating `other` for every salt.

    Intended for streams, where AQE can't split a hot key. `how` must not preserve unmatched
    rows of `other`. The salt is a hash of the row's values, so it is deterministic across retries.
    """
    salted = rows.withColumn(_SALT, pmod(F.hash(*map(quoted, rows.columns)), n_salts))
    replicated = other.withColumn(_SALT, explode(sequence(lit(0), lit(n_salts - 1))))
    # Spark's size estimate ignores the replication, so hint a sort-merge join to prevent a broadcast.
    return salted.join(replicated.hint("merge"), [*join_keys, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that is unique on the join key.

    Spark broadcasts a side only if it is under the session's broadcast threshold. Otherwise:

    * Batch input is shuffled, and AQE splits the skewed partitions. Spark skips that optimization
      if the lookup side is already partitioned by the key, or if a downstream operator would
      reuse the join's partitioning. Adding a hash of the key to the join keys prevents both.
    * Streaming input is salted. Using the square root of the partition count balances the
      remaining skew against the cost of replicating the lookup table.

    Deduplicate `rows` first: exact duplicates compress so well that AQE doesn't detect the skew.
    The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )

    if rows.isStreaming and not is_broadcastable(lookup):
        n_salts = max(_MIN_SALTS, math.isqrt(shuffle_partitions(rows.sparkSession)))
        return salted_join(rows, lookup, join_keys, n_salts, how)

    return (
        _with_key_hash(rows, join_keys)
        .join(_with_key_hash(lookup, join_keys), [_KEY_HASH, *join_keys], how)
        .drop(_KEY_HASH)
    )


def are_keys_broadcastable(keys_df: DataFrame) -> bool:
    """Return whether `lookup_join` would broadcast `keys_df`."""
    return is_broadcastable(_with_key_hash(keys_df, keys_df.columns))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a Bloom filter to `rows` ahead of a join to `keys_df`, unless the keys can be broadcast."""
    return (
        rows if are_keys_broadcastable(keys_df) else rows.filter(might_match(keys_df))
    )


def aggregate_matching_keys(
    rows: DataFrame, keys_df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `agg_fn(rows)` that match the distinct keys in `keys_df`. `agg_fn` must group by those keys.

    If the keys can be broadcast, unmatched rows are dropped first and never shuffled. Otherwise a
    Bloom filter drops most of them, and the remaining rows are aggregated before the exact join, so
    rows with a hot key are combined map-side before any shuffle.
    """

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return lookup_join(df, keys_df, keys_df.columns, "left_semi").selectExpr(
            *map(quoted, df.columns)
        )

    if are_keys_broadcastable(keys_df):
        return agg_fn(filter_by_keys(rows))
    return filter_by_keys(agg_fn(rows.filter(might_match(keys_df))))
