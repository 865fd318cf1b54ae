"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import constant
from tillecho.jvm import get_broadcast_threshold, estimate_size_bytes
from tillecho.operators.frames import quoted_col
from tillecho.operators.frequent import frequent_values
from tillecho.session import get_shuffle_partitions

# Minimum fraction of rows for a key to count as hot. This caps the number of hot keys at about 1,000.
_HOT_KEY_SHARE = 0.001
_MIN_HOT_KEY_ROWS = 100

# Keep salt buckets much smaller than a partition so that hashing distributes them evenly.
_SALTS_PER_PARTITION = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its fraction of the rows, estimated in one pass with a fixed-size sketch."""
    frequent = frequent_values(
        rows.select(F.xxhash64(*keys).alias("key")), "key", _HOT_KEY_SHARE
    )
    return {
        key: count / n_total
        for key, count, n_total in frequent.collect()
        if count >= _MIN_HOT_KEY_ROWS
    }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key. `how` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it fits the threshold. Otherwise both sides are shuffled, with hot keys
    salted and their lookup rows replicated for each salt. Detecting hot keys takes an extra scan of
    `rows`, so either materialize it first or pass the result of `hot_keys` as `hot`.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if hot is None:
        hot = {} if rows.isStreaming else hot_keys(rows, keys)
    if not hot:
        return rows.join(lookup, list(keys), how)

    is_hot = F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key}L' for key in hot)})"
    )
    n_buckets = get_shuffle_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    salt_counts = constant(
        {str(key): math.ceil(share * n_buckets) for key, share in hot.items()},
        "map<string, int>",
    )
    n_salts = F.when(
        is_hot, salt_counts.cast("map<bigint, int>")[F.xxhash64(*keys)]
    ).otherwise(1)
    # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it is stable across task retries.
    hashable_cols = [
        quoted_col(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_col = "_salt".ljust(1 + max(map(len, [*rows.columns, *lookup.columns])), "_")
    salted = rows.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)
