"""Bounded sampling for model fitting and balanced range partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillecho.functions.constants import constant
from tillecho.session import get_shuffle_partitions

_NUM_RANDOM_VALUES = 1 << 52
_RANGES_PER_PARTITION = 4
_MAX_RANGES = 50_000
_KEYS_PER_RANGE = 16


def uniform(*key_cols: Column | str) -> Column:
    """Hash the key to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (
        F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_RANDOM_VALUES)) + 0.5
    ) / _NUM_RANDOM_VALUES


def bounded_sample(df: DataFrame, limit: int, *key_cols: Column | str) -> DataFrame:
    """Sample at most `limit` rows by key hash, so the result does not depend on partitioning."""
    random_value = uniform(*key_cols)
    # Prefilter to about 2 * limit rows in total; a plain top-k would keep `limit` rows per task.
    return (
        df.filter(random_value < (2 * limit + 20) / max(df.count(), 1))
        .orderBy(random_value)
        .limit(limit)
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an ordered key with roughly equal row counts, indexed from 0 to `last`.

    Unlike with `repartitionByRange`, a key's range index can be used in any expression. Range i + 1 begins
    at `starts[i]`, which is the key of an existing row.
    """

    starts: Column
    last: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> KeyRanges:
        n_keys = _KEYS_PER_RANGE * min(
            _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
        )
        keys = df.select(column)
        sample = (
            keys.sample(min(1.0, n_keys / max(keys.count(), 1)), seed=0)
            .orderBy(column)
            .limit(2 * n_keys)
        )
        boundary_rows = sample.collect()[_KEYS_PER_RANGE::_KEYS_PER_RANGE]
        starts = [
            row.asDict(recursive=True)[column] for row, _ in groupby(boundary_rows)
        ]
        return cls(
            constant(starts, ArrayType(keys.schema[column].dataType)), len(starts)
        )

    def holding(self, key: Column) -> Column:
        """Return the index of the range containing `key`, using binary search."""
        steps = constant(
            [1 << bit for bit in reversed(range(self.last.bit_length()))], "array<int>"
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda index, step: F.when(
                F.get(self.starts, index + step - 1) <= key, index + step
            ).otherwise(index),
        )
