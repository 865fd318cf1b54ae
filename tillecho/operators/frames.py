"""General-purpose DataFrame and query plan helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.jvm import estimate_size_bytes
from tillecho.session import parallelism

_MIN_BYTES_PER_TASK = 128 * 1024
_WELL_SPLIT_BYTES = 6 * 1024 * 1024


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but prevents expensive expressions from being evaluated more than once.

    Catalyst inlines a column's expression into every filter on that column. It can't push those filters
    through a generator, so the values are wrapped in a single-row generator as an optimization barrier.
    """
    passthrough_cols = [
        quoted_col(name) for name in rows.columns if name not in columns
    ]
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def target_partition_count(
    rows: DataFrame, max_bytes_per_core: int = _WELL_SPLIT_BYTES
) -> int | None:
    """Return the target partition count for a small input, or None if no repartition is needed.

    A few megabytes of Parquet are read by only one or two tasks, but contain enough text to keep every
    core busy. Inputs of at least `max_bytes_per_core` per core already split well.
    """
    cores = parallelism(rows.sparkSession)
    input_bytes = estimate_size_bytes(rows)
    n_partitions = min(cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        n_partitions
        if n_partitions > 1 and input_bytes < cores * max_bytes_per_core
        else None
    )


def repartition_if_needed(rows: DataFrame, n_partitions: int | None) -> DataFrame:
    """Repartition evenly into `n_partitions` partitions, if set."""
    return rows.repartition(n_partitions) if n_partitions else rows


def decimals_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting. Money is summed and compared as exact decimals first."""
    decimal_cols = [
        name for name, data_type in rows.dtypes if data_type.startswith("decimal")
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
