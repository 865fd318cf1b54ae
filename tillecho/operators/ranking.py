"""Top-k rows and exact percentiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.folders import checkpoint

_BUCKET_BITS = 14


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so no task receives an entire skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Like `top_per_group`, but deduplicates rows. Only exact duplicates may tie in `order_by`.

    Each task first filters to its local top `k` distinct rows, so only those are shuffled for deduplication.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy(*keys, "_task").orderBy(*order_by)
    )
    candidates = (
        df.withColumn("_task", F.spark_partition_id())
        .withColumn("_rank", local_rank)
        .filter(F.col("_rank") <= k)
    )
    return top_per_group(candidates.select(*df.columns).distinct(), keys, order_by, k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def value_counts(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the row count `n` per key and value, including nulls. Checkpointed to avoid recomputation."""
    return checkpoint(df.groupBy(key_col, value_col).agg(F.count("*").alias("n")))


def exact_percentiles(
    counts: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of integer values per key from `value_counts`, at rank ceil(percent / 100 * n).

    To avoid sorting a whole group in one task, values are bucketed into ranges of 16,384. Cumulative
    bucket counts identify the bucket containing each rank, and only that bucket is sorted.
    """
    bucketed = counts.filter(F.col(value_col).isNotNull()).withColumn(
        "bucket", F.shiftright(value_col, _BUCKET_BITS)
    )
    key_window = Window.partitionBy(key_col)
    target_rank = F.expr("(n_values * percent + 99) div 100")
    target_buckets = (
        bucketed.groupBy(key_col, "bucket")
        .agg(F.sum("n").alias("in_bucket"))
        .withColumn(
            "below",
            F.sum("in_bucket").over(key_window.orderBy("bucket")) - F.col("in_bucket"),
        )
        .withColumn("n_values", F.sum("in_bucket").over(key_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place_in_bucket", target_rank - F.col("below"))
        .filter(F.col("place_in_bucket").between(1, F.col("in_bucket")))
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(key_col, "bucket", "percent").orderBy(value_col)
    )
    return (
        bucketed.join(target_buckets, [key_col, "bucket"])
        .withColumn("reached", cumulative_count >= F.col("place_in_bucket"))
        .filter("reached")
        .groupBy(key_col)
        .agg(
            *[
                F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(name)
                for name, p in percentiles.items()
            ]
        )
    )
