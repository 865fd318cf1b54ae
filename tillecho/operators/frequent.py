"""Find a column's frequent values (heavy hitters) in a single pass that shuffles only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTERS_PER_RESULT = 8
_TASKS_PER_MERGE = 256


def frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values whose `approx_count` is at least `min_fraction` of the exact row count, `n_total`.

    Counts come from a frequent-items sketch (Misra and Gries, 1982), with an error below one third of
    `min_fraction * n_total`. Per-task sketches are merged in two stages so that no task merges them all.
    """
    n_results = math.ceil(1.5 / min_fraction)
    n_counters = n_results * _COUNTERS_PER_RESULT
    return (
        df.withColumn("_merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("_merge")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows. Combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_results})")), "n_total"
        )
        .toDF(column, "approx_count", "n_total")
        .filter(F.col("approx_count") >= F.col("n_total") * min_fraction)
    )
