"""Detect gaps in sequence numbers without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS_PER_LEVEL = 16


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal missing ranges (`first`, `last`) in a column of distinct, non-null 64-bit integers.

    Values are compared within blocks of 65,536 consecutive integers. Each block is then merged into a
    single span for the next level, so no window exceeds 65,536 rows regardless of the distribution.
    """
    spans = df.select(
        F.lit(False).alias("is_gap"),
        F.col(column).alias("first"),
        F.col(column).alias("last"),
    )
    for bits in range(_BITS_PER_LEVEL, 65, _BITS_PER_LEVEL):
        spans = _merge_block_spans(spans, bits)
    return spans.filter("is_gap").select("first", "last")


def _merge_block_spans(spans: DataFrame, bits: int) -> DataFrame:
    """Merge each block's spans into one and emit the gaps between them. Each known gap gets its own block."""
    first = F.col("first")
    previous_last = F.col("previous_last")
    block_id = F.shiftright(first, bits) if bits < 64 else F.lit(0)
    block_window = Window.partitionBy("is_gap", "block").orderBy("first")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_block_start = previous_last.isNull()
    return (
        spans.withColumn("block", F.when(F.col("is_gap"), first).otherwise(block_id))
        .withColumns(
            {
                "previous_last": F.lag("last").over(block_window),
                "block_last": F.max("last").over(full_window),
            }
        )
        .filter(is_block_start | (previous_last + 1 < first))
        .select(
            (F.col("is_gap") | ~is_block_start).alias("is_gap"),
            F.when(is_block_start, first).otherwise(previous_last + 1).alias("first"),
            F.when(is_block_start, F.col("block_last"))
            .otherwise(first - 1)
            .alias("last"),
        )
    )
