"""Prune table scans to the time ranges around a batch."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.dates import SECONDS_PER_DAY

# Inclusive (start, end) in epoch seconds.
Period = tuple[int, int]


def covering_periods(
    df: DataFrame, epoch_seconds: Column, margin: int, max_periods: int = 32
) -> list[Period]:
    """Return up to `max_periods` periods covering all `epoch_seconds` values, padded by `margin` on both sides.

    A single min-to-max period could span years because of one late-arriving row.
    Only distinct days are collected to the driver, so their number is bounded by the date range.
    """
    days = sorted(
        day
        for (day,) in df.select(F.floor(epoch_seconds / SECONDS_PER_DAY))
        .distinct()
        .collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    longest_gaps = heapq.nlargest(
        max_periods - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = [
        *days[:1],
        *(day for gap in sorted(longest_gaps) for day in gap),
        *days[-1:],
    ]
    return [
        (first * SECONDS_PER_DAY - margin, (last + 1) * SECONDS_PER_DAY + margin)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


def overlaps(
    range_start: Column, range_end: Column, periods: Sequence[Period]
) -> Column:
    """Build a predicate for whether a range of epoch seconds overlaps any period. Supports Parquet pushdown."""
    return reduce(
        or_,
        [(range_end >= start) & (range_start <= end) for start, end in periods],
        F.lit(False),
    )
