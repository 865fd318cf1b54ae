"""A sort-merge range join that matches keys to their prefixes.

The keys that share a prefix form an interval in sort order, and any two such intervals are either nested or
disjoint. A single sweep over the sorted endpoints and keys can therefore track the stack of open intervals at
each key. Neither side has to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillecho.llm.columns import record
from tillecho.llm.sampling import KeyRanges


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add `stack` to materialized probes: the `entry` of every prefix that matches their `key`, shortest first.

    `prefixes` must have one row per `key`. Probes need a non-negative `row`, which spreads skewed keys across
    multiple ranges. Each range is swept independently, along with the intervals that overlap it.
    """
    sentinel_row = F.lit(-1).cast("long")
    # 0xFF never occurs in valid UTF-8, so this bound sorts after every string that starts with the prefix.
    upper_bound = F.concat("key", F.unhex(F.lit("FF")).cast("string"))
    points = probes.withColumn("place", F.struct("key", "row"))
    intervals = prefixes.select(
        record(key=F.col("key"), row=sentinel_row).alias("opens"),
        record(key=upper_bound, row=sentinel_row).alias("closes"),
        "entry",
    )
    ranges = KeyRanges.of(
        points.select("place").union(intervals.select("opens")), "place"
    )
    overlapping_ranges = F.sequence(
        ranges.holding(F.col("opens")), ranges.holding(F.col("closes"))
    )
    push = record(place=F.col("opens"), step=F.lit(1))
    pop = record(place=F.col("closes"), step=F.lit(-1))
    endpoints = intervals.withColumn("range", F.explode(overlapping_ranges)).select(
        "range", "entry", F.inline(F.array(push, pop))
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    last_pushed = [
        F.last(
            F.when((F.col("step") == 1) & (F.col("depth") == level), F.col("entry")),
            ignorenulls=True,
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    return (
        points.withColumns({"range": ranges.holding(F.col("place")), "step": F.lit(0)})
        .unionByName(endpoints, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(F.array(*last_pushed), 1, F.col("depth")))
        .filter(F.col("step") == 0)
        .select(*probes.columns, "stack")
    )
