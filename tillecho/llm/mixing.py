"""Mix sources to target weights, using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponential random key divided by its quality,
and a source's documents are selected in key order until their cumulative size reaches the budget. Sizes are first
aggregated by key range, so only the range containing the cutoff is sorted, regardless of the size of the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.functions.constants import constant, let
from tillecho.llm.columns import (
    record,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    split_words,
)
from tillecho.llm.sampling import KeyRanges, uniform
from tillecho.operators.joins import lookup_join

Weights = Mapping[str, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count, and `quality`, the lexical diversity (Herdan's C) in the range (0, 1]."""

    def compute_metrics(words: Column) -> Column:
        lexical_diversity = F.log(F.size(F.array_distinct(words)) + 2) / F.log(
            F.size(words) + 2
        )
        return record(size=F.size(words).cast("long"), quality=lexical_diversity)

    return with_struct_fields(docs, let(split_words(sanitize_text()), compute_metrics))


def with_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (`doc_id`, `source`, `size`, `quality`) row to include.

    The budget is `budget_share` times the total size and is allocated to sources by weight. A source's `target` is
    capped at `max_epochs` times its `source_size`, and the excess is redistributed to the other sources. `weights` is
    either a mapping, in which unlisted sources have weight 0, or a sequence assigned round-robin to the sources in
    code point order, nulls last.

    Adds `source_size`, `target`, `copies` and `taken` (copies times size). Documents are never split, so a source
    misses its target by at most half a document. For this bound, rows with the same source, ID, size and quality
    count as one document. A null size is treated as 0, and rows without a positive quality are sampled last.
    Results are deterministic and independent of partitioning.
    """
    join_key = unique_column_name(docs, "group")
    plan_col = unique_column_name(docs, "plan")
    # Wrap the source in a struct to make the join key null-safe.
    source = record(is_null=F.col("source").isNull(), name=F.make_valid_utf8("source"))
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    sampling_key = -F.log(uniform(F.lit(seed), "doc_id", size)) / quality

    candidates = materialize(
        docs.select(
            source.alias("source"), size.alias("size"), sampling_key.alias("key")
        )
    )
    targets = _compute_source_targets(candidates, weights, budget_share, max_epochs)
    plans = targets.join(
        _compute_sampling_cutoffs(candidates, targets), "source", "left"
    )
    plans = materialize(
        plans.select(F.col("source").alias(join_key), F.struct("*").alias(plan_col))
    )

    plan = F.col(plan_col)
    is_sampled = (sampling_key < plan["last_key"]) | (
        (sampling_key == plan["last_key"]) & plan["takes_last"]
    )
    return (
        lookup_join(docs.withColumn(join_key, source), plans, [join_key])
        .withColumns({"source_size": plan["source_size"], "target": plan["target"]})
        .withColumn("copies", plan["epochs"] + F.when(is_sampled, 1).otherwise(0))
        .withColumn("taken", F.col("copies") * size)
        .drop(join_key, plan_col)
    )


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and add a zero-based `epoch` column."""
    epochs = F.transform(
        F.array_repeat(F.lit(0), F.col("copies")), lambda _, epoch: epoch
    )
    return planned_docs.withColumn("epoch", F.explode(epochs))


def _compute_source_targets(
    candidates: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size, split into full `epochs` and a remainder to sample (`rest`)."""
    sources = _with_source_weights(
        materialize(
            candidates.groupBy("source").agg(F.sum("size").alias("source_size"))
        ),
        weights,
    )
    size = F.col("source_size")
    weight = F.col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = size * max_epochs <= weight * budget_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_budget_per_weight = (
            (budget_share * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_budget_per_weight <= budget_per_weight:
            break
        budget_per_weight = next_budget_per_weight
    target = F.least(size * float(max_epochs), weight * budget_per_weight)
    epochs = F.floor(target / F.greatest(size, F.lit(1))).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        mapped_weight = F.try_element_at(
            constant(dict(weights), "map<string, double>"), F.col("source.name")
        )
        return sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(0.0)))
    ranges = KeyRanges.of(sources, "source")
    bucketed = sources.withColumn("range", ranges.holding(F.col("source")))
    counts = dict(bucketed.groupBy("range").count().collect())
    range_offsets = constant(
        [0, *accumulate(counts.get(range_id, 0) for range_id in range(ranges.last))],
        "array<bigint>",
    )
    source_index = (
        range_offsets[F.col("range")]
        + F.row_number().over(Window.partitionBy("range").orderBy("source"))
        - 1
    )
    weight = constant(list(weights), "array<double>")[
        (source_index % len(weights)).cast("int")
    ]
    return materialize(bucketed.withColumn("weight", weight).drop("range"))


def _compute_sampling_cutoffs(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the `last_key` that fills each source's remainder, and whether including it minimises the target error."""
    bucketed = candidates.withColumn(
        "range", KeyRanges.of(candidates, "key").holding(F.col("key"))
    )
    range_sizes = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = materialize(
        _find_remainder_boundary(
            range_sizes.join(targets.select("source", "rest"), "source"), "range"
        )
    )
    key_sizes = (
        lookup_join(bucketed, cutoff_ranges.drop("size"), ["source", "range"], "inner")
        .groupBy("source", "key", "rest")
        .agg(F.sum("size").alias("size"))
    )
    return _find_remainder_boundary(key_sizes, "key").select(
        "source",
        F.col("key").alias("last_key"),
        (2 * F.col("rest") >= F.col("size")).alias("takes_last"),
    )


def _find_remainder_boundary(sizes: DataFrame, order_col: str) -> DataFrame:
    """Return the row per source where the cumulative size reaches `rest`, with `rest` reduced by the preceding rows."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    remainders = sizes.withColumn("rest", F.col("rest") - preceding_size)
    return remainders.filter((F.col("rest") > 0) & (F.col("rest") <= F.col("size")))
