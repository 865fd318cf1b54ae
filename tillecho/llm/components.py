"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass relabels every node with the lowest-ranked node reachable from it within any one task, then drops
self-loops. The graph shrinks geometrically, even along chains, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.kernels.forest import task_stars
from tillecho.operators.joins import lookup_join

STAR_SCHEMA = "node long, root long, rank long"

# A star contracts in two passes under a fixed node ordering; chains need the ordering to be reseeded.
_PASSES_PER_SEED = 2


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from edges (a, b) between 64-bit node IDs.

    Return (node, label) rows that `relabel` uses to assign a single ID to each component.
    """
    edges_df = materialize(edges_df.filter(F.col("a") != F.col("b")).distinct())
    pass_mappings = []
    while not edges_df.isEmpty():
        stars_df = edges_df.mapInArrow(
            partial(task_stars, len(pass_mappings) // _PASSES_PER_SEED), STAR_SCHEMA
        )
        mapping_df = materialize(
            stars_df.groupBy("node").agg(F.min_by("root", "rank").alias("label"))
        )
        edges_df = materialize(
            relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )
        pass_mappings.append(mapping_df)

    labels_df = pass_mappings.pop() if pass_mappings else edges_df.toDF("node", "label")
    for mapping_df in reversed(pass_mappings):
        labels_df = materialize(
            relabel(mapping_df, "label", labels_df).unionByName(
                labels_df.join(mapping_df, "node", "left_anti")
            )
        )
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their labels. Nodes without a label keep their ID."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("new_name")
    )
    return (
        lookup_join(df, lookup_df, [column])
        .withColumn(column, F.coalesce("new_name", column))
        .select(*df.columns)
    )
