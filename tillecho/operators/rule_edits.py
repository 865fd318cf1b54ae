"""Apply edits to the brand rules and retag existing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.operators.facts import Enricher
from tillecho.operators.ranking import first_per_group


def apply_rule_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest valid edit for each priority. A `put` (upsert) requires a brand and a category."""
    is_upsert = (
        (F.col("edit_kind") == "put")
        & F.col("brand").isNotNull()
        & F.col("category").isNotNull()
    )
    latest_edits = first_per_group(
        edits.filter(is_upsert | (F.col("edit_kind") == "drop")),
        ["priority"],
        [F.desc("edit_id")],
    )
    upserts = (
        latest_edits.filter(is_upsert)
        .select(*rules.columns)
        .fillna({"is_fallback": False})
    )
    return rules.join(latest_edits, "priority", "left_anti").unionByName(upserts)


def retag(facts: DataFrame, tagger: Enricher) -> DataFrame:
    """Recompute the tags of all rows, keeping the previous values in `_old_brand` and `_old_category`.

    Keeping both in the same row allows changes to be detected later without joining two table versions.
    """
    with_old_tags = facts.withColumnsRenamed(
        {"brand": "_old_brand", "category": "_old_category"}
    )
    retagged = tagger(with_old_tags).withColumn(
        "brand_info", F.array("brand", "category")
    )
    return retagged.select(*facts.columns, "_old_brand", "_old_category")


def changed_tags(retagged: DataFrame) -> DataFrame:
    """Return the distinct tweets whose brand or category was changed by `retag`."""
    return (
        retagged.filter(
            (F.col("_old_brand") != F.col("brand"))
            | (F.col("_old_category") != F.col("category"))
        )
        .select("tweet_id", "_old_brand", "_old_category", "brand", "category")
        .toDF("tweet_id", "old_brand", "old_category", "new_brand", "new_category")
        .distinct()
    )
