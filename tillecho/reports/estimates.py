"""Approximate reports based on sketches: bounded-size summaries built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.functions.sentiment import is_complaint, tokenize, bigrams
from tillecho.operators.facts import filter_timestamped_tweets
from tillecho.operators.frequent import frequent_values

# A sketch keeps 2^14 hashes: exact up to that many authors, and within 0.8% (one sigma) beyond.
SKETCH_BITS = 14


def complainer_summaries(facts: DataFrame) -> DataFrame:
    """Compute the complaint count and a theta sketch of `author_id` per brand and day.

    A theta sketch keeps the smallest hashes, so a union of sketches is unaffected by row order or
    duplicates. Author ids are hashed first because the sketch would skip an empty string.
    """
    author_hash = F.when(F.col("author_id").isNotNull(), F.xxhash64("author_id"))
    return (
        filter_timestamped_tweets(facts.filter(is_complaint()))
        .groupBy("brand", "day")
        .agg(
            F.count("*").alias("n_complaints"),
            F.theta_sketch_agg(author_hash, SKETCH_BITS).alias("authors"),
        )
    )


def complainers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries by month and overall (`all`). For any other period, filter the summaries first."""
    periods = F.array(
        F.substring(F.col("day").cast("string"), 1, len("YYYY-MM")), F.lit("all")
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("brand", "period")
        .agg(
            F.sum("n_complaints").alias("n_complaints"),
            F.theta_sketch_estimate(F.theta_union_agg("authors", SKETCH_BITS)).alias(
                "approx_authors"
            ),
        )
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate order value percentiles per state, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        lines.filter(F.col("order_id").isNotNull() & F.col("sales").isNotNull())
        .groupBy("state", "order_id")
        .agg(F.sum("sales").cast("double").alias("value"))
        .groupBy("state")
        .agg(F.count("*").alias("n_orders"), quantiles.alias("quantiles"))
        .select(
            "state",
            "n_orders",
            *[F.get("quantiles", i).alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def frequent_complaint_phrases(
    facts: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the bigrams that make up approximately `min_share` or more of all bigrams in complaints."""
    phrases = facts.filter(is_complaint()).select(
        F.explode(bigrams(tokenize(F.col("text")))).alias("phrase")
    )
    return frequent_values(phrases, "phrase", min_share)
