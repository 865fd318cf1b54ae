"""Customer sentiment and complaint reports by brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.folders import checkpoint
from tillecho.functions.dates import (
    calendar_day_window,
    iso_weekday,
    utc_hour,
    week_start,
)
from tillecho.functions.sentiment import SENTIMENT_LABELS, is_complaint, tokenize
from tillecho.functions.stats import ratio, share_of_total
from tillecho.operators.facts import filter_timestamped_tweets
from tillecho.operators.ranking import top_distinct_per_group, top_per_group
from tillecho.reports.daily import complaints_by_day, tweet_count_aggregates


def brand_scorecard(facts: DataFrame) -> DataFrame:
    """Compute each brand's tweet volume, sentiment distribution and share of voice within its industry."""
    label_counts = [
        F.count_if(F.col("sentiment_label") == label).alias(f"n_{label.lower()}")
        for label in SENTIMENT_LABELS
    ]
    return (
        facts.groupBy("brand", "category")
        .agg(
            F.count("*").alias("n_tweets"),
            *label_counts,
            F.avg("sentiment_score").alias("mean_score"),
        )
        .withColumns(
            {
                "complaint_share": ratio("n_negative", "n_tweets"),
                "voice_share": share_of_total("n_tweets", "category"),
            }
        )
    )


def complaint_spikes(
    facts: DataFrame,
    baseline_days: int = 28,
    min_baseline_days: int = 14,
    z_threshold: int = 3,
    min_complaints: int = 3,
) -> DataFrame:
    """Find days when a brand's complaints are more than `z_threshold` standard deviations above its baseline mean.

    Days missing from the entire feed are excluded from the baseline; other days without complaints count as 0.
    The comparison uses exact integer arithmetic, so a count equal to the threshold is never a spike.
    """
    counts = checkpoint(complaints_by_day(facts, "brand"))
    baseline_window = calendar_day_window(-baseline_days, -1)
    feed_days = (
        counts.select("day")
        .distinct()
        .withColumn("n_days", F.count("*").over(baseline_window))
    )

    count = F.col("n_complaints").cast("decimal(18,0)")
    n = F.col("n_days")
    scaled_deviation = n * count - F.col("sum")
    scaled_variance = n * F.col("squares") - F.col("sum") * F.col("sum")
    return (
        counts.withColumn(
            "sum",
            F.coalesce(
                F.sum(count).over(baseline_window.partitionBy("brand")), F.lit(0)
            ),
        )
        .withColumn(
            "squares",
            F.coalesce(
                F.sum(count * count).over(baseline_window.partitionBy("brand")),
                F.lit(0),
            ),
        )
        .join(feed_days.filter(n >= min_baseline_days), "day")
        .filter((count >= min_complaints) & (scaled_deviation > 0))
        .filter(
            scaled_deviation * scaled_deviation * (n - 1)
            > z_threshold**2 * n * scaled_variance
        )
        .select(
            "brand",
            "day",
            "n_complaints",
            ratio("sum", n).alias("baseline_mean"),
            F.sqrt(ratio(scaled_variance, n * (n - 1))).alias("baseline_sd"),
        )
    )


def weekly_top_brands(facts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` brands by complaint count per industry and week, with the previous week's count."""
    previous_week_window = calendar_day_window(-7, -7, "week_start").partitionBy(
        "category", "brand"
    )
    weekly_counts = (
        filter_timestamped_tweets(facts.filter(is_complaint()))
        .groupBy(week_start(F.col("day")).alias("week_start"), "category", "brand")
        .agg(F.count("*").alias("n_complaints"))
        .withColumn(
            "previous_complaints",
            F.coalesce(F.sum("n_complaints").over(previous_week_window), F.lit(0)),
        )
    )
    top_brands = top_per_group(
        weekly_counts, ["week_start", "category"], [F.desc("n_complaints"), "brand"], k
    )
    return top_brands.select(
        "week_start",
        "category",
        "place",
        "brand",
        "n_complaints",
        "previous_complaints",
    )


def tweets_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count each industry's tweets and complaints by UTC weekday and hour."""
    return (
        filter_timestamped_tweets(facts)
        .groupBy(
            "category",
            iso_weekday(F.col("day")).alias("weekday"),
            utc_hour(F.col("parsed_date")).alias("hour"),
        )
        .agg(*tweet_count_aggregates())
        .withColumn("complaint_share", ratio("n_complaints", "n_tweets"))
    )


def most_negative_tweets(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most negative distinct tweets per brand, breaking ties by newest first."""
    output_cols = ["tweet_id", "text", "sentiment_score", "parsed_date"]
    complaints = facts.filter(is_complaint()).select("brand", *output_cols)
    order_by = ["sentiment_score", F.desc_nulls_last("parsed_date"), "tweet_id"]
    return top_distinct_per_group(complaints, ["brand"], order_by, k).select(
        "brand", "place", *output_cols
    )


def complaint_terms(
    facts: DataFrame,
    lexicon: DataFrame,
    k: int = 10,
    min_length: int = 3,
    min_complaints: int = 3,
) -> DataFrame:
    """Return the `k` terms that best distinguish each brand's complaints from its other tweets.

    Lexicon words are excluded because they determine which tweets are labelled as complaints.
    """
    terms = (
        facts.withColumn("term", F.explode(F.array_distinct(tokenize(F.col("text")))))
        .filter(F.length("term") >= min_length)
        .groupBy("brand", "term")
        .agg(
            F.count_if(is_complaint()).alias("n_complaints"),
            F.count_if(~is_complaint()).alias("n_other"),
        )
        .filter(F.col("n_complaints") >= min_complaints)
        .join(lexicon.select(F.col("word").alias("term")), "term", "left_anti")
        .withColumn("ratio", (F.col("n_complaints") + 1) / (F.col("n_other") + 1))
    )
    top_terms = top_per_group(
        terms, ["brand"], [F.desc("ratio"), F.desc("n_complaints"), "term"], k
    )
    return top_terms.select(
        "brand", "place", "term", "n_complaints", "n_other", "ratio"
    )


def co_mentions(tweets: DataFrame) -> DataFrame:
    """Count brand co-occurrences in scored tweets that have a sorted `brands` array.

    Tweets are deduplicated and pre-aggregated by brand set. Pairs are generated once within each distinct set,
    so the number of pairs depends on the rules rather than on tweet volume.
    """
    brand_sets = checkpoint(
        tweets.filter(F.size("brands") > 0)
        .select("tweet_id", "brands", "sentiment_score")
        .distinct()
        .groupBy("brands")
        .agg(*tweet_count_aggregates())
        .select("*", F.posexplode("brands").alias("position", "brand_a"))
    )
    mentions = brand_sets.groupBy("brand_a").agg(F.sum("n_tweets").alias("n_a"))
    return (
        brand_sets.withColumn(
            "brand_b",
            F.explode(F.slice("brands", F.col("position") + 2, F.size("brands"))),
        )
        .groupBy("brand_a", "brand_b")
        .agg(
            F.sum("n_tweets").alias("n_tweets"),
            F.sum("n_complaints").alias("n_complaints"),
        )
        .join(mentions, "brand_a")
        .join(mentions.toDF("brand_b", "n_b"), "brand_b")
        .withColumn(
            "overlap",
            ratio("n_tweets", F.col("n_a") + F.col("n_b") - F.col("n_tweets")),
        )
        .select("brand_a", "brand_b", "n_tweets", "n_complaints", "overlap")
    )
