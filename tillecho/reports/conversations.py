"""Reports on conversations between customers and support, reconstructed from reply links.

`tweets` contains both customer and support tweets, with `author_id` and `in_response_to_tweet_id`.
Duplicate tweets are counted once. Only ids and labels are shuffled, never the tweet text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.functions.dates import utc_date
from tillecho.functions.sentiment import is_complaint
from tillecho.operators.chains import find_chain_roots
from tillecho.operators.facts import (
    Enricher,
    enrich_where,
    filter_support_replies,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.joins import lookup_join
from tillecho.operators.ranking import exact_percentiles, value_counts

# Outcome of a conversation in which the original author never followed up.
SILENT = "Silent"

_PARENT_COLUMN = "in_response_to_tweet_id"


def find_conversation_roots(tweets: DataFrame) -> DataFrame:
    """Return each tweet's root tweet, depth and conversation size, or nulls if the replies form a cycle."""
    tweet_roots = find_chain_roots(
        tweets.select("tweet_id", _PARENT_COLUMN).distinct(), "tweet_id", _PARENT_COLUMN
    ).select(
        "tweet_id",
        F.col("end.tweet_id").alias("root_id"),
        F.col("hops").cast("int").alias("depth"),
    )
    conversation_sizes = materialize(
        tweet_roots.groupBy("root_id").agg(F.count("*").alias("n_tweets"))
    )
    return lookup_join(tweet_roots, conversation_sizes, ["root_id"]).select(
        "tweet_id", "root_id", "depth", "n_tweets"
    )


def summarize_outcomes(
    tweets: DataFrame, scorer: Enricher, tagger: Enricher
) -> DataFrame:
    """Aggregate conversations that start with a complaint by brand and outcome.

    The outcome is the sentiment label of the original author's deepest follow-up tweet.
    """
    customer = F.when(F.col("inbound"), F.col("author_id"))
    scored = enrich_where(tweets, customer.isNotNull(), scorer)
    nodes = enrich_where(scored, is_complaint(), tagger).select(
        "tweet_id",
        _PARENT_COLUMN,
        customer.alias("customer"),
        "sentiment_label",
        F.when(is_complaint(), F.col("brand")).alias("complaint_brand"),
    )
    is_follow_up = (F.col("hops") > 0) & (F.col("customer") == F.col("end.customer"))
    deepest_follow_up = F.max(
        F.when(is_follow_up, F.struct("hops", "tweet_id", "sentiment_label"))
    )
    return (
        find_chain_roots(
            nodes.distinct(),
            "tweet_id",
            _PARENT_COLUMN,
            carry=["customer", "complaint_brand"],
        )
        .filter(F.col("end.complaint_brand").isNotNull())
        .groupBy(
            F.col("end.tweet_id").alias("root_id"),
            F.col("end.complaint_brand").alias("brand"),
        )
        .agg(
            F.count("*").alias("n_tweets"),
            F.coalesce(deepest_follow_up["sentiment_label"], F.lit(SILENT)).alias(
                "outcome"
            ),
        )
        .groupBy("brand", "outcome")
        .agg(F.count("*").alias("n_cases"), F.avg("n_tweets").alias("mean_tweets"))
    )


def inherited_brands(tweets: DataFrame, tagger: Enricher) -> DataFrame:
    """Tag customer tweets that mention no brand with the brand of the nearest ancestor that mentions one."""
    mentions_brand = F.col("is_fallback").eqNullSafe(False)
    # Clear the parent of each tweet that mentions a brand so that it becomes a chain root.
    nodes = (
        tagger(tweets)
        .withColumns(
            {
                "specific": mentions_brand,
                _PARENT_COLUMN: F.when(~mentions_brand, F.col(_PARENT_COLUMN)),
            }
        )
        .select("tweet_id", _PARENT_COLUMN, "inbound", "specific", "brand", "category")
    )
    root_has_brand = F.col("end.specific")
    return (
        find_chain_roots(
            nodes.distinct(),
            "tweet_id",
            _PARENT_COLUMN,
            carry=["specific", "brand", "category"],
        )
        .filter(F.col("inbound") & ~F.col("specific"))
        .select(
            "tweet_id",
            *[
                F.when(root_has_brand, F.col("end")[name])
                .otherwise(F.col(name))
                .alias(name)
                for name in ("brand", "category")
            ],
            F.when(root_has_brand, F.col("end.tweet_id")).alias("source_tweet_id"),
            F.when(root_has_brand, F.col("hops").cast("int")).alias("hops"),
        )
    )


def response_times(facts: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count total and answered complaints per brand, with the exact median and p90 time to first response."""
    complaints = _timestamped_complaints(facts)
    wait_times = _first_responses(complaints, tweets).withColumn(
        "wait", F.col("answered") - F.col("asked")
    )
    wait_counts = value_counts(wait_times, "brand", "wait")
    return (
        complaints.groupBy("brand")
        .agg(F.count("*").alias("n_complaints"))
        .join(
            wait_counts.groupBy("brand").agg(F.sum("n").alias("n_answered")),
            "brand",
            "left",
        )
        .join(
            exact_percentiles(
                wait_counts, "brand", "wait", {"median_wait_s": 50, "p90_wait_s": 90}
            ),
            "brand",
            "left",
        )
        .fillna({"n_answered": 0})
    )


def daily_backlog(facts: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count new complaints, first responses and the end-of-day backlog per brand and UTC day with activity."""
    complaints = _timestamped_complaints(facts)

    def to_events(df: DataFrame, epoch_col: str, is_opening: bool) -> DataFrame:
        return df.select(
            "brand",
            utc_date(F.timestamp_seconds(epoch_col)).alias("day"),
            F.lit(is_opening).alias("opens"),
        )

    cumulative_window = Window.partitionBy("brand").orderBy("day")
    return (
        to_events(complaints, "asked", True)
        .union(to_events(_first_responses(complaints, tweets), "answered", False))
        .groupBy("brand", "day")
        .agg(
            F.count_if("opens").alias("n_made"),
            F.count_if(~F.col("opens")).alias("n_answered"),
        )
        .withColumn(
            "n_open",
            F.sum(F.col("n_made") - F.col("n_answered")).over(cumulative_window),
        )
    )


def _timestamped_complaints(facts: DataFrame) -> DataFrame:
    """Return distinct complaints that have a valid timestamp, with their brand and `asked` time in epoch seconds."""
    complaints = filter_timestamped_tweets(facts.filter(is_complaint())).withColumn(
        "asked", F.unix_seconds("parsed_date")
    )
    return materialize(complaints.select("tweet_id", "brand", "asked").distinct())


def _first_responses(complaints: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return answered complaints, with the first support reply's time in epoch seconds as `answered`.

    Replies timestamped before the complaint are ignored.
    """
    replies = filter_timestamped_tweets(
        with_tweet_timestamp(filter_support_replies(tweets))
    )
    reply_times = replies.select(
        F.col(_PARENT_COLUMN).alias("tweet_id"),
        F.unix_seconds("parsed_date").alias("answered"),
    )
    return (
        lookup_join(reply_times, complaints, ["tweet_id"], "inner")
        .filter(F.col("answered") >= F.col("asked"))
        .groupBy(*complaints.columns)
        .agg(F.min("answered").alias("answered"))
    )
