"""Predict which support account a tweet should be routed to, based on past replies.

A single word, such as a handle or a product name, usually identifies the account, while the rest of a
tweet is generic. The model is therefore a decision list (Yarowsky, 1994): each word maps to one account,
and the highest-confidence word in a tweet determines the prediction. The model is a DataFrame, so
neither the vocabulary nor the set of accounts has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.models.text import extract_tokens
from tillecho.operators.facts import (
    answering_accounts,
    filter_customer_tweets,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.joins import lookup_join
from tillecho.operators.ranking import first_per_group

# Pseudocount of incorrect predictions added to every word, to avoid overconfidence in rare words.
_CONFIDENCE_SMOOTHING = 2

# Token appended to every text. It maps to the most frequent account.
_FALLBACK_TOKEN = ""


def learn_routing_keywords(examples: DataFrame) -> DataFrame:
    """Return the most frequent `account` for each `word`, with its smoothed share as `confidence`."""
    counts = _explode_words(examples, "account").groupBy("word", "account").count()
    top_account = F.min_by("account", F.struct(-F.col("count"), "account"))
    confidence = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    return counts.groupBy("word").agg(
        top_account.alias("account"), confidence.alias("confidence")
    )


def route(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return `predicted_account` and `confidence` per tweet ID. Both are null if `keywords` is empty."""
    candidates = lookup_join(_explode_words(tweets, "tweet_id"), keywords, ["word"])
    best_matches = first_per_group(
        candidates, ["tweet_id"], [F.desc_nulls_last("confidence"), "account"]
    )
    return best_matches.select(
        "tweet_id", F.col("account").alias("predicted_account"), "confidence"
    )


def get_responders(tweets: DataFrame) -> DataFrame:
    """Return the responding `account` per answered `tweet_id`, taking the first by name if several replied."""
    return (
        answering_accounts(tweets)
        .groupBy("tweet_id")
        .agg(F.min("account").alias("account"))
    )


def split_by_age(
    tweets: DataFrame, recent_days: int = 56
) -> tuple[DataFrame, DataFrame]:
    """Split timestamped customer tweets into older, deduplicated training tweets and recent tweets to route."""
    customer_tweets = filter_timestamped_tweets(
        with_tweet_timestamp(filter_customer_tweets(tweets))
    ).select("tweet_id", "day", "text")
    is_recent = (
        F.datediff(F.lit(customer_tweets.agg(F.max("day")).first()[0]), "day")
        < recent_days
    )
    return customer_tweets.filter(~is_recent).drop(
        "day"
    ).distinct(), customer_tweets.filter(is_recent)


def _explode_words(tweets: DataFrame, *keep_cols: str) -> DataFrame:
    words = F.array_append(
        F.array_distinct(extract_tokens(F.col("text"))), _FALLBACK_TOKEN
    )
    return tweets.select(*keep_cols, F.explode(words).alias("word"))
