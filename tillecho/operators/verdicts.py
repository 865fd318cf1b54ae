"""Join manual sentiment labels to their tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.functions.sentiment import SENTIMENT_LABELS
from tillecho.operators.facts import filter_customer_tweets
from tillecho.operators.joins import lookup_join


def get_labelled_texts(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each valid label to its customer tweet's `text`. Tweets are deduplicated; duplicate labels are kept."""
    valid_labels = labels.filter(F.col("verdict").isin(*SENTIMENT_LABELS))
    texts = filter_customer_tweets(tweets).select("tweet_id", "text")
    labelled_tweets = lookup_join(
        texts, valid_labels.select("tweet_id").distinct(), ["tweet_id"], "left_semi"
    ).distinct()
    return lookup_join(valid_labels, labelled_tweets, ["tweet_id"], "inner")
