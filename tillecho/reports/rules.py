"""Reports for finding unused, missing and incorrect brand rules.

Duplicate tweets are counted once. Tweets are tagged before the shuffle, so only their ids and tags
are shuffled for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillecho.functions.stats import share_of_total, total
from tillecho.operators.brands import BrandTagger
from tillecho.operators.facts import answering_accounts, filter_customer_tweets

# Exclude all-digit handles, which identify customers.
_HANDLE_PATTERN = r"@(\d*+[A-Za-z_]\w*)"


def rule_coverage(tweets: DataFrame, tagger: BrandTagger) -> DataFrame:
    """Count the customer tweets each rule matches and is applied to, and find the rule that most often overrides it."""
    match_counts = (
        tagger.with_matches(filter_customer_tweets(tweets))
        .filter(F.size("matches") > 0)
        .select("tweet_id", F.col("matches.priority").alias("priorities"))
        .distinct()
        .select(
            F.explode("priorities").alias("priority"),
            F.col("priorities")[0].alias("winner"),
        )
        .groupBy("priority", "winner")
        .count()
    )
    is_applied = F.col("priority") == F.col("winner")
    count = F.col("count")
    rule_stats = match_counts.groupBy("priority").agg(
        F.sum(count).alias("n_matched"),
        total(F.when(is_applied, count)).alias("n_won"),
        F.min_by("winner", F.when(~is_applied, F.struct(-count, "winner"))).alias(
            "top_rival"
        ),
    )
    rules = tagger.rules.select("priority", "brand")
    return rules.join(rule_stats, "priority", "left").fillna(
        {"n_matched": 0, "n_won": 0}
    )


def unknown_handles(tweets: DataFrame, tagger: BrandTagger, k: int = 100) -> DataFrame:
    """Return the `k` most mentioned handles in customer tweets that match no brand rule."""
    sort_order = [F.desc("n_tweets"), "handle"]
    return (
        tagger.with_brands(
            filter_customer_tweets(tweets).filter(F.col("text").rlike(_HANDLE_PATTERN))
        )
        .filter(F.size("brands") == 0)
        .select(
            "tweet_id",
            "author_id",
            F.explode(F.regexp_extract_all("text", F.lit(_HANDLE_PATTERN), 1)).alias(
                "handle"
            ),
        )
        .withColumn("handle", F.lower("handle"))
        .distinct()
        .groupBy("handle")
        .agg(
            F.count("*").alias("n_tweets"),
            F.count_distinct("author_id").alias("n_authors"),
        )
        .orderBy(*sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def tags_by_responder(tweets: DataFrame, tagger: BrandTagger) -> DataFrame:
    """Count customer tweets by brand tag and responding support account."""
    tags = tagger(filter_customer_tweets(tweets)).select("tweet_id", "brand").distinct()
    return (
        answering_accounts(tweets)
        .distinct()
        .join(tags, "tweet_id")
        .groupBy("account", "brand")
        .agg(F.count("*").alias("n_tweets"))
        .withColumns(
            {
                "account_share": share_of_total("n_tweets", "account"),
                "brand_share": share_of_total("n_tweets", "brand"),
            }
        )
    )
