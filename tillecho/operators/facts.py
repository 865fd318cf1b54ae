"""Transformations that build the two fact tables, shared by backfills and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.feeds import SALES, TWEETS
from tillecho.functions.dates import order_day, parse_tweet_timestamp, utc_date
from tillecho.operators.frames import with_columns_once
from tillecho.operators.gender import with_gender

# A transformation that adds columns to a DataFrame with a `text` column, such as SentimentScorer or BrandTagger.
Enricher = Callable[[DataFrame], DataFrame]

FACT_SCHEMAS = {
    SALES: (
        "order_id string, order_date string, customer_name string, category string, sub_category string, "
        "sales double, quantity int, discount double, profit double, state string, gender_predicted string, "
        "parsed_date date"
    ),
    TWEETS: (
        "tweet_id string, inbound boolean, created_at string, text string, sentiment_score double, "
        "brand_info array<string>, brand string, category string, sentiment_label string, parsed_date timestamp"
    ),
}


def filter_customer_tweets(tweets: DataFrame) -> DataFrame:
    """Return tweets where `inbound` is true. Nulls are excluded."""
    return tweets.filter(F.col("inbound"))


def filter_support_replies(tweets: DataFrame) -> DataFrame:
    """Return tweets from support accounts that reply to another tweet."""
    return tweets.filter(
        ~F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull()
    )


def answering_accounts(tweets: DataFrame) -> DataFrame:
    """Return the parent `tweet_id` and the replying `account` for each support reply with a known author."""
    replies = filter_support_replies(tweets).filter(F.col("author_id").isNotNull())
    return replies.select(
        F.col("in_response_to_tweet_id").alias("tweet_id"),
        F.col("author_id").alias("account"),
    )


def with_tweet_timestamp(tweets: DataFrame) -> DataFrame:
    """Add `parsed_date`, the timestamp parsed from `created_at`, or null if parsing fails."""
    return tweets.withColumn("parsed_date", parse_tweet_timestamp(F.col("created_at")))


def filter_timestamped_tweets(tweets: DataFrame) -> DataFrame:
    """Keep tweets with a non-null `parsed_date` and add its UTC date as `day`."""
    parsed = with_columns_once(tweets, parsed_date=F.col("parsed_date"))
    return parsed.filter(F.col("parsed_date").isNotNull()).withColumn(
        "day", utc_date(F.col("parsed_date"))
    )


def filter_dated_sales(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a valid `order_date` and add the parsed date as `day`."""
    return with_columns_once(order_lines, day=order_day(F.col("order_date"))).filter(
        F.col("day").isNotNull()
    )


def fact_day(facts: DataFrame) -> Column:
    """Return either fact table's `parsed_date` as a date, using UTC for timestamps."""
    parsed_date = F.col("parsed_date")
    return (
        parsed_date
        if dict(facts.dtypes)["parsed_date"] == "date"
        else utc_date(parsed_date)
    )


def enrich_where(df: DataFrame, condition: Column, enricher: Enricher) -> DataFrame:
    """Limit enrichment work to rows matching `condition`. The enricher sees a null `text` for all other rows."""
    masked = df.withColumns(
        {"_whole_text": F.col("text"), "text": F.when(condition, F.col("text"))}
    )
    return enricher(masked).withColumn("text", F.col("_whole_text")).drop("_whole_text")


def build_sales_facts(
    order_lines: DataFrame, name_lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one `fact_sales` row per order line, with the `keep` columns first. No rows are filtered out."""
    return with_gender(order_lines, name_lookup).select(
        *keep,
        *[F.col(field.name).cast(field.type) for field in SALES.pick()],
        "gender_predicted",
        order_day(F.col("order_date")).alias("parsed_date"),
    )


def tweet_facts(
    tweets: DataFrame, scorer: Enricher, tagger: Enricher, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one `fact_tweets` row per customer tweet, with the `keep` columns first."""
    return with_tweet_timestamp(tagger(scorer(filter_customer_tweets(tweets)))).select(
        *keep,
        F.col("tweet_id").cast("string"),
        "inbound",
        "created_at",
        "text",
        "sentiment_score",
        F.array("brand", "category").alias("brand_info"),
        "brand",
        "category",
        "sentiment_label",
        "parsed_date",
    )


def with_flat_brand_info(facts: DataFrame) -> DataFrame:
    """Flatten `brand_info` to a `brand|category` string, for tools that cannot display arrays."""
    return facts.withColumn("brand_info", F.array_join("brand_info", "|"))
