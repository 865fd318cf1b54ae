"""Data quality plans that check the feeds for completeness, duplicates, latency and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import FEEDS, SALES, TWEETS
from tillecho.operators.facts import (
    filter_dated_sales,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.frames import union_all
from tillecho.reports import delivery
from tillecho.sources.tables import Tables


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types on each topic to find fields that the fact tables drop or set to null.

    Returns one row per feed, top-level `field` and `value_kind`, with the offset at which it first appeared.
    `declared` indicates whether the fact table reads the field. Messages that aren't JSON objects are ignored.
    """
    tables = Tables(spark, data_dir)
    return union_all(
        delivery.field_census(tables.topic(feed).read(spark), feed) for feed in FEEDS
    )


def sales_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sequence numbers to detect sales rows that were lost or duplicated around producer restarts.

    A `lost` finding is a missing range between the lowest and highest `Row ID` seen. A `repeated` finding is
    a single ID with `n_rows` extra messages. If a message is too corrupt for its ID to be read, it is treated
    as lost.
    """
    return delivery.lost_and_repeated_sales(
        Tables(spark, data_dir).topic(SALES).read(spark)
    )


def tweet_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tweet arrival delay on the topic, which shows how long daily dashboard metrics keep changing.

    Returns one row per UTC send date. Delay is the seconds from a tweet's event time to `sent_at`.
    Negative delays are counted in `n_early` and indicate clock skew.
    """
    return delivery.tweet_delays(Tables(spark, data_dir).topic(TWEETS).read(spark))


def late_sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving messages changed each day's revenue, which shows when the total is reliable.

    Returns one row per order date, with the date of its latest message in `last_sent`. Messages are not
    deduplicated, matching the fact table.
    """
    return delivery.late_revenue(Tables(spark, data_dir).topic(SALES).read(spark))


def edited_tweet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label and brand changes caused by tweet edits, which leave stale rows in an append-only fact table.

    Returns one row per pair of labels, counting the customer tweets whose text differs between their first
    and last message.
    """
    tables = Tables(spark, data_dir)
    return delivery.tweet_edits(
        tables.topic(TWEETS).read(spark), tables.scorer, tables.tagger
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates missing from each feed's history, which the daily comparison therefore excludes.

    Returns one row per feed and range of missing dates. Gaps between outlier records that are much older than
    the rest are ignored.
    """
    tables = Tables(spark, data_dir)
    histories = {
        SALES: filter_dated_sales(tables.order_lines),
        TWEETS: filter_timestamped_tweets(with_tweet_timestamp(tables.read("tweets"))),
    }
    return union_all(
        delivery.outages(df).select(F.lit(feed.name).alias("feed"), "*")
        for feed, df in histories.items()
    )
