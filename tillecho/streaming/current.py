"""Deduplicated tables with one row per record, even when producers resend or update records.

The message offset, not arrival order, determines which row is kept, and data may arrive arbitrarily late.
Keys are therefore tracked in the table itself rather than in an unbounded state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import SALES, TWEETS
from tillecho.functions.dates import order_day
from tillecho.operators.facts import Enricher, tweet_facts
from tillecho.operators.messages import decode
from tillecho.sinks.lake import KeyedTable
from tillecho.streaming.runner import Route


def current_tweets_table(path: str) -> KeyedTable:
    """Return a table that keeps the latest version of each tweet, by message offset."""
    return KeyedTable(path, ["tweet_id"], version="msg_offset")


def current_tweets_job(
    spark: SparkSession, route: Route, scorer: Enricher, tagger: Enricher
) -> DataStreamWriter:
    """Upsert customer tweets with a non-null `tweet_id` into a `current_tweets_table`."""

    def build_facts(messages_df: DataFrame) -> DataFrame:
        valid_df = decode(messages_df, TWEETS).filter(F.col("tweet_id").isNotNull())
        return tweet_facts(valid_df, scorer, tagger, keep=["msg_offset"])

    return route.job(spark, build_facts)


def unique_sales_table(path: str) -> KeyedTable:
    """Return a table that keeps the earliest message per `row_id`. Messages without one are keyed by offset."""
    return KeyedTable(
        path, ["row_id", "_unnumbered_offset"], version="msg_offset", highest_wins=False
    )


def unique_sales_job(spark: SparkSession, route: Route) -> DataStreamWriter:
    """Merge all sales messages into a `unique_sales_table`."""
    fields = ["row_id", *SALES.declared]

    def parse_order_lines(messages_df: DataFrame) -> DataFrame:
        return decode(messages_df, SALES, fields).select(
            "msg_offset",
            *fields,
            order_day(F.col("order_date")).alias("parsed_date"),
            F.when(F.col("row_id").isNull(), F.col("msg_offset")).alias(
                "_unnumbered_offset"
            ),
        )

    return route.job(spark, parse_order_lines)
