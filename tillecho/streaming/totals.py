"""Streaming aggregates and alerts for the dashboard.

These aggregations have no watermark because they must include arbitrarily late data. Their state holds one
row per grouping key and day or time window, so it grows with the time range, not with message volume.
Tweets are first scored and tagged per micro-batch into a narrow table, which works for lookups of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import SALES, TWEETS
from tillecho.functions.dates import SECONDS_PER_HOUR, time_bucket
from tillecho.functions.sentiment import POSITIVE, is_complaint
from tillecho.functions.stats import total
from tillecho.operators.brands import UNKNOWN_BRAND
from tillecho.operators.facts import (
    Enricher,
    filter_dated_sales,
    filter_customer_tweets,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.messages import decode
from tillecho.reports import correlation
from tillecho.reports.daily import tweet_count_aggregates
from tillecho.sinks.lake import DELETED, AppendTable, KeyedTable, VersionedTable
from tillecho.streaming.runner import Route, Source, write_to_sink


def daily_sales_table(path: str) -> KeyedTable:
    """Return the table of order line counts, revenue and profit per order day, state and category."""
    return KeyedTable(path, ["day", "state", "category"])


def daily_sales_job(spark: SparkSession, route: Route) -> DataStreamWriter:
    """Keep a `daily_sales_table` up to date from the sales topic."""
    totals = (
        filter_dated_sales(
            decode(
                route.source.read_stream(spark),
                SALES,
                ["order_date", "state", "category", "sales", "profit"],
            )
        )
        .groupBy("day", "state", "category")
        .agg(
            F.count("*").alias("n_lines"),
            total("sales").alias("revenue"),
            total("profit").alias("profit"),
        )
    )
    return _upsert_totals(totals, route)


def scores_table(path: str) -> AppendTable:
    """Return the table holding the time, sentiment and brand of each customer tweet with a valid timestamp."""
    schema = "parsed_date timestamp, day date, sentiment_score double, sentiment_label string, brand string"
    return AppendTable(path, schema)


def scores_job(
    spark: SparkSession, route: Route, scorer: Enricher, tagger: Enricher | None = None
) -> DataStreamWriter:
    """Append to a `scores_table` from the tweet topic. Without a tagger, the brand is null."""

    def score_tweets(messages: DataFrame) -> DataFrame:
        scored = scorer(
            filter_timestamped_tweets(
                with_tweet_timestamp(filter_customer_tweets(decode(messages, TWEETS)))
            )
        )
        tagged = (
            tagger(scored)
            if tagger
            else scored.withColumn("brand", F.lit(None).cast("string"))
        )
        return tagged.select(
            "parsed_date", "day", "sentiment_score", "sentiment_label", "brand"
        )

    return route.job(spark, score_tweets)


def hourly_sentiment_table(path: str) -> KeyedTable:
    """Return the table of sentiment aggregates per UTC hour and brand."""
    return KeyedTable(path, ["hour_start", "brand"])


def hourly_sentiment_job(spark: SparkSession, route: Route) -> DataStreamWriter:
    """Keep an `hourly_sentiment_table` up to date from a `scores_table`."""
    hour_start = F.timestamp_seconds(
        time_bucket(F.col("parsed_date"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    counts = (
        route.source.read_stream(spark)
        .groupBy(hour_start.alias("hour_start"), "brand")
        .agg(
            F.count("*").alias("n_tweets"),
            F.count_if(F.col("sentiment_label") == POSITIVE).alias("n_positive"),
            F.count_if(is_complaint()).alias("n_negative"),
            F.min("sentiment_score").alias("min_score"),
        )
    )
    return _upsert_totals(counts, route)


def alerts_table(path: str) -> KeyedTable:
    """Return the table of active alerts, keyed by window start and brand."""
    return KeyedTable(path, ["window_start", "brand"])


def alerts_job(
    spark: SparkSession,
    route: Route,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    min_complaints: int = 3,
) -> DataStreamWriter:
    """Upsert an alert for each window and brand of a `scores_table` with mostly complaints; otherwise delete it.

    Counts only increase, so a window below `min_complaints` has no earlier alert to delete.
    """
    changes = (
        route.source.read_stream(spark)
        .filter(F.col("brand") != UNKNOWN_BRAND)
        .groupBy(F.window("parsed_date", window_duration, slide_duration), "brand")
        .agg(*tweet_count_aggregates())
        .filter(F.col("n_complaints") >= min_complaints)
        .select(
            F.col("window.start").alias("window_start"),
            "brand",
            "n_tweets",
            "n_complaints",
        )
        .withColumn(DELETED, F.col("n_complaints") * 2 <= F.col("n_tweets"))
    )
    return _upsert_totals(changes, route)


def comparison_job(
    spark: SparkSession,
    sales: Source,
    scores: Source,
    table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain daily totals and the cumulative correlation for the days present in both feeds.

    The sales topic and a `scores_table` are unioned into one aggregation, so either may lag the other. One late
    message changes the correlation of every later day, so each batch overwrites the table (one row per day).
    """
    order_lines = filter_dated_sales(
        decode(sales.read_stream(spark), SALES, ["order_date", "sales"])
    ).select("day", "sales")
    daily_totals = (
        order_lines.unionByName(
            scores.read_stream(spark).select("day", "sentiment_score"),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(
            total("sales").alias("revenue"),
            F.count_if(F.col("sentiment_score").isNull()).alias("n_lines"),
            F.count("sentiment_score").alias("n_tweets"),
            F.count_if(is_complaint()).alias("n_complaints"),
        )
        .filter((F.col("n_lines") > 0) & (F.col("n_tweets") > 0))
    )
    return write_to_sink(
        daily_totals, table, checkpoint, correlation.to_date, output_mode="complete"
    )


def _upsert_totals(totals: DataFrame, route: Route) -> DataStreamWriter:
    """Write in update mode, so each batch upserts only the rows it changes."""
    return write_to_sink(totals, route.sink, route.checkpoint, output_mode="update")
