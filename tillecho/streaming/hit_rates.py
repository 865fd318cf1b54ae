"""Monitor lookup table hit rates on the live feeds."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import SALES, TWEETS
from tillecho.folders import materialize
from tillecho.functions.dates import utc_date
from tillecho.functions.names import first_name
from tillecho.functions.stats import ratio
from tillecho.operators.brands import BrandTagger
from tillecho.operators.facts import filter_customer_tweets
from tillecho.operators.joins import lookup_join
from tillecho.operators.messages import decode
from tillecho.operators.sentiment import SentimentScorer
from tillecho.sinks.lake import AppendTable
from tillecho.streaming.runner import Route, write_to_sink

logger = logging.getLogger(__name__)


def hit_counts_table(path: str) -> AppendTable:
    """Return the table of row and hit counts per batch, lookup and UTC send date."""
    return AppendTable(path, "lookup string, day date, n_rows bigint, n_hits bigint")


def name_hits_job(
    spark: SparkSession, route: Route, names: DataFrame
) -> DataStreamWriter:
    """Append counts of sales messages and their first-name lookup hits to a `hit_counts_table`."""
    name_lookup = names.select(
        "first_name", (F.col("first_name") != "").alias("is_listed")
    )

    def count_hits(messages: DataFrame) -> DataFrame:
        order_lines = decode(messages, SALES, ["customer_name"])
        first_names = order_lines.select(
            "sent_at", first_name(F.col("customer_name")).alias("first_name")
        )
        return _aggregate_hit_counts(
            lookup_join(first_names, name_lookup, ["first_name"]),
            first_names=F.col("is_listed"),
        )

    return route.job(spark, count_hits)


def text_hits_job(
    spark: SparkSession, route: Route, lexicon: DataFrame, rules: DataFrame
) -> DataStreamWriter:
    """Append counts of customer tweets and their polar-word and brand hits to a `hit_counts_table`."""
    # Keep only polar words and give them all a positive weight, so a score above 0 means the text contains one.
    scorer = SentimentScorer(
        lexicon.filter(F.col("kind") == "polar").withColumn("weight", F.lit(100))
    )
    tagger = BrandTagger(rules.filter(~F.col("is_fallback")))

    def count_hits(messages: DataFrame) -> DataFrame:
        tweets = tagger(
            scorer(
                filter_customer_tweets(decode(messages, TWEETS, ["inbound", "text"]))
            )
        )
        has_polar_word = F.col("sentiment_score") > 0
        mentions_brand = F.col("priority").isNotNull()
        return _aggregate_hit_counts(
            tweets, sentiment_lexicon=has_polar_word, brand_rules=mentions_brand
        )

    return route.job(spark, count_hits)


def hit_rates_job(
    spark: SparkSession, route: Route, threshold: float
) -> DataStreamWriter:
    """Maintain hit rates per lookup and day from a `hit_counts_table`, and warn about any below `threshold`."""

    def log_low_hit_rates(rates: DataFrame) -> DataFrame:
        rates = materialize(rates)
        low_rates = (
            rates.filter("too_low")
            .groupBy("lookup")
            .agg(F.count("*"), F.max(F.struct("day", "hit_rate")))
        )
        for lookup, n_days, (day, rate) in low_rates.collect():
            logger.warning(
                "%s fits the data badly on %d days; its hit rate on %s is %.3f",
                lookup,
                n_days,
                day,
                rate,
            )
        return rates

    rates = (
        route.source.read_stream(spark)
        .groupBy("lookup", "day")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_hits").alias("n_hits"))
        .withColumn("hit_rate", ratio("n_hits", "n_rows"))
        .withColumn("too_low", F.col("hit_rate") < threshold)
    )
    return write_to_sink(
        rates, route.sink, route.checkpoint, log_low_hit_rates, output_mode="complete"
    )


def _aggregate_hit_counts(df: DataFrame, **hit_conditions: Column) -> DataFrame:
    outcomes = [
        F.struct(F.lit(lookup).alias("lookup"), hit.alias("is_hit"))
        for lookup, hit in hit_conditions.items()
    ]
    return (
        df.select(utc_date(F.col("sent_at")).alias("day"), F.inline(F.array(*outcomes)))
        .groupBy("lookup", "day")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_hit").alias("n_hits"))
    )
