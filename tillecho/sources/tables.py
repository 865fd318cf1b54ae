"""Input tables, stored by name as Parquet in a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import TWEETS, Feed
from tillecho.functions.sentiment import is_complaint
from tillecho.operators.brands import RULE_SCHEMA, BrandTagger
from tillecho.operators.facts import (
    enrich_where,
    filter_customer_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.frames import repartition_if_needed, target_partition_count
from tillecho.operators.sentiment import SentimentScorer
from tillecho.sinks.history import history_table
from tillecho.sources.csv_files import FILE_TABLE_SCHEMA, CsvTable
from tillecho.sources.topics import MESSAGE_SCHEMA, FolderTopic, Topic, configured_topic

SCHEMAS = {
    "tweets": (
        "tweet_id bigint, author_id string, inbound boolean, created_at string, text string, "
        "in_response_to_tweet_id bigint"
    ),
    "order_lines": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "state string, category string, sub_category string, product_name string, sales decimal(18,4), "
        "quantity int, discount decimal(18,4), profit decimal(18,4)"
    ),
    "tweet_messages": MESSAGE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "tweet_files": FILE_TABLE_SCHEMA,
    "order_files": FILE_TABLE_SCHEMA,
    "tweet_exports": FILE_TABLE_SCHEMA,
    "brand_rules": RULE_SCHEMA,
    "brand_rule_edits": f"edit_id bigint, edit_kind string, {RULE_SCHEMA}",
    "first_names": "first_name string, name_class string",
    "sentiment_lexicon": "word string, kind string, weight int",
    "tweet_labels": "tweet_id bigint, verdict string, held_out boolean",
}

BACKFILL_SETTING = "spark.tillecho.backfill.tweets"

_TABLE_PREFIXES = {"sales": "order", "tweets": "tweet"}


@dataclass
class Tables:
    """Reads `<data_dir>/<name>.parquet` (a file or a folder) with its declared schema.

    Scoring and tagging tweets dominates report runtime. If `spark.tillecho.backfill.tweets` points to
    the table written by `backfill_fact_tweets`, its precomputed scores and tags are used instead.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str, derived_df: DataFrame | None = None) -> DataFrame:
        """Repartition a table, or a DataFrame derived from it, if needed so expensive per-row work uses every core."""
        df = self.read(name)
        return repartition_if_needed(
            df if derived_df is None else derived_df, target_partition_count(df)
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def first_names(self) -> DataFrame:
        return self.read("first_names")

    @cached_property
    def tweets(self) -> DataFrame:
        return self.spread("tweets")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")

    @cached_property
    def scorer(self) -> SentimentScorer:
        return SentimentScorer(self.lexicon)

    @cached_property
    def tagger(self) -> BrandTagger:
        return BrandTagger(self.read("brand_rules"))

    @cached_property
    def scored_tweets(self) -> DataFrame:
        """Customer tweets with timestamp and sentiment, for reports that do not need brand tags."""
        if self._backfill is not None:
            return self._backfill
        return with_tweet_timestamp(self.scorer(filter_customer_tweets(self.tweets)))

    @cached_property
    def tweet_facts(self) -> DataFrame:
        """Customer tweets with timestamp, sentiment and brand. Rows that a report filters out are not tagged."""
        if self._backfill is not None:
            return self._backfill
        return with_tweet_timestamp(
            self.tagger(self.scorer(filter_customer_tweets(self.tweets)))
        )

    @cached_property
    def tweets_with_tagged_complaints(self) -> DataFrame:
        """Like `tweet_facts`, for reports that count all tweets but only need brand tags on complaints."""
        if self._backfill is not None:
            return self._backfill
        return enrich_where(self.scored_tweets, is_complaint(), self.tagger)

    def topic(self, feed: Feed) -> Topic:
        """Return the feed's configured topic, falling back to its stored messages."""
        if topic := configured_topic(self.spark, feed):
            return topic
        name = f"{_TABLE_PREFIXES[feed.name]}_messages"
        return FolderTopic(
            self.path(name), min_partitions=target_partition_count(self.read(name))
        )

    def files(self, feed: Feed) -> CsvTable:
        """Return the table that holds the feed's CSV files."""
        return CsvTable(self.path(f"{_TABLE_PREFIXES[feed.name]}_files"), feed)

    @cached_property
    def _backfill(self) -> DataFrame | None:
        path = self.spark.conf.get(BACKFILL_SETTING, None)
        if not path:
            return None
        return (
            history_table(path, TWEETS)
            .read(self.spark)
            .withColumn("tweet_id", F.col("tweet_id").cast("bigint"))
        )
