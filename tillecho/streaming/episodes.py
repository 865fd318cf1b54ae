"""Sessionize each customer's complaints into episodes.

Spark's session windows need a watermark to update a table incrementally, which would drop late
complaints. This implementation accepts arbitrarily late data, so a complaint may merge two stored episodes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import TWEETS
from tillecho.functions.sentiment import is_complaint
from tillecho.operators.facts import (
    Enricher,
    filter_customer_tweets,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.frames import cached
from tillecho.operators.messages import decode
from tillecho.operators.periods import overlaps, covering_periods
from tillecho.sinks.lake import DELETED, KeyedTable
from tillecho.sinks.loads import Load
from tillecho.streaming.runner import Route


@dataclass(frozen=True)
class EpisodeTable:
    """A sink that groups complaints into episodes: sessions with no gap longer than `gap_seconds`.

    Each batch reads only the stored episodes for the authors and days it affects.
    """

    path: str
    gap_seconds: int = 30 * 60

    def write(self, df: DataFrame, load: Load) -> None:
        spans = self._spans(df).withColumn("stored", F.lit(False))
        if not self._table.exists(df.sparkSession):
            self._table.write(self._changes(spans), load)
            return
        with cached(spans):
            self._table.write(
                self._changes(spans.unionByName(self._stored_near(spans))), load
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).select(
            "author_id",
            F.timestamp_seconds("first").alias("first_at"),
            F.timestamp_seconds("last").alias("last_at"),
            "n_complaints",
            "min_score",
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.path, ["first", "last", "author_id"])

    def _spans(self, complaints: DataFrame) -> DataFrame:
        """Pre-aggregate complaints by author and time bucket of `gap_seconds`.

        An author's complaints in one bucket always share an episode, so even a hot key needs only one row per bucket.
        """
        complaint_spans = complaints.select(
            "author_id",
            F.unix_seconds("parsed_date").alias("first"),
            F.unix_seconds("parsed_date").alias("last"),
            F.lit(1).alias("n_complaints"),
            F.col("sentiment_score").alias("min_score"),
        )
        slot = F.floor(F.col("first") / self.gap_seconds).alias("slot")
        return (
            complaint_spans.groupBy("author_id", slot)
            .agg(*_episode_aggregates())
            .drop("slot")
        )

    def _stored_near(self, spans: DataFrame) -> DataFrame:
        periods = covering_periods(spans, F.col("first"), margin=2 * self.gap_seconds)
        return (
            self._table.read(spans.sparkSession)
            .filter(overlaps(F.col("first"), F.col("last"), periods))
            .join(spans.select("author_id").distinct(), "author_id", "left_semi")
            .withColumn("stored", F.lit(True))
        )

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Return upserts for episodes that contain new spans, and deletes for the stored episodes they replace."""
        author_window = Window.partitionBy("author_id").orderBy("first", "last")
        bounds = F.struct("first", "last")
        prev_max_end = F.max("last").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        episodes = (
            spans.withColumn("opens", F.col("first") - prev_max_end > self.gap_seconds)
            .withColumn("episode", F.count_if("opens").over(author_window))
            .groupBy("author_id", "episode")
            .agg(
                *_episode_aggregates(),
                F.bool_and("stored").alias("untouched"),
                F.collect_list(F.when(F.col("stored"), bounds)).alias("swallowed"),
            )
        )
        return (
            episodes.filter(~F.col("untouched"))
            .withColumn("key", F.explode(F.array_union(F.array(bounds), "swallowed")))
            .select(
                "author_id",
                "key.*",
                "n_complaints",
                "min_score",
                (F.col("key") != bounds).alias(DELETED),
            )
        )


def episodes_job(
    spark: SparkSession, route: Route, scorer: Enricher
) -> DataStreamWriter:
    """Merge every complaint that has an author and a valid timestamp into an EpisodeTable."""

    def extract_complaints(messages: DataFrame) -> DataFrame:
        tweets = filter_customer_tweets(
            decode(messages, TWEETS, ["author_id", "inbound", "created_at", "text"])
        )
        return filter_timestamped_tweets(
            with_tweet_timestamp(
                scorer(tweets.filter(F.col("author_id").isNotNull())).filter(
                    is_complaint()
                )
            )
        )

    return route.job(spark, extract_complaints)


def _episode_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_complaints").alias("n_complaints"),
        F.min("min_score").alias("min_score"),
    ]
