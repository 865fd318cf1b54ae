"""Track complaints that support did not answer within an hour.

Replies may arrive arbitrarily late or before their complaint, which rules out a watermarked stream-stream
join. Instead, replies are stored in a separate table, and each batch is joined with the stored rows for the
days it affects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import TWEETS
from tillecho.functions.dates import SECONDS_PER_HOUR, time_bucket
from tillecho.functions.sentiment import is_complaint
from tillecho.operators.facts import (
    Enricher,
    enrich_where,
    filter_customer_tweets,
    filter_support_replies,
    filter_timestamped_tweets,
    with_tweet_timestamp,
)
from tillecho.operators.frames import cached
from tillecho.operators.joins import lookup_join
from tillecho.operators.messages import decode
from tillecho.operators.periods import overlaps, covering_periods
from tillecho.sinks.lake import DELETED, KeyedTable
from tillecho.sinks.loads import Load
from tillecho.streaming.runner import Route

_COLUMNS = ["msg_offset", "tweet_id", "brand", "parsed_date"]
_SLOT_KEYS = ["slot", "tweet_id"]


@dataclass(frozen=True)
class UnansweredTable:
    """A sink for `support_events` that stores the complaints without a reply within `deadline_seconds`.

    Events are bucketed into time slots of `deadline_seconds`. A complaint is answered in time if and only if the
    last reply in its own slot does not precede it, or the first reply in the next slot meets the deadline. Two
    timestamps per tweet and slot therefore summarise any number of replies, which avoids join fan-out.
    """

    path: str
    deadline_seconds: int = SECONDS_PER_HOUR

    def write(self, df: DataFrame, load: Load) -> None:
        spark = df.sparkSession
        with cached(df):
            new_complaints = filter_customer_tweets(df).select(*_COLUMNS, self._slot())
            new_replies = self._reply_slots(filter_support_replies(df))
            self._replies.write(new_replies, load)

            in_range = overlaps(
                F.col("slot"),
                F.col("slot"),
                covering_periods(df, self._slot(), self.deadline_seconds),
            )
            changes = self._additions(
                new_complaints, self._replies.read(spark).filter(in_range)
            )
            if self._open.exists(spark):
                changes = changes.unionByName(
                    self._removals(self._open.read(spark).filter(in_range), new_replies)
                )
            self._open.write(changes, load)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._open.read(spark).select(*_COLUMNS)

    @property
    def _open(self) -> KeyedTable:
        return KeyedTable(f"{self.path}/complaints", ["slot", "msg_offset"])

    @property
    def _replies(self) -> KeyedTable:
        return KeyedTable(
            f"{self.path}/replies", [*_SLOT_KEYS, "last_in_slot", "first_in_next"]
        )

    def _slot(self, slots_back: Column | int = 0) -> Column:
        """Return the start of a row's slot in epoch seconds, shifted earlier by `slots_back` slots."""
        slot_index = (
            time_bucket(F.col("parsed_date"), self.deadline_seconds) - slots_back
        )
        return (slot_index * self.deadline_seconds).alias("slot")

    def _reply_slots(self, replies: DataFrame) -> DataFrame:
        reply_ts = F.unix_seconds("parsed_date")
        slots_back = F.col("slots_back")
        bounds = replies.withColumn("slots_back", F.explode(F.lit([0, 1]))).select(
            F.col("in_response_to_tweet_id").alias("tweet_id"),
            self._slot(slots_back),
            F.when(slots_back == 0, reply_ts).alias("last_in_slot"),
            F.when(slots_back == 1, reply_ts).alias("first_in_next"),
        )
        return _aggregate_slot_bounds(bounds)

    def _additions(
        self, new_complaints: DataFrame, all_replies: DataFrame
    ) -> DataFrame:
        """Return the batch's complaints that have no reply within the deadline so far."""
        matching_replies = all_replies.join(
            new_complaints.select(*_SLOT_KEYS).distinct(), _SLOT_KEYS, "left_semi"
        )
        return self._mark_answered(
            new_complaints, _aggregate_slot_bounds(matching_replies)
        ).filter(~F.col(DELETED))

    def _removals(
        self, open_complaints: DataFrame, new_replies: DataFrame
    ) -> DataFrame:
        """Return deletes for the open complaints that the batch's replies answer within the deadline."""
        return self._mark_answered(open_complaints, new_replies).filter(F.col(DELETED))

    def _mark_answered(
        self, complaints: DataFrame, reply_slots: DataFrame
    ) -> DataFrame:
        complaint_ts = F.unix_seconds("parsed_date")
        is_answered = (F.col("last_in_slot") >= complaint_ts) | (
            F.col("first_in_next") <= complaint_ts + self.deadline_seconds
        )
        joined = lookup_join(complaints, reply_slots, _SLOT_KEYS)
        return joined.select(
            *complaints.columns, F.coalesce(is_answered, F.lit(False)).alias(DELETED)
        )


def support_events(
    messages: DataFrame, scorer: Enricher, tagger: Enricher
) -> DataFrame:
    """Extract brand-tagged complaints and support tweets in one pass, keeping those with a valid timestamp."""
    tweets = decode(messages, TWEETS, [*TWEETS.declared, "in_response_to_tweet_id"])
    scored = enrich_where(
        tweets, F.col("inbound") & F.col("tweet_id").isNotNull(), scorer
    )
    events = enrich_where(
        scored.filter(is_complaint() | ~F.col("inbound")), is_complaint(), tagger
    )
    return filter_timestamped_tweets(with_tweet_timestamp(events)).select(
        *_COLUMNS, "inbound", "in_response_to_tweet_id"
    )


def unanswered_job(
    spark: SparkSession, route: Route, scorer: Enricher, tagger: Enricher
) -> DataStreamWriter:
    """Insert incoming complaints into an UnansweredTable, and delete them when a reply sent in time arrives."""
    return route.job(spark, lambda messages: support_events(messages, scorer, tagger))


def _aggregate_slot_bounds(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy(*_SLOT_KEYS).agg(
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next").alias("first_in_next"),
    )
