"""Quarantine messages that would load as empty, undated or otherwise invalid facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.feeds import SALES, Feed
from tillecho.functions.dates import order_day, parse_tweet_timestamp
from tillecho.operators.frames import cached
from tillecho.operators.messages import decode
from tillecho.sinks.loads import Load, Sink

QUARANTINE_SCHEMA = (
    "feed string, msg_offset bigint, sent_at timestamp, reason string, payload binary"
)


def validate(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages and add a `reason` column with the first failed check, or null for a valid message."""
    if feed is SALES:
        record_id = F.col("order_id")
        date = order_day(F.col("order_date"))
        is_missing_value = F.col("sales").isNull()
    else:
        record_id = F.col("tweet_id")
        date = parse_tweet_timestamp(F.col("created_at"))
        is_missing_value = F.col("inbound").isNull() | F.col("text").isNull()
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(record_id.isNull(), "no_id")
        .when(date.isNull(), "bad_date")
        .when(is_missing_value, "no_value")
    )
    return decode(messages, feed).withColumn("reason", reason)


@dataclass(frozen=True)
class ValidatingSink:
    """A sink for raw messages that decodes and forwards valid ones and quarantines invalid ones unchanged.

    Writes to each table are idempotent per load, so a batch that failed between the two writes
    completes after a restart without creating duplicates.
    """

    feed: Feed
    good: Sink
    quarantine: Sink

    def write(self, df: DataFrame, load: Load) -> None:
        is_invalid = F.col("reason").isNotNull()
        validated = validate(df, self.feed).withColumn(
            "payload", F.when(is_invalid, F.col("payload"))
        )
        with cached(validated):
            self.good.write(
                validated.filter(~is_invalid).select(
                    "msg_offset", "sent_at", *self.feed.declared
                ),
                load,
            )
            feed = F.lit(self.feed.name).alias("feed")
            rejected = validated.filter(is_invalid).select(
                feed, "msg_offset", "sent_at", "reason", "payload"
            )
            self.quarantine.write(rejected, load)
