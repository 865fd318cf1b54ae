"""Fact tables built by a backfill from stored historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.feeds import SALES, TWEETS, Feed
from tillecho.operators.facts import FACT_SCHEMAS, fact_day
from tillecho.sinks.lake import VersionedTable

# Columns added to the fact schema: the row id for sales, and the author and applied rule's priority for tweets.
_EXTRA_COLUMNS = {SALES: "row_id bigint", TWEETS: "author_id string, priority bigint"}


def history_table(path: str, feed: Feed) -> VersionedTable:
    """Return a feed's history table, partitioned by `month` so that reports can use partition pruning."""
    return VersionedTable(
        path,
        f"{_EXTRA_COLUMNS[feed]}, {FACT_SCHEMAS[feed]}, month date",
        partition_by=["month"],
    )


def replace_history(path: str, feed: Feed, facts: DataFrame) -> DataFrame:
    """Write `facts` as a new version of the `history_table` and read it back. Undated rows get a null month."""
    table = history_table(path, feed)
    # Rebalance to avoid every task writing a file per month. Unlike a repartition, this also splits skewed months.
    table.replace(
        facts.withColumn("month", F.trunc(fact_day(facts), "month")).hint(
            "rebalance", "month"
        )
    )
    return table.read(facts.sparkSession).drop("month")
