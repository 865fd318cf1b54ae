"""Publish CSV files and stored history to topics, one JSON message per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import Feed
from tillecho.operators.frames import repartition_if_needed, target_partition_count
from tillecho.operators.messages import encode
from tillecho.sources.csv_files import CsvSource
from tillecho.sources.topics import Topic
from tillecho.streaming.runner import Route, Source, run


def publish_job(
    spark: SparkSession, route: Route[CsvSource, Topic]
) -> DataStreamWriter:
    """Publish the records of every file not yet tracked in the checkpoint."""
    source = route.source
    return route.job(
        spark,
        lambda raw_df: encode(source.parse(raw_df).drop(source.origin), source.feed),
    )


def run_publisher(
    spark: SparkSession,
    routes: Sequence[Route[CsvSource, Topic]],
    every: str | None = None,
) -> None:
    """Publish several feeds concurrently. If any input location is missing, nothing is published."""
    jobs = [publish_job(spark, route) for route in routes]
    for route in routes:
        route.sink.create(spark)
    run(spark, *jobs, every=every)


def publish_table_job(
    spark: SparkSession, route: Route[Source, Topic], feed: Feed
) -> DataStreamWriter:
    """Publish the rows appended to a history or raw table since the checkpoint."""

    def encode_messages(df: DataFrame) -> DataFrame:
        return encode(
            repartition_if_needed(df, target_partition_count(df)).drop(
                CsvSource.origin
            ),
            feed,
        )

    return route.job(spark, encode_messages)
