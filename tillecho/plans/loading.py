"""Ingestion pipelines from CSV files to topics, and from topics to fact tables and the lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import FEEDS, SALES, TWEETS, Feed
from tillecho.operators.facts import FACT_SCHEMAS, with_flat_brand_info
from tillecho.operators.frames import union_all
from tillecho.operators.messages import decode
from tillecho.reports.daily import daily_dashboard, fact_counts
from tillecho.reports.delivery import archive_totals, published_records
from tillecho.sinks.facts import FactTable
from tillecho.sinks.lake import AppendTable, VersionedTable
from tillecho.sinks.warehouse import WarehouseNotConfiguredError
from tillecho.sources.files import ParquetFiles
from tillecho.sources.history import require_only_new_files
from tillecho.sources.tables import SCHEMAS, Tables
from tillecho.sources.topics import MESSAGE_SCHEMA, Topic
from tillecho.streaming.ingest import archive_job, archive_table
from tillecho.streaming.processor import fact_sales_job, fact_tweets_job, run_processor
from tillecho.streaming.publisher import publish_table_job, run_publisher
from tillecho.streaming.quarantine import QUARANTINE_SCHEMA, ValidatingSink
from tillecho.streaming.runner import Route, run
from tillecho.workspace import Workspace

logger = logging.getLogger(__name__)


def publish_both_feeds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish all CSV records and return the topics' messages with their ids and null counts.

    Each message is a JSON object keyed by the CSV header, with null for empty cells. Each feed has its own
    checkpoint, so a rerun publishes only new files.
    """
    topics = _publish_files(
        Tables(spark, data_dir), Workspace.open(spark, work_dir), every
    )
    return union_all(
        published_records(topic.read(spark), feed) for feed, topic in topics.items()
    )


def replay_tweet_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the tweet history for reprocessing and return the decoded messages.

    Every stored row is published with its values unchanged, including support tweets and duplicates.
    A rerun publishes only new files and fails if a previously published file has changed.
    """
    topic = _publish_history(
        Tables(spark, data_dir), "tweets", TWEETS, Workspace.open(spark, work_dir)
    )
    return decode(topic.read(spark), TWEETS).select(
        *TWEETS.declared, F.col("payload").cast("string")
    )


def publish_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the sales history for reprocessing and return the decoded messages."""
    topic = _publish_history(
        Tables(spark, data_dir), "order_lines", SALES, Workspace.open(spark, work_dir)
    )
    fields = ["row_id", *SALES.declared]
    return decode(topic.read(spark), SALES, fields).select(*fields)


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the sales topic into `fact_sales` and return that table.

    Every message, even a duplicate or malformed one, becomes one row with a predicted gender and a date. A failed
    write stops the job. Writes are idempotent, so a batch replayed after a restart is stored once.
    """
    tables = Tables(spark, data_dir)
    route = _fact_route(Workspace.open(spark, work_dir), SALES, tables.topic(SALES))
    run(spark, fact_sales_job(spark, route, tables.first_names), every=every)
    return route.sink.read(spark)


def stream_fact_tweets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the tweet topic into `fact_tweets` and return that table.

    Every customer message, including duplicates and edits, becomes one row with sentiment, brand and timestamp.
    `brand_info` is stored as an array and returned as `brand|category`.
    """
    tables = Tables(spark, data_dir)
    route = _fact_route(Workspace.open(spark, work_dir), TWEETS, tables.topic(TWEETS))
    run(spark, fact_tweets_job(spark, route, tables.scorer, tables.tagger), every=every)
    return with_flat_brand_info(route.sink.read(spark))


def stream_batch_sink(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
    table: str = "live_fact_sales",
) -> DataFrame:
    """Stream sales facts into a warehouse table, falling back to the lake if no warehouse is configured."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    topic = tables.topic(SALES)
    try:
        route = Route(
            topic,
            workspace.warehouse(spark).table(table),
            workspace.checkpoint(f"warehouse_{table}"),
        )
    except WarehouseNotConfiguredError as exc:
        route = _fact_route(workspace, SALES, topic, table)
        logger.warning("writing to %s instead of a warehouse: %s", route.sink.path, exc)
    run(spark, fact_sales_job(spark, route, tables.first_names), every=every)
    return route.sink.read(spark)


def stream_both_feeds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load both fact tables concurrently and count their rows by day, category and label.

    `label` is the predicted gender for sales and the sentiment for tweets. Each feed has its own checkpoint,
    and a failure in either query stops both.
    """
    tables = Tables(spark, data_dir)
    topics = {feed: tables.topic(feed) for feed in FEEDS}
    return fact_counts(
        *_load_facts(tables, topics, Workspace.open(spark, work_dir), every)
    )


def files_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from CSV files through topics and fact tables to the daily dashboard.

    Returns one row per day present in both fact tables, including how many rows were assigned a gender or a
    brand. The publish and load stages are checkpointed, so a rerun ingests only new files.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    return daily_dashboard(
        *_load_facts(tables, _publish_files(tables, workspace), workspace)
    )


def archive_topics_to_lake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive both topics for later reprocessing and return the archive's totals per feed and day.

    Payloads are not decoded, so even malformed messages are preserved byte for byte. The totals are read back
    from the archive so they can be reconciled with the broker's.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    routes = {
        feed: workspace.route(f"archive_{feed.name}", tables.topic(feed), archive_table)
        for feed in FEEDS
    }
    run(spark, *[archive_job(spark, route) for route in routes.values()], every=every)
    return union_all(
        archive_totals(route.sink.read(spark), feed) for feed, route in routes.items()
    )


def read_message_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Mirror the tweet topic from the earliest offset and return each mirrored message's size and checksum."""
    topic = Tables(spark, data_dir).topic(TWEETS)
    route = Workspace.open(spark, work_dir).route(
        "tweet_mirror", topic, lambda path: AppendTable(path, MESSAGE_SCHEMA)
    )
    run(spark, route.job(spark), every=every)
    return route.sink.read(spark).select(
        "msg_offset",
        "sent_at",
        F.length("payload").alias("n_bytes"),
        F.md5("payload").alias("checksum"),
    )


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Split both topics into valid and quarantined messages, and return the quarantined ones with their reasons.

    `reason` is the first match among `empty`, `malformed`, `no_id`, `bad_date` and `no_value`. The quarantine
    table retains the payload so that messages can be fixed and replayed.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    quarantine = AppendTable(workspace.table("quarantine"), QUARANTINE_SCHEMA)
    routes = [
        Route(
            tables.topic(feed),
            ValidatingSink(
                feed, AppendTable(workspace.table(f"good_{feed.name}")), quarantine
            ),
            workspace.checkpoint(f"validate_{feed.name}"),
        )
        for feed in FEEDS
    ]
    run(spark, *[route.job(spark) for route in routes], every=every)
    return quarantine.read(spark).select("feed", "msg_offset", "reason")


def _publish_files(
    tables: Tables, workspace: Workspace, every: str | None = None
) -> dict[Feed, Topic]:
    topics = {feed: workspace.topic(tables.spark, feed) for feed in FEEDS}
    routes = [
        Route(
            tables.files(feed),
            topics[feed],
            workspace.checkpoint(f"publish_{feed.name}"),
        )
        for feed in FEEDS
    ]
    run_publisher(tables.spark, routes, every)
    return topics


def _publish_history(
    tables: Tables, name: str, feed: Feed, workspace: Workspace
) -> Topic:
    spark = tables.spark
    history = ParquetFiles(tables.path(name), SCHEMAS[name])
    require_only_new_files(
        spark,
        history.path,
        VersionedTable(workspace.table(f"published_files_of_{name}")),
    )
    route = Route(
        history,
        workspace.topic(spark, feed).create(spark),
        workspace.checkpoint(f"replay_{name}"),
    )
    run(spark, publish_table_job(spark, route, feed))
    return route.sink


def _load_facts(
    tables: Tables,
    topics: Mapping[Feed, Topic],
    workspace: Workspace,
    every: str | None = None,
) -> list[DataFrame]:
    sales, tweets = (
        _fact_route(workspace, feed, topics[feed]) for feed in (SALES, TWEETS)
    )
    run_processor(
        tables.spark,
        sales,
        tweets,
        tables.first_names,
        tables.scorer,
        tables.tagger,
        every,
    )
    return [route.sink.read(tables.spark) for route in (sales, tweets)]


def _fact_route(
    workspace: Workspace, feed: Feed, topic: Topic, name: str | None = None
) -> Route:
    return workspace.route(
        name or f"fact_{feed.name}",
        topic,
        lambda path: FactTable(path, FACT_SCHEMAS[feed]),
    )
