"""Streaming tables updated incrementally from the topics, with support for late and out-of-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import FEEDS, SALES, TWEETS
from tillecho.operators.facts import Enricher
from tillecho.sinks.lake import AppendTable, VersionedTable
from tillecho.sources.tables import Tables
from tillecho.streaming import current, hit_rates, totals
from tillecho.streaming.episodes import EpisodeTable, episodes_job
from tillecho.streaming.runner import Route, run, run_sequentially
from tillecho.streaming.unanswered import UnansweredTable, unanswered_job
from tillecho.workspace import Workspace


def upsert_fact_tweets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert customer tweets, keeping the latest version of any that are resent or edited.

    Returns one row per tweet id. The message with the highest offset replaces the entire row, regardless of
    read order. Messages from support or without an id are ignored.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    route = workspace.route(
        "current_tweets", tables.topic(TWEETS), current.current_tweets_table
    )
    run(
        spark,
        current.current_tweets_job(spark, route, tables.scorer, tables.tagger),
        every=every,
    )
    return route.sink.read(spark).select(
        "tweet_id",
        "msg_offset",
        "text",
        "sentiment_score",
        "sentiment_label",
        "brand",
        "category",
        "parsed_date",
    )


def stream_dedup_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate sales messages that the producer resent after a restart.

    Keeps the message with the lowest offset for each `Row ID`, no matter how late its duplicates arrive.
    Messages without a `Row ID` cannot be deduplicated, so they are all kept.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    route = workspace.route(
        "unique_sales", tables.topic(SALES), current.unique_sales_table
    )
    run(spark, current.unique_sales_job(spark, route), every=every)
    return route.sink.read(spark).select(
        "msg_offset", "row_id", "order_id", "sales", "parsed_date"
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the sales stream by day, state and category.

    Late and duplicate messages all count towards their order date. Messages without a date are excluded,
    while a null state or category forms its own group.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    route = workspace.route(
        "daily_revenue", tables.topic(SALES), totals.daily_sales_table
    )
    run(spark, totals.daily_sales_job(spark, route), every=every)
    return route.sink.read(spark)


def stream_hourly_brand_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the tweet stream into sentiment counts by hour and brand.

    Customer tweets are grouped by the UTC hour of their event time, including duplicates and edits. An hourly
    window is emitted as soon as it has a tweet and stays open to late data indefinitely.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    scores_table, scoring_job = _build_scoring_job(
        tables, workspace, "hourly_scores", tables.tagger
    )
    route = workspace.route(
        "hourly_sentiment", scores_table, totals.hourly_sentiment_table
    )
    run_sequentially(
        spark, [scoring_job], [totals.hourly_sentiment_job(spark, route)], every=every
    )
    return route.sink.read(spark)


def stream_complaint_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on complaint spikes per brand over a one-hour sliding window.

    Windows slide every 15 minutes. An alert is active while a window has at least three complaints about a
    known brand and they are the majority of that brand's tweets, so later tweets can retract it.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    scores_table, scoring_job = _build_scoring_job(
        tables, workspace, "alert_scores", tables.tagger
    )
    route = workspace.route("complaint_alerts", scores_table, totals.alerts_table)
    run_sequentially(
        spark, [scoring_job], [totals.alerts_job(spark, route)], every=every
    )
    return route.sink.read(spark)


def stream_revenue_vs_complaints(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join daily revenue and complaints from the streams and compute their cumulative correlation.

    Returns one row per day present in both topics. `r_to_date` is Pearson's r over the current and all
    preceding rows, or null where it is undefined.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    table = VersionedTable(workspace.table("comparison"))
    checkpoint = workspace.checkpoint("comparison")
    scores_table, scoring_job = _build_scoring_job(
        tables, workspace, "comparison_scores"
    )
    comparison_job = totals.comparison_job(
        spark, tables.topic(SALES), scores_table, table, checkpoint
    )
    run_sequentially(spark, [scoring_job], [comparison_job], every=every)
    return table.read(spark)


def stream_complaint_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each customer's complaints with a 30-minute inactivity gap to detect escalations.

    Returns one row per session (episode), including open ones, with its first and last timestamps, complaint
    count and lowest score. A late complaint can extend a session or merge two.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    route = workspace.route("episodes", tables.topic(TWEETS), EpisodeTable)
    run(spark, episodes_job(spark, route, tables.scorer), every=every)
    return route.sink.read(spark)


def stream_unanswered_complaints(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track complaints that have no support reply within an hour.

    Returns one row per complaint message. Each is inserted immediately and removed if a reply was written
    within the following hour, even if that reply was read before the complaint.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    route = workspace.route("unanswered", tables.topic(TWEETS), UnansweredTable)
    run(spark, unanswered_job(spark, route, tables.scorer, tables.tagger), every=every)
    return route.sink.read(spark)


def lookup_hit_rates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute hit rates of the name dictionary, lexicon and brand rules on the live feeds, by send date.

    A hit is a sale whose first name is in the dictionary, or a customer tweet that contains a sentiment word or
    matches a non-fallback rule. A rate below `threshold` is flagged `too_low` and logged as a warning.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    counts = hit_rates.hit_counts_table(workspace.table("hit_counts"))
    sales, tweets = (
        Route(tables.topic(feed), counts, workspace.checkpoint(f"hits_{feed.name}"))
        for feed in FEEDS
    )
    count_jobs = [
        hit_rates.name_hits_job(spark, sales, tables.first_names),
        hit_rates.text_hits_job(
            spark, tweets, tables.lexicon, tables.read("brand_rules")
        ),
    ]
    report_route = workspace.route("hit_rates", counts, VersionedTable)
    run_sequentially(
        spark,
        count_jobs,
        [hit_rates.hit_rates_job(spark, report_route, threshold)],
        every=every,
    )
    return report_route.sink.read(spark)


def _build_scoring_job(
    tables: Tables, workspace: Workspace, name: str, tagger: Enricher | None = None
) -> tuple[AppendTable, DataStreamWriter]:
    route = workspace.route(name, tables.topic(TWEETS), totals.scores_table)
    return route.sink, totals.scores_job(tables.spark, route, tables.scorer, tagger)
