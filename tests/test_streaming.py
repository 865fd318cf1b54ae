"""Results must not depend on batch sizes, arrival order, failures or restarts.

All tweets defined here are synthetic test data.
"""

import datetime as dt
import json
import os
import random
from dataclasses import dataclass
from functools import partial

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.plain_csv import read_stored_records
from tests.side_by_side import started_cases
from tests.support import (
    LEXICON,
    NOON,
    assert_same_rows,
    message,
    read_table,
    records,
    run_reference_query,
    to_sorted_tuples,
    tweet,
    write_part_file,
    write_tables,
)
from tillecho.feeds import FEEDS, SALES, TWEETS
from tillecho.plans import available_plans
from tillecho.plans.live import (
    stream_complaint_alerts,
    stream_complaint_sessions,
    stream_unanswered_complaints,
)
from tillecho.plans.loading import (
    archive_topics_to_lake,
    files_to_dashboard,
    publish_both_feeds,
    stream_batch_sink,
)
from tillecho.sinks.lake import AppendTable, VersionedTable
from tillecho.sinks.warehouse import SETTING_PREFIX, Warehouse
from tillecho.sources.csv_files import CsvFolder
from tillecho.sources.tables import Tables
from tillecho.sources.topics import TOPIC_SETTING_PREFIX, FolderTopic
from tillecho.streaming.publisher import run_publisher
from tillecho.streaming.replay import (
    IncompleteReplay,
    make_field_decoder,
    replay_and_switch,
    load_version_job,
)
from tillecho.streaming.runner import Route, run

TOPIC_PLANS = [
    "archive_topics_to_lake",
    "lookup_hit_rates",
    "quarantine_bad_messages",
    "stream_batch_sink",
    "stream_both_feeds",
    "stream_complaint_alerts",
    "stream_complaint_sessions",
    "stream_daily_revenue",
    "stream_dedup_sales",
    "stream_hourly_brand_sentiment",
    "stream_revenue_vs_complaints",
    "stream_unanswered_complaints",
    "upsert_fact_tweets",
]


@dataclass
class FailingSink:
    """A sink that raises on every write, after delegating to `sink` if one is set."""

    sink: AppendTable | None = None

    def write(self, df, load):
        if self.sink:
            self.sink.write(df, load)
        raise OSError("connection lost")


def write_incremental_parts(data_dir, table_names, n_parts=3):
    """Write the edge-case tables, splitting the named ones into shuffled parts and yielding after each part."""
    tables = generate_edge_case_tables()
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in table_names},
    )
    for name in table_names:
        random.Random(name).shuffle(tables[name])
    for part in range(n_parts):
        for name in table_names:
            write_part_file(data_dir, name, tables[name][part::n_parts], f"late-{part}")
        yield part


def delete_last_commits(work_dir):
    """Delete each checkpoint's latest commit to simulate a crash between a batch's write and its commit."""
    for commits_dir in work_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_results_per_batch(spark, tmp_path, job, batches, *columns):
    """Run the job after each batch of tweets and return the stored result of each run."""
    data_dir = write_tables(
        tmp_path / "data",
        sentiment_lexicon=LEXICON,
        brand_rules=generate_edge_case_tables()["brand_rules"],
    )
    results = []
    for batch_id, batch in enumerate(batches, 1):
        write_part_file(
            data_dir,
            "tweet_messages",
            [message(batch_id * 100 + i, row) for i, row in enumerate(batch)],
            batch_id,
        )
        results.append(
            to_sorted_tuples(job(spark, data_dir, tmp_path / "work").select(*columns))
        )
    return results


@pytest.fixture(scope="module")
def disturbed_runs(request, spark, tmp_path_factory):
    """Compute each plan's result after shuffled input and a replayed batch, then after a rerun with no new input."""
    root = tmp_path_factory.mktemp("disturbed")

    def run_plan(session, name):
        job = available_plans()[name]
        data_dir = root / name / "data"
        work_dir = root / name / "work"
        for part in write_incremental_parts(
            data_dir, ["order_messages", "tweet_messages"]
        ):
            result_df = job(session, str(data_dir), work_dir)
            if part == 1:
                delete_last_commits(work_dir)
        return result_df.toArrow(), job(session, str(data_dir), work_dir).toArrow()

    with started_cases(request, spark, run_plan) as futures:
        yield futures


def test_topic_and_warehouse_are_resolved_from_spark_conf(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    warehouse = Warehouse.embedded(spark, str(tmp_path))
    work_dir = tmp_path / "work"
    session.conf.set(f"{SETTING_PREFIX}url", warehouse.url)
    session.conf.set(
        f"{TOPIC_SETTING_PREFIX}sales", f"{tmp_path}/elsewhere/order_messages.parquet"
    )
    data_dir = write_tables(
        tmp_path / "data", first_names=generate_edge_case_tables()["first_names"]
    )
    for _ in write_incremental_parts(tmp_path / "elsewhere", ["order_messages"]):
        stream_batch_sink(session, data_dir, work_dir, table="sold")
        delete_last_commits(work_dir)
    assert_same_rows(
        warehouse.table("sold").read(spark),
        run_reference_query(awkward_dir, "stream_batch_sink"),
    )


def test_low_lookup_hit_rate_logs_warning(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        sentiment_lexicon=LEXICON,
        tweet_messages=[message(0, tweet(1, "meh"))],
    )
    hit_rates_df = available_plans()["lookup_hit_rates"](spark, data_dir).select(
        "lookup", "hit_rate", "too_low"
    )
    assert to_sorted_tuples(hit_rates_df) == [
        ("brand_rules", 0.0, True),
        ("sentiment_lexicon", 1.0, False),
    ]
    assert (
        "brand_rules fits the data badly" in caplog.text
        and "sentiment_lexicon fits" not in caplog.text
    )


def test_late_complaint_merges_two_sessions(spark, tmp_path):
    batches = [
        [tweet(1, "bad", 0), tweet(2, "awful", 3600), tweet(3, "bad", 5401)],
        [tweet(4, "good", 1800), tweet(5, "bad", 1800, author="2")],
        [tweet(6, "bad", 1800)],
        [tweet(7, "bad", -1800)],
    ]
    assert collect_results_per_batch(
        spark, tmp_path, stream_complaint_sessions, batches, "author_id", "n_complaints"
    ) == [
        [("1", 1), ("1", 1), ("1", 1)],
        [("1", 1), ("1", 1), ("1", 1), ("2", 1)],
        [("1", 1), ("1", 3), ("2", 1)],
        [("1", 1), ("1", 4), ("2", 1)],
    ]


def test_alert_is_retracted_and_raised_again(spark, tmp_path):
    bad = tweet(1, "acme is bad")
    good = tweet(2, "acme is good")
    results = collect_results_per_batch(
        spark,
        tmp_path,
        stream_complaint_alerts,
        [[bad] * 2, [bad], [good] * 3, [bad]],
        "n_tweets",
    )
    assert results == [[], [(3,)] * 4, [], [(7,)] * 4]


def test_replies_are_matched_regardless_of_arrival_order(spark, tmp_path):
    def make_reply(parent_id, seconds):
        return tweet(99, "sorry", seconds, parent=float(parent_id), inbound=False)

    batches = [
        [make_reply(1, 3700)],
        [tweet(i, "bad", 100) for i in (1, 2, 3, 4)],
        [make_reply(2, 100), make_reply(3, 99), make_reply(3, 3701)],
    ]
    results = collect_results_per_batch(
        spark, tmp_path, stream_unanswered_complaints, batches, "tweet_id"
    )
    assert results == [[], [("2",), ("3",), ("4",)], [("3",), ("4",)]]


def expected_payloads(data_dir, feed):
    return [
        {field.key: row[field.name] for field in feed.fields}
        for row in read_stored_records(data_dir, feed)
    ]


def assert_published_records(result_df, data_dir):
    assert_same_rows(
        [
            (row["feed"], row["record_id"], row["n_null"], json.loads(row["payload"]))
            for row in records(result_df)
        ],
        [
            (
                feed.name,
                record[feed.fields[0].key],
                list(record.values()).count(None),
                record,
            )
            for feed in FEEDS
            for record in expected_payloads(data_dir, feed)
        ],
    )


def test_every_record_is_published(spark, sample_dir):
    assert_published_records(publish_both_feeds(spark, sample_dir), sample_dir)


def test_publishing_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    for _ in write_incremental_parts(data_dir, ["order_files", "tweet_files"]):
        publish_both_feeds(spark, str(data_dir), work_dir)
        delete_last_commits(work_dir)
    assert_published_records(
        publish_both_feeds(spark, str(data_dir), work_dir), awkward_dir
    )


def test_nothing_is_published_if_an_input_is_missing(spark, awkward_dir, tmp_path):
    routes = [
        Route(
            Tables(spark, awkward_dir).files(SALES),
            FolderTopic(f"{tmp_path}/sales"),
            f"{tmp_path}/a",
        ),
        Route(
            CsvFolder(f"{tmp_path}/nowhere", TWEETS),
            FolderTopic(f"{tmp_path}/tweets"),
            f"{tmp_path}/b",
        ),
    ]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_publisher(spark, routes)
    assert not list(tmp_path.iterdir())


def test_archive_preserves_raw_bytes_and_partitions_by_day(
    spark, awkward_dir, tmp_path
):
    archive_topics_to_lake(spark, awkward_dir, tmp_path)
    day = NOON.date() + dt.timedelta(days=1)
    messages = records(Tables(spark, awkward_dir).read("order_messages"))
    archive_df = spark.read.parquet(f"{tmp_path}/tables/archive_sales")
    assert_same_rows(archive_df.drop("day"), [tuple(row.values()) for row in messages])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/tables/archive_sales/day={day}"),
        [tuple(row.values()) for row in messages if row["sent_at"].date() == day],
    )


def test_readers_switch_version_only_after_replay_completes(
    spark, awkward_dir, tmp_path
):
    table = VersionedTable(f"{tmp_path}/facts")
    checkpoints = f"{tmp_path}/checkpoints"
    topic = FolderTopic(f"{tmp_path}/data/order_messages.parquet")

    def make_decoder(*field_names):
        return make_field_decoder(SALES, field_names)

    for part in write_incremental_parts(
        tmp_path / "data", ["order_messages"], n_parts=2
    ):
        if part == 0:
            replay_and_switch(
                spark, topic, table, "v1", make_decoder("sales"), checkpoints
            )
    v1_rows = to_sorted_tuples(table.read(spark))

    expired_topic = FolderTopic(f"{topic.path}/part-late-1.parquet")
    with pytest.raises(IncompleteReplay):
        replay_and_switch(
            spark,
            expired_topic,
            table,
            "partial",
            make_decoder("sales", "discount"),
            checkpoints,
        )
    run(
        spark,
        load_version_job(
            spark, topic, table, "v2", make_decoder("sales", "discount"), checkpoints
        ),
    )
    assert to_sorted_tuples(table.read(spark)) == v1_rows

    replay_and_switch(
        spark, topic, table, "v2", make_decoder("sales", "discount"), checkpoints
    )
    expected = run_reference_query(awkward_dir, "decode_sales")
    assert_same_rows(
        table.read(spark), expected.select(["msg_offset", "sales", "discount"])
    )
