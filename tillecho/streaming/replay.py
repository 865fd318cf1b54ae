"""Migrate a live table's schema by replaying its topic into a new version."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import Feed
from tillecho.operators.messages import decode
from tillecho.sinks.lake import AppendTable, VersionedTable
from tillecho.sources.topics import Topic
from tillecho.streaming.runner import write_to_sink, run


class IncompleteReplay(RuntimeError):
    """The new version is missing messages present in the current version, so it was not promoted."""


def make_field_decoder(
    feed: Feed, field_names: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a `transform` that decodes the given fields of every message and keeps `msg_offset`."""
    return lambda messages: decode(messages, feed, field_names).select(
        "msg_offset", *field_names
    )


def load_version_job(
    spark: SparkSession,
    topic: Topic,
    table: VersionedTable,
    version: str,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint_root: str,
) -> DataStreamWriter:
    """Load one version of a table using a dedicated checkpoint. `transform` must keep `msg_offset`."""
    sink = AppendTable(table.folder(version))
    return write_to_sink(
        topic.read_stream(spark), sink, f"{checkpoint_root}/{version}", transform
    )


def replay_and_switch(
    spark: SparkSession,
    topic: Topic,
    table: VersionedTable,
    version: str,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint_root: str,
) -> None:
    """Backfill a version to the end of the topic, validate it against the current one and switch readers to it.

    The current version stays readable throughout. Validation fails if the topic no longer retains old messages,
    or if the current version's job is ahead of the replay. In the latter case, stop that job and retry to catch up.
    """
    run(
        spark,
        load_version_job(spark, topic, table, version, transform, checkpoint_root),
    )
    current_version = table.current(spark)
    if current_version == version:
        return
    if current_version is not None:
        replayed = AppendTable(table.folder(version), "msg_offset bigint").read(spark)
        n_missing = table.read(spark).join(replayed, "msg_offset", "left_anti").count()
        if n_missing:
            raise IncompleteReplay(
                f"version {version} lacks {n_missing} messages of version {current_version}"
            )
    table.switch_to(spark, version)
