"""Connect streams to sinks and run streaming queries concurrently.

A job is a `DataStreamWriter` that has not been started, so callers may also start it themselves.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillecho.folders import scratch_scope
from tillecho.session import parallelism, setting, get_shuffle_partitions
from tillecho.sinks.lake import StreamedTable
from tillecho.sinks.loads import Load, Sink

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Source(Protocol):
    """A streaming source that can be read from the beginning: a topic, CSV files or an append-only table."""

    def read_stream(self, spark: SparkSession) -> DataFrame: ...


SourceT = TypeVar("SourceT", bound=Source)
SinkT = TypeVar("SinkT", bound=Sink | StreamedTable)


@dataclass(frozen=True)
class Route(Generic[SourceT, SinkT]):
    """The source, sink and checkpoint location of a job."""

    source: SourceT
    sink: SinkT
    checkpoint: str

    def job(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Build a job that applies `transform` to each micro-batch of the source and writes it to the sink."""
        return write_to_sink(
            self.source.read_stream(spark), self.sink, self.checkpoint, transform
        )


def write_to_sink(
    stream: DataFrame,
    sink: Sink | StreamedTable,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a job that applies `transform` to each micro-batch and writes it to a sink.

    A failed write fails the job, and a restart retries the same batch under the same load name. The
    name includes the query ID stored in the checkpoint, so batches from a new checkpoint, whose IDs
    restart at 0, are not mistaken for batches already written.
    """
    if isinstance(sink, StreamedTable):
        return sink.attach(
            _checkpointed_writer(transform(stream) if transform else stream, checkpoint)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            sink.write(
                transform(batch_df) if transform else batch_df,
                Load(query_id.replace("-", ""), batch_id),
            )

    return (
        _checkpointed_writer(stream, checkpoint)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
    )


def run(spark: SparkSession, *jobs: DataStreamWriter, every: str | None = None) -> None:
    """Run jobs concurrently until they have processed all available input.

    If `every` is set to a trigger interval such as '1 minute', they run indefinitely instead.
    The first failure stops all jobs and is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    n_tasks = parallelism(spark)
    queries: list[StreamingQuery] = []
    # Cap parallelism: by default, Spark uses one listing task per new file and one state store per shuffle partition.
    with setting(spark, _LISTING_PARALLELISM_KEY, n_tasks):
        try:
            with setting(
                spark,
                "spark.sql.shuffle.partitions",
                min(n_tasks, get_shuffle_partitions(spark)),
            ):
                for job in jobs:
                    queries.append(job.trigger(**trigger).start())
            _await_all(queries)
        finally:
            for query in queries:
                query.stop()


def run_sequentially(
    spark: SparkSession, *steps: Sequence[DataStreamWriter], every: str | None = None
) -> None:
    """Run steps in order, as each reads the previous step's output. If `every` is set, run all jobs concurrently."""
    for jobs in [[job for step in steps for job in step]] if every else steps:
        run(spark, *jobs, every=every)


def _checkpointed_writer(stream: DataFrame, checkpoint: str) -> DataStreamWriter:
    """Return a writer that resumes from `checkpoint` and uses it as the query name in progress reports."""
    return stream.writeStream.queryName(checkpoint).option(
        "checkpointLocation", checkpoint
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    active_queries = list(queries)
    last_logged_ids = {}
    while active_queries:
        for query in list(active_queries):
            if query.awaitTermination(_POLL_SECONDS):
                active_queries.remove(query)
            if logger.isEnabledFor(logging.INFO):
                _log_new_batch(query, last_logged_ids)


def _log_new_batch(query: StreamingQuery, last_logged_ids: dict[str, int]) -> None:
    """Log a query's latest batch and record its ID in `last_logged_ids`, skipping empty or already logged batches."""
    progress = query.lastProgress
    if (
        progress
        and progress.numInputRows
        and last_logged_ids.get(progress.name) != progress.batchId
    ):
        last_logged_ids[progress.name] = progress.batchId
        seconds = progress.batchDuration / 1000
        logger.info(
            "%s: batch %d read %d rows in %.1f s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            seconds,
        )
