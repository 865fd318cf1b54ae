"""Ingest landed files into raw tables and archive topics in the data lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.feeds import Feed
from tillecho.functions.dates import utc_date
from tillecho.operators.csv_records import SCHEMA_DRIFT_COLUMNS
from tillecho.session import parallelism
from tillecho.sinks.lake import AppendTable, StreamedTable
from tillecho.sinks.loads import Sink
from tillecho.sources.csv_files import CsvSource
from tillecho.sources.topics import MESSAGE_SCHEMA, Topic
from tillecho.streaming.runner import Route, run

# Messages are written in chunks of about 65,000 offsets to spread a high-volume day across tasks.
_CHUNK_BITS = 16


def raw_table(path: str, feed: Feed) -> AppendTable:
    """Return the table of landed records and their `file_name`. Its schema is fixed despite source schema drift."""
    columns = {
        "file_name": "string",
        **{field.name: field.type for field in feed.fields},
        **SCHEMA_DRIFT_COLUMNS,
    }
    return AppendTable(
        path, ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    )


def run_ingest(
    spark: SparkSession,
    routes: Sequence[Route[CsvSource, Sink]],
    every: str | None = None,
) -> None:
    """Append all columns of each route's new files to its table."""
    run(spark, *[route.job(spark, route.source.parse) for route in routes], every=every)


def archive_table(path: str) -> StreamedTable:
    """Return a feed's message archive, partitioned by UTC send date. Filtering on `day` prunes partitions."""
    return StreamedTable(path, f"{MESSAGE_SCHEMA}, day date", partition_by=["day"])


def archive_job(
    spark: SparkSession, route: Route[Topic, StreamedTable]
) -> DataStreamWriter:
    """Write every message to an `archive_table` exactly once, with its payload unchanged."""

    def repartition_by_day(messages: DataFrame) -> DataFrame:
        chunk_id = F.shiftright("msg_offset", _CHUNK_BITS)
        return messages.withColumn("day", utc_date(F.col("sent_at"))).repartition(
            parallelism(spark), "day", chunk_id
        )

    return route.job(spark, repartition_by_day)
