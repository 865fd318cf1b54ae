"""Message topics backed by Kafka or by a folder that emulates it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import Feed
from tillecho.folders import Folder, require_atomic_rename
from tillecho.operators.frames import repartition_if_needed
from tillecho.session import parallelism
from tillecho.sinks.loads import Load
from tillecho.sources.files import file_stream, read_files

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary"
TOPIC_SETTING_PREFIX = "spark.tillecho.topic."

_KAFKA_PARTITION_BITS = 16
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """An append-only log of keyless messages, read as `MESSAGE_SCHEMA` from the earliest offset."""

    def create(self, spark: SparkSession) -> Topic:
        """Initialize and return this topic, so consumers can start before the first message is published."""

    def read(self, spark: SparkSession) -> DataFrame: ...

    def read_stream(self, spark: SparkSession) -> DataFrame: ...

    def write(self, df: DataFrame, load: Load) -> None:
        """Append the `payload` of every row."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet. Offsets are increasing but not consecutive, and only one job may publish at a time.

    Writes are idempotent per load. `min_partitions` repartitions each batch, for topics with too few
    files to use the whole cluster.
    """

    path: str
    max_files_per_batch: int | None = None
    min_partitions: int | None = None

    def create(self, spark: SparkSession) -> FolderTopic:
        Folder(spark, self.path).create()
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_if_needed(
            _read_messages(spark, self.path), self.min_partitions
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        messages_df = file_stream(
            spark, self.path, "parquet", MESSAGE_SCHEMA, self.max_files_per_batch
        )
        return repartition_if_needed(messages_df, self.min_partitions)

    def write(self, df: DataFrame, load: Load) -> None:
        require_atomic_rename(self.path)
        spark = df.sparkSession
        folder = Folder(spark, self.path)
        if folder.names(f"segment-*-{load.id}"):
            return
        segment_number, first_offset = self._next_segment(
            spark, folder.last_name("segment-*")
        )
        messages_df = df.select(
            (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        folder.add_parquet(
            f"segment-{segment_number:012d}-{first_offset}-{load.id}", messages_df
        )

    def _next_segment(
        self, spark: SparkSession, last_segment: str | None
    ) -> tuple[int, int]:
        """Return the number and first offset of the segment that follows `last_segment`."""
        if last_segment is None:
            return 0, 0
        _, segment_number, first_offset, _ = last_segment.split("-", 3)
        max_offset = (
            _read_messages(spark, f"{self.path}/{last_segment}")
            .agg(F.max("msg_offset"))
            .first()[0]
        )
        return int(segment_number) + 1, (
            int(first_offset) if max_offset is None else max_offset + 1
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the `spark-sql-kafka-0-10` package.

    Reads are parallelized across all cores, even for a single-partition topic. `options` are passed to the
    connector, for example `kafka.security.protocol` or `maxOffsetsPerTrigger`. Spark's Kafka writes are
    at-least-once, so a retried task may produce duplicate messages.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> KafkaTopic:
        """Return this topic unchanged; Kafka topics are created by the broker or its administrators."""
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options(spark)).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_CORE * parallelism(spark),
            **self.reader_options(spark),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def write(self, df: DataFrame, load: Load) -> None:
        values_df = df.select(F.col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.writer_options()).mode(
            "append"
        ).save()

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism(spark)),
        }
        return {**defaults, **self._connection()}

    def writer_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._connection()}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`.

    Kafka offsets are per partition, so the partition is packed into the low bits of `msg_offset` to make it unique.
    """
    return records_df.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def topic_from_address(address: str) -> Topic:
    """Parse `kafka://host:port[,host:port]/name[?option=value&...]` as a KafkaTopic, anything else as a FolderTopic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    parts = urlsplit(address)
    name = parts.path.strip("/")
    if not (parts.netloc and name):
        raise ValueError(
            "a Kafka address needs servers and a topic, as in kafka://host:port/topic"
        )
    return KafkaTopic(parts.netloc, name, dict(parse_qsl(parts.query)))


def configured_topic(spark: SparkSession, feed: Feed) -> Topic | None:
    """Return the topic configured in `spark.tillecho.topic.<feed>`, or None if it is not set."""
    address = spark.conf.get(f"{TOPIC_SETTING_PREFIX}{feed.name}", None)
    return topic_from_address(address) if address else None


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, "parquet", MESSAGE_SCHEMA)
