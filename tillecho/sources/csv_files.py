"""Read a feed's CSV files as typed records, from a landing folder or a table with one file per row.

Each file has its own header and line endings. Quoted fields may contain commas, doubled quotes and line breaks.
Text is never trimmed. Empty, missing or uncastable fields become null, and the record is kept.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.feeds import Feed
from tillecho.operators.csv_records import (
    SCHEMA_DRIFT_COLUMNS,
    parse_files,
    parse_lines,
)
from tillecho.operators.frames import target_partition_count
from tillecho.sources.files import file_stream, read_files

FILE_TABLE_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, content binary"
)

# A binary value is limited to 2 GB, so with this much compressed input per core no single file causes serious skew.
_BALANCED_BYTES_PER_CORE = 512 * 1024 * 1024


@dataclass(frozen=True)
class CsvSource(ABC):
    """Base class for a feed's CSV sources. An extra column, named by `origin`, identifies each record's source file."""

    path: str
    feed: Feed
    max_files_per_batch: int | None = None
    origin: ClassVar[str] = "file_name"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and parse all existing files, dropping the schema drift columns."""
        return self.parse(self._open(partial(read_files, spark, self.path))).drop(
            *SCHEMA_DRIFT_COLUMNS
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the raw content of new files. Pass each micro-batch to `parse`."""
        return self._open(
            partial(
                file_stream,
                spark,
                self.path,
                max_files_per_batch=self.max_files_per_batch,
            )
        )

    @abstractmethod
    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse a batch of raw input into typed records, preserving all columns of their source files."""

    @abstractmethod
    def _open(self, read_fn: Callable[..., DataFrame]) -> DataFrame:
        """Read the raw input using `read_fn(file_format, schema, **options)`."""


class CsvTable(CsvSource):
    """A Parquet table with one whole CSV file per row, which avoids the small files problem."""

    origin = "file_id"

    def parse(self, raw_df: DataFrame) -> DataFrame:
        return parse_files(
            raw_df,
            self.feed,
            self.origin,
            target_partition_count(raw_df, _BALANCED_BYTES_PER_CORE),
        )

    def _open(self, read_fn: Callable[..., DataFrame]) -> DataFrame:
        return read_fn("parquet", FILE_TABLE_SCHEMA).select(self.origin, "content")


class CsvFolder(CsvSource):
    """A single CSV file or a landing folder. Files can be of any size and may be compressed.

    Uncompressed files are split across tasks even if they contain quoted line breaks.
    """

    def parse(self, raw_df: DataFrame) -> DataFrame:
        return parse_lines(raw_df, self.feed, self.origin)

    def _open(self, read_fn: Callable[..., DataFrame]) -> DataFrame:
        return read_fn("text", "value string", lineSep="\n").select(
            _file_name().alias(self.origin),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("content"),
        )


def _file_name() -> Column:
    """Decode the URI-encoded file name. Plus signs are escaped first, or `url_decode` would turn them into spaces."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
