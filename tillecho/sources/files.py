"""Batch and streaming file readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillecho.folders import Folder, glob_escape
from tillecho.session import parallelism

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default Spark skips files a week older than the newest one it has seen, but late-arriving files must still load.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class ParquetFiles:
    """A streaming source over an append-only Parquet table."""

    path: str
    schema: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return file_stream(spark, self.path, "parquet", self.schema)


def file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a file or folder, reading each file once. By default, the micro-batch limit scales with the cluster."""
    location = _require_existing_path(spark, path)
    if max_files_per_batch:
        rate_limit = {"maxFilesPerTrigger": max_files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": _BATCH_BYTES_PER_CORE * parallelism(spark)}
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True, **rate_limit, **options
    )
    return reader.load(
        _as_glob_pattern(path) if location.is_file() else glob_escape(path),
        file_format,
        schema,
    )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Read the same files as `file_stream`, as a batch DataFrame."""
    pattern = glob_escape(_require_existing_path(spark, path).path)
    return spark.read.load(
        pattern, file_format, schema, recursiveFileLookup=True, **options
    )


def _as_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches only `path`. Spark can stream a single file only through a glob."""
    parent, slash, name = glob_escape(path).rpartition("/")
    escaped_name = name.replace(",", "\\,")
    return f"{parent}{slash}{{{escaped_name}}}"


def _require_existing_path(spark: SparkSession, path: str) -> Folder:
    location = Folder(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"input location does not exist: {path}")
    return location
