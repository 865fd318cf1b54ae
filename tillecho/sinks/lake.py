"""Parquet tables that support safe streaming writes: append, upsert or overwrite.

Writes never modify or delete a file that is visible to readers. `find_obsolete_folders` lists the folders
superseded by later writes, so a retention job can delete them once no reader can still be using them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillecho.folders import Folder, require_atomic_rename
from tillecho.operators.ranking import first_per_group
from tillecho.sinks.loads import Load
from tillecho.sources.files import file_stream

# Tombstone flag: set this boolean column in rows written to a KeyedTable to delete their keys.
DELETED = "_deleted"
_BATCH_ID = "_batch_id"
_LOAD_ID = "load_id"
_STORED = "_stored"

# A run is compacted with all newer runs once its size is at most this multiple of their combined size.
_MERGE_RATIO = 1.5


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one subfolder per load, committed by atomic rename.

    If `schema` is set, reading before the first load returns an empty DataFrame.
    """

    path: str
    schema: str | None = None

    def write(self, df: DataFrame, load: Load) -> None:
        require_atomic_rename(self.path)
        folder = Folder(df.sparkSession, self.path)
        name = f"{_LOAD_ID}={load.id}"
        if not folder.names(name):
            folder.add_parquet(name, df)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema and not Folder(spark, self.path).exists():
            return spark.createDataFrame([], self.schema)
        return spark.read.load(
            self.path, "parquet", self.schema, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return file_stream(
            spark, self.path, "parquet", self.schema or self.read(spark).schema
        )


@dataclass(frozen=True)
class MarkedTable:
    """An append-only table for object stores, which commits without renaming folders.

    Each load attempt writes its own subfolder and commits it by creating an empty marker file of the same name.
    Use `read`, which skips uncommitted attempts and includes the rows of any StreamedTable at the same path.
    """

    path: str
    schema: str

    def write(self, df: DataFrame, load: Load) -> None:
        markers = Folder(df.sparkSession, f"{self.path}/{_STORED}/{load.id}")
        if not markers.names():
            attempt = f"{_LOAD_ID}={load.id}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self.path}/{attempt}")
            markers.touch(attempt)

    def read(self, spark: SparkSession) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in self._stored(spark)]
        df = spark.read.schema(self.schema).parquet(*folders)
        if Folder(spark, f"{self.path}/_spark_metadata").exists():
            return StreamedTable(self.path, self.schema).read(spark).unionByName(df)
        return df

    def obsolete(self, spark: SparkSession) -> list[str]:
        """Return the folders left by failed attempts at loads that have since been committed."""
        committed = {name.rpartition("-")[0]: name for name in self._stored(spark)}
        attempts = Folder(spark, self.path).names(f"{_LOAD_ID}=*")
        return [
            f"{self.path}/{name}"
            for name in attempts
            if committed.get(name.rpartition("-")[0], name) != name
        ]

    def _stored(self, spark: SparkSession) -> list[str]:
        return Folder(spark, f"{self.path}/{_STORED}").names(f"*/{_LOAD_ID}=*")


@dataclass(frozen=True)
class StreamedTable:
    """A table that a single stream appends to through Spark's built-in file sink.

    Each batch is committed by a manifest, so unlike an AppendTable it is safe on object stores, which cannot rename
    a folder atomically. The trade-off is that all upstream transformations must support streaming DataFrames.
    """

    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy(list(self.partition_by))
            .option("path", self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is overwritten atomically, so readers always see one complete version.

    Each version is a subfolder that becomes current when an empty marker file naming it is created.
    A partitioned table requires a `schema`, because it has no data files when it is empty.
    """

    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()

    def folder(self, version: str) -> str:
        return f"{self.path}/{version}"

    def current(self, spark: SparkSession) -> str | None:
        """Return the current version, or None if none has been published."""
        marker = self._markers(spark).last_name()
        return marker.partition("-")[2] if marker else None

    def current_folder(self, spark: SparkSession) -> str:
        version = self.current(spark)
        if version is None:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        return self.folder(version)

    def switch_to(self, spark: SparkSession, version: str) -> None:
        """Make a version current. Switching to an earlier one rolls the table back."""
        markers = self._markers(spark)
        last_marker = markers.last_name()
        sequence_number = int(last_marker.partition("-")[0]) + 1 if last_marker else 0
        markers.touch(f"{sequence_number:012d}-{version}")

    def publish(self, spark: SparkSession, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with the folder of a new version, then make that version current."""
        version = uuid.uuid4().hex
        write_fn(self.folder(version))
        self.switch_to(spark, version)

    def replace(self, df: DataFrame) -> None:
        self.publish(df.sparkSession, df.write.partitionBy(*self.partition_by).parquet)

    def write(self, df: DataFrame, load: Load) -> None:
        """Overwrite the table, treating each load as a full snapshot."""
        self.replace(df)

    def read(self, spark: SparkSession, with_hidden: bool = False) -> DataFrame:
        """Read the current version. Columns with a leading underscore are hidden by default."""
        df = spark.read.load(self.current_folder(spark), "parquet", self.schema).drop(
            _LOAD_ID
        )
        return df if with_hidden else _drop_internal_columns(df)

    def obsolete(self, spark: SparkSession) -> list[str]:
        """Return the folders of published versions that are no longer current."""
        published = [
            marker.partition("-")[2] for marker in self._markers(spark).names()
        ]
        superseded = set(published) - set(published[-1:])
        return [
            self.folder(version)
            for version in Folder(spark, self.path).names()
            if version in superseded
        ]

    def _markers(self, spark: SparkSession) -> Folder:
        return Folder(spark, f"{self.path}/_versions")


class _Run(NamedTuple):
    """A sorted run: a subfolder holding the merged changes of batches `first` through `last`."""

    first: int
    last: int
    writer: str

    @classmethod
    def parse(cls, name: str) -> _Run:
        _, first, last, writer = name.split("-")
        return cls(int(first), int(last), writer)

    @property
    def name(self) -> str:
        return f"batches-{self.first:012d}-{self.last:012d}-{self.writer}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, upserted by a single stream.

    For each key, the row with the highest (or lowest) `version` is kept; the default is last write wins.
    As in an LSM tree, each batch is written as its own run and compacted only with runs of similar size,
    so small batches do not rewrite a large run. Write and read amplification both grow logarithmically
    with table size. Files are sorted by the keys, so a filter on the first key skips most of the data.
    """

    path: str
    keys: Sequence[str]
    version: str = _BATCH_ID
    highest_wins: bool = True

    def write(self, df: DataFrame, load: Load) -> None:
        require_atomic_rename(self.path)
        spark = df.sparkSession
        runs = self._live_runs(spark)
        if runs and runs[-1].writer != load.writer:
            raise ValueError(
                f"{self.path} was written from another checkpoint; use a new table with it"
            )
        if runs and runs[-1].last >= load.batch_id:
            # Evaluate the replayed batch anyway: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return

        changes_df = df.withColumn(_BATCH_ID, F.lit(load.batch_id).cast("bigint"))
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        new_run = _Run(load.batch_id, load.batch_id, load.writer)
        self._store(new_run, changes_df, is_oldest=not runs)
        self._merge_newest(spark, [*runs, new_run])

    def read(self, spark: SparkSession) -> DataFrame:
        runs = self._live_runs(spark)
        if not runs:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        df = self._scan(spark, runs)
        if len(runs) > 1:
            df = self._current_rows(df)
        return _drop_internal_columns(df.filter(~F.col(DELETED)))

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).last_name() is not None

    def obsolete(self, spark: SparkSession) -> list[str]:
        """Return the folders of runs that have been compacted into later runs."""
        superseded = set(self._runs(spark)) - set(self._live_runs(spark))
        return [f"{self.path}/{run.name}" for run in sorted(superseded)]

    def _store(self, run: _Run, df: DataFrame, is_oldest: bool) -> None:
        """Deduplicate and write a run. Tombstones are kept only while an older run may contain their keys."""
        df = self._current_rows(df)
        df = df.filter(~F.col(DELETED)) if is_oldest else df
        Folder(df.sparkSession, self.path).add_parquet(
            run.name, df.sortWithinPartitions(*self.keys)
        )

    def _merge_newest(self, spark: SparkSession, runs: Sequence[_Run]) -> None:
        sizes = [Folder(spark, f"{self.path}/{run.name}").n_bytes() for run in runs]
        start = len(runs) - 1
        while start and sizes[start - 1] <= _MERGE_RATIO * sum(sizes[start:]):
            start -= 1
        if start < len(runs) - 1:
            self._store(
                runs[-1]._replace(first=runs[start].first),
                self._scan(spark, runs[start:]),
                start == 0,
            )

    def _current_rows(self, df: DataFrame) -> DataFrame:
        sort_order = F.desc(self.version) if self.highest_wins else F.asc(self.version)
        return first_per_group(df, self.keys, [sort_order])

    def _scan(self, spark: SparkSession, runs: Sequence[_Run]) -> DataFrame:
        return spark.read.parquet(*[f"{self.path}/{run.name}" for run in runs])

    def _runs(self, spark: SparkSession) -> list[_Run]:
        return [
            _Run.parse(name) for name in Folder(spark, self.path).names("batches-*")
        ]

    def _live_runs(self, spark: SparkSession) -> list[_Run]:
        """Return the runs whose batch range is not covered by another run, oldest first."""
        live_runs: list[_Run] = []
        for run in sorted(self._runs(spark), key=lambda run: (run.first, -run.last)):
            if not live_runs or run.last > live_runs[-1].last:
                live_runs.append(run)
        return live_runs


def find_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the subfolders of the table at `path` that new readers no longer use, regardless of table type."""
    tables = [
        VersionedTable(path),
        KeyedTable(path, keys=()),
        MarkedTable(path, schema=""),
    ]
    return [folder for table in tables for folder in table.obsolete(spark)]


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name in df.columns if name.startswith("_")])
