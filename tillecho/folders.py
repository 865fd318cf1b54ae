"""Utilities for folders on any Hadoop file system and for scratch space shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillecho.jvm import get_hadoop_conf, get_java_class
from tillecho.session import is_local_mode

_VISIBLE_FILES_GLOB = "[^_.]*"
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss", "wasb", "wasbs")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path on a Hadoop file system, which is resolved from the path's URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(get_hadoop_conf(spark))

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._root).isFile()

    def n_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str = _VISIBLE_FILES_GLOB) -> str | None:
        """Return the last of `names` without fetching the rest, since a long-running stream creates many entries."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._to_path(self._root, name), False).close()

    def add_parquet(self, name: str, rows: DataFrame) -> None:
        """Atomically write rows as Parquet to a new subfolder.

        The rows are written to a hidden staging folder that is then renamed, so the file system must
        support atomic folder renames.
        """
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        target_path = self._to_path(self._root, name)
        try:
            rows.write.parquet(staging_path)
            if self._fs.exists(target_path) or not self._fs.rename(
                self._to_path(staging_path), target_path
            ):
                raise OSError(
                    f"cannot create {self.path}/{name}; is another job writing there?"
                )
        except Exception:
            self._fs.delete(self._to_path(staging_path), True)
            raise

    def add_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the current `scratch_scope` or the application exits."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._to_path(path))
        if scope := _scope.get():
            scope.callback(self._fs.delete, self._to_path(path), True)
        else:
            self._fs.deleteOnExit(self._to_path(path))
        return path

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._fs.globStatus(self._to_path(f"{glob_escape(self.path)}/{pattern}"))
            or ()
        )


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_on_object_store(path: str) -> bool:
    """Return whether the path is on an object store, where renaming a folder copies its files one by one."""
    return urlsplit(path).scheme in _OBJECT_STORE_SCHEMES


def require_atomic_rename(path: str) -> None:
    """Reject object store paths, where a crash during a rename could expose partial data to readers."""
    if is_on_object_store(path):
        raise ValueError(
            f"{path} is on an object store, but this needs a file system that renames folders atomically"
        )


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillecho-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the current `scratch_scope`, or else the application, exits."""
    return Folder(spark, get_checkpoint_root(spark)).add_temporary(f"tillecho-{label}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that they don't accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows into a shared scratch table, which has a known size and survives executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(summary: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so that downstream plans don't each rescan the fact tables."""
    get_checkpoint_root(summary.sparkSession)
    return summary.checkpoint()
