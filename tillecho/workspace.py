"""Storage layout for a deployment's topics, tables, models and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillecho.feeds import Feed
from tillecho.folders import create_scratch_folder
from tillecho.sinks.warehouse import Warehouse
from tillecho.sources.topics import FolderTopic, Topic, configured_topic
from tillecho.streaming.runner import Route, SinkT, SourceT


@dataclass(frozen=True)
class Workspace:
    """A folder accessible to all executors, with one subfolder per resource type."""

    root: str

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str | None) -> Workspace:
        """Open the workspace at `work_dir` so jobs can resume, or create one in shared scratch space if unset."""
        return cls(str(work_dir) if work_dir else create_scratch_folder(spark, "work"))

    def topic(self, spark: SparkSession, feed: Feed) -> Topic:
        """Return the feed's configured topic, falling back to a folder topic in the workspace."""
        return configured_topic(spark, feed) or FolderTopic(
            f"{self.root}/topics/{feed.name}"
        )

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def route(
        self, name: str, source: SourceT, table_factory: Callable[[str], SinkT]
    ) -> Route[SourceT, SinkT]:
        """Build a route from `source` to the named table, opened by `table_factory`, with a dedicated checkpoint."""
        return Route(source, table_factory(self.table(name)), self.checkpoint(name))

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse. Local sessions fall back to a database embedded in the workspace."""
        return Warehouse.configured(spark) or Warehouse.embedded(spark, self.root)
