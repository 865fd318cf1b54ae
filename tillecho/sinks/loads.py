"""The sink contract: each load is written atomically and idempotently."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InputChangedError(RuntimeError):
    """Raised when previously loaded input has changed, so it can be neither skipped nor reloaded."""


@dataclass(frozen=True)
class Load:
    """Identifies one batch of rows by its `batch_id` and its `writer`, such as a checkpointed stream.

    If the input may change, `content` holds its fingerprint, which a warehouse table verifies on replay.
    """

    writer: str
    batch_id: int = 0
    content: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]{1,64}", self.writer):
            raise ValueError(
                f"a writer's name is 1 to 64 letters, digits and underscores: {self.writer!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9_]{0,48}", self.content):
            raise ValueError(
                f"a load's content is described by up to 48 such characters: {self.content!r}"
            )

    @property
    def id(self) -> str:
        return f"{self.writer}-{self.batch_id}"


class Sink(Protocol):
    """A destination that a job writes its batches to: a table or a topic."""

    def write(self, df: DataFrame, load: Load) -> None:
        """Write the rows unless this load is already committed. Raise if the write fails."""


@dataclass(frozen=True)
class BatchIdSink:
    """A sink wrapper that adds a `batch_id` column, so each row can be traced to the batch that wrote it."""

    sink: Sink

    def write(self, df: DataFrame, load: Load) -> None:
        self.sink.write(
            df.withColumn("batch_id", F.lit(load.batch_id).cast("bigint")), load
        )
