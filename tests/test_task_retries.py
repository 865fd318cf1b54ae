"""Retrying a task that fails midway, for example after executor loss, must not affect the result."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillecho.folders import checkpoint, materialize
from tillecho.sinks.lake import AppendTable, KeyedTable, VersionedTable
from tillecho.sinks.loads import Load
from tillecho.sinks.warehouse import Warehouse
from tillecho.sources.topics import FolderTopic

TABLE_FACTORIES = {
    "appended": lambda spark, path: AppendTable(path),
    "versioned": lambda spark, path: VersionedTable(path),
    "keyed": lambda spark, path: KeyedTable(path, ["id"]),
    "topic": lambda spark, path: FolderTopic(path),
    "warehouse": lambda spark, path: Warehouse.embedded(spark, path).table("facts"),
}


@pytest.fixture
def rows(spark):
    return spark.range(2000, numPartitions=2).withColumn(
        "payload", F.col("id").cast("string").cast("binary")
    )


@pytest.fixture
def flaky_rows(rows, tmp_path):
    """Wrap `rows` so that each task's first attempt fails after emitting its output."""
    failure_marker = tmp_path / "failed"

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("executor lost")

    yield rows.mapInArrow(fail_once, rows.schema)
    assert failure_marker.exists()


@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_sink_writes_each_row_exactly_once(spark, tmp_path, rows, flaky_rows, kind):
    sink = TABLE_FACTORIES[kind](spark, f"{tmp_path}/store")
    sink.write(flaky_rows, Load("retried"))
    assert_same_rows(sink.read(spark).select("payload"), rows.select("payload"))


@pytest.mark.parametrize("cut_lineage", [materialize, checkpoint])
def test_intermediate_result_contains_each_row_exactly_once(
    rows, flaky_rows, cut_lineage
):
    assert_same_rows(cut_lineage(flaky_rows), rows)
