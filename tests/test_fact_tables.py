"""Tests for compacting and repairing fact tables in the data lake."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_tuples
from tillecho.sinks.facts import FactTable
from tillecho.sinks.lake import VersionedTable
from tillecho.sinks.loads import Load
from tillecho.sinks.repair import repair

SCHEMA = "text string, parsed_date date"
MARCH = dt.date(2024, 3, 31)
APRIL = dt.date(2024, 4, 1)
ROWS = [("a", MARCH), ("a", MARCH), ("a ", APRIL), (None, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = FactTable(f"{tmp_path}/facts", SCHEMA)
    for batch_id in range(2):
        table.write(
            spark.createDataFrame(ROWS, SCHEMA).coalesce(2), Load("stream", batch_id)
        )
    return table


def files(spark, table):
    return set(table.read(spark).inputFiles())


def test_compaction_rewrites_only_months_with_new_rows(spark, table):
    table.compact(spark)
    compacted_files = files(spark, table)
    table.write(spark.createDataFrame(ROWS, SCHEMA), Load("stream", 1))
    table.compact(spark)
    assert len(compacted_files) == 3 and files(spark, table) == compacted_files

    table.write(spark.createDataFrame([("b", APRIL)], SCHEMA), Load("stream", 2))
    assert_same_rows(table.read(spark), ROWS * 2 + [("b", APRIL)])
    table.compact(spark)
    assert_same_rows(table.read(spark), ROWS * 2 + [("b", APRIL)])
    assert (
        len(files(spark, table)) == 3
        and len(files(spark, table) & compacted_files) == 2
    )
    assert len(table.obsolete(spark)) == 3
    assert not any(
        directory in file
        for directory in table.obsolete(spark)
        for file in files(spark, table)
    )


def test_interrupted_compaction_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_os_error(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "switch_to", raise_os_error)
        table.compact(spark)
    assert_same_rows(table.read(spark), ROWS * 2)
    table.compact(spark)
    assert_same_rows(table.read(spark), ROWS * 2)


def test_compaction_splits_large_month_and_preserves_extra_columns(spark, tmp_path):
    table = FactTable(str(tmp_path), SCHEMA)
    df = spark.range(20_000).withColumns(
        {"text": F.md5(F.col("id").cast("string")), "parsed_date": F.lit(MARCH)}
    )
    table.write(df, Load("stream"))
    table.compact(spark, file_bytes=100_000)
    assert len(files(spark, table)) > 3
    assert_same_rows(spark.read.parquet(*files(spark, table)), df)


def test_repair_restores_missing_rows_and_removes_extra_rows(spark, table, tmp_path):
    expected_rows = [("a", MARCH)] * 3 + [("a", APRIL)] + [(None, None)] * 2
    report = VersionedTable(f"{tmp_path}/report")
    expected_df = spark.createDataFrame(expected_rows, SCHEMA).coalesce(1)
    assert_same_rows(
        repair(table, expected_df, report),
        [(MARCH, 4, 0, 1, 3), (APRIL, 2, 1, 2, 1), (None, 2, 0, 0, 2)],
    )
    assert_same_rows(
        report.read(spark),
        [("a", MARCH, 0, 1), ("a", APRIL, 1, 0), ("a ", APRIL, 0, 2)],
    )
    assert_same_rows(table.read(spark), expected_rows)

    repaired_files = files(spark, table)
    repair(table, expected_df, report)
    assert (
        to_sorted_tuples(report.read(spark)) == []
        and files(spark, table) == repaired_files
    )
