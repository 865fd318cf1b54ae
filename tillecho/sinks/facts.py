"""A data lake fact table whose monthly partitions can be rewritten while a stream appends to it.

Each load is a folder, as in an `AppendTable`. A rewrite compacts the existing loads into one folder per month. A small
manifest lists the month folders and the loads they replace. Replacing the manifest is the only step visible to readers,
so they see every row exactly once even if a rewrite is interrupted. Run only one rewrite at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillecho.folders import Folder, glob_escape
from tillecho.functions.constants import constant, constant_table
from tillecho.jvm import estimate_size_bytes
from tillecho.operators.facts import fact_day
from tillecho.sinks.lake import AppendTable, VersionedTable
from tillecho.sinks.loads import Load

TARGET_FILE_BYTES = 128 * 1024 * 1024


class _Layout(NamedTuple):
    """The folder for each month, and the names of the compacted (`folded`) and uncompacted (`loose`) loads."""

    months: dict[str, str]
    folded: list[str]
    loose: list[str]


@dataclass(frozen=True)
class FactTable:
    """A fact table with the given schema, which must include `parsed_date`."""

    path: str
    schema: str

    def write(self, df: DataFrame, load: Load) -> None:
        AppendTable(self.path).write(df, load)

    def read(self, spark: SparkSession) -> DataFrame:
        layout = self._layout(spark)
        return self._scan(spark, [*layout.months.values(), *layout.loose])

    def compact(self, spark: SparkSession, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each month that has new rows into files of about `file_bytes`. Other months are not rewritten."""
        layout = self._layout(spark)
        if layout.loose:
            months = distinct_months(self._scan(spark, layout.loose))
            affected_folders = [
                folder for month, folder in layout.months.items() if month in months
            ]
            df = self._scan(
                spark, affected_folders + layout.loose, with_further_columns=True
            )
            self._rewrite(layout, months, df, file_bytes)

    def correct(self, corrected_df: DataFrame, months: Collection[str]) -> None:
        """Rewrite partitions so that the table matches `corrected_df`.

        `corrected_df` must be materialized and may differ from the table only in `months` (see `distinct_months`).
        """
        layout = self._layout(corrected_df.sparkSession)
        months = {
            *months,
            *distinct_months(self._scan(corrected_df.sparkSession, layout.loose)),
        }
        self._rewrite(
            layout,
            months,
            corrected_df.filter(_month_partition(corrected_df).isin(*months)),
            TARGET_FILE_BYTES,
        )

    def obsolete(self, spark: SparkSession) -> list[str]:
        """Return the paths of replaced month folders and compacted loads.

        Each writer's latest compacted load is excluded because a restart may replay it.
        """
        layout = self._layout(spark)
        sorted_loads = sorted(
            layout.folded, key=lambda name: int(name.rpartition("-")[2])
        )
        latest_by_writer = {name.rpartition("-")[0]: name for name in sorted_loads}
        replaced = {
            row.folder for row in self._listed(spark) if row.month is None
        } - set(latest_by_writer.values())
        return [
            f"{self.path}/{name}"
            for name in sorted(replaced)
            if Folder(spark, f"{self.path}/{name}").exists()
        ]

    def _rewrite(
        self, layout: _Layout, months: Collection[str], df: DataFrame, file_bytes: int
    ) -> None:
        spark = df.sparkSession
        output_folder = f"_months/{uuid.uuid4().hex}"
        n_bytes = estimate_size_bytes(df)
        df = df.withColumn("month", _month_partition(df))
        row_counts = dict(df.groupBy("month").count().collect())
        files_per_row = n_bytes / max(sum(row_counts.values()), 1) / file_bytes
        files_per_month = {
            month: math.ceil(n_rows * files_per_row)
            for month, n_rows in row_counts.items()
        }
        n_files = constant(files_per_month, "map<string, int>")[F.col("month")]
        salted_df = df.withColumn(
            "_file", F.pmod(F.hash(F.spark_partition_id(), *df.columns), n_files)
        )
        # Extra partitions make it less likely that two file groups hash to one task and are written as one file.
        repartitioned_df = salted_df.repartition(
            2 * sum(files_per_month.values()) + 1, "month", "_file"
        ).drop("_file")
        repartitioned_df.write.partitionBy("month").parquet(
            f"{self.path}/{output_folder}"
        )

        replaced = [
            row.folder
            for row in self._listed(spark)
            if row.month is None or row.month in months
        ]
        stale_folders = [
            name for name in replaced if Folder(spark, f"{self.path}/{name}").exists()
        ]
        active_folders = {
            month: folder
            for month, folder in layout.months.items()
            if month not in months
        }
        active_folders |= {
            month: f"{output_folder}/month={month}" for month in row_counts
        }
        manifest = [{"folder": name} for name in stale_folders + layout.loose]
        manifest += [
            {"folder": folder, "month": month}
            for month, folder in active_folders.items()
        ]
        self._list.replace(constant_table(spark, manifest, self._list.schema))

    @property
    def _list(self) -> VersionedTable:
        """The manifest table, mapping folders to months. A null month marks a folder that readers skip."""
        return VersionedTable(f"{self.path}/_folders", "folder string, month string")

    def _listed(self, spark: SparkSession) -> list[Row]:
        return self._list.read(spark).collect() if self._list.current(spark) else []

    def _layout(self, spark: SparkSession) -> _Layout:
        manifest = dict(self._listed(spark))
        loads = Folder(spark, self.path).names()
        months = {month: folder for folder, month in manifest.items() if month}
        return _Layout(
            months, sorted(manifest.keys() & loads), sorted(loads - manifest.keys())
        )

    def _scan(
        self,
        spark: SparkSession,
        folders: list[str],
        with_further_columns: bool = False,
    ) -> DataFrame:
        if not folders:
            return constant_table(spark, [], self.schema)
        paths = [glob_escape(f"{self.path}/{name}") for name in folders]
        schema = None if with_further_columns else self.schema
        return spark.read.load(
            paths, "parquet", schema, recursiveFileLookup=True, mergeSchema=True
        )


def distinct_months(facts: DataFrame) -> set[str]:
    """Return the distinct UTC month partitions in `facts`. Rows without a date go in the `undated` partition."""
    return {
        month for (month,) in facts.select(_month_partition(facts)).distinct().collect()
    }


def _month_partition(facts: DataFrame) -> Column:
    return F.coalesce(
        F.trunc(fact_day(facts), "month").cast("string"), F.lit("undated")
    )
