"""Reconcile a keyless fact table by restoring missing rows and removing surplus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.folders import checkpoint, materialize
from tillecho.functions.stats import total
from tillecho.operators.facts import fact_day
from tillecho.sinks.facts import FactTable, distinct_months
from tillecho.sinks.lake import VersionedTable

_COUNTS = ("n_before", "n_missing", "n_surplus", "n_after")


def diff_rows(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return each row whose actual and expected counts differ, with `n_missing` and `n_surplus`. Null-safe."""
    signed_df = expected_df.withColumn("_copies", F.lit(1)).unionByName(
        actual_df.withColumn("_copies", F.lit(-1))
    )
    delta = F.col("_copies")
    return (
        signed_df.groupBy(expected_df.columns)
        .agg(F.sum(delta).alias("_copies"))
        .filter(delta != 0)
        .withColumns(
            {
                "n_missing": F.greatest(delta, F.lit(0)),
                "n_surplus": F.greatest(-delta, F.lit(0)),
            }
        )
        .drop("_copies")
    )


def repair(
    table: FactTable, expected_df: DataFrame, report_table: VersionedTable
) -> DataFrame:
    """Reconcile `table` with `expected_df` and return the before, missing, surplus and after row counts per `day`.

    The output of `diff_rows` is written to `report_table` first; if it is empty, `table` is not written to.
    Let the table's stream reach the end of its topic and stop it beforehand, or it will duplicate the restored rows.
    """
    spark = expected_df.sparkSession
    expected_df = materialize(expected_df)
    before_df = table.read(spark)
    report_table.replace(diff_rows(expected_df, before_df))
    diff_df = report_table.read(spark)
    if months := distinct_months(diff_df):
        table.correct(expected_df, months)

    day = fact_day(expected_df).alias("day")
    one = F.lit(1)
    counts_df = diff_df.select(day, "n_missing", "n_surplus")
    for name, df in (("n_before", before_df), ("n_after", table.read(spark))):
        counts_df = counts_df.unionByName(
            df.select(day, one.alias(name)), allowMissingColumns=True
        )
    return checkpoint(
        counts_df.groupBy("day").agg(*[total(name).alias(name) for name in _COUNTS])
    )
