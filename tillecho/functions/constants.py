"""Helpers for embedding small lookup values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def constant(value: object, data_type: str | ArrayType) -> Column:
    """Build a nested literal that is sent to the JVM as one JSON string and constant-folded at planning time."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def constant_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a literal DataFrame that has a small size estimate and can be read without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(rows, ArrayType(StructType.fromDDL(schema))))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
