"""Deduplicate texts and join results back, for lookups that are too large to inline in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.operators.joins import lookup_join


def distinct_texts(df: DataFrame) -> DataFrame:
    """Return the distinct non-null `text` values with their SHA-256 `digest`."""
    if df.isStreaming:
        raise ValueError(
            "this lookup table is too large to apply to a stream; apply it per batch, or raise its limit"
        )
    texts = df.filter(F.col("text").isNotNull()).select("text").distinct()
    return materialize(texts.withColumn("digest", _text_digest()))


def join_by_digest(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `df` by the `digest` of each row's text."""
    return lookup_join(
        df.withColumn("digest", _text_digest()), materialize(results), ["digest"]
    ).drop("digest")


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))
