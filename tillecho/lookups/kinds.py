"""The three lookup table types, each loadable by built-in name or by path."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.lookups.brand_catalogue import default_brand_rules
from tillecho.lookups.packaged_names import gender_guesser_names
from tillecho.lookups.starter import starter_lexicon, starter_names


@dataclass(frozen=True)
class LookupKind:
    """A type of lookup table with one row per `key`."""

    key: str
    built_in: Mapping[str, Callable[[SparkSession], DataFrame]]

    def open(self, spark: SparkSession, name_or_path: str) -> DataFrame:
        """Load a built-in or Parquet table. Reject null keys, and duplicate keys that would fan out joins."""
        if name_or_path in self.built_in:
            return self.built_in[name_or_path](spark)
        table = spark.read.parquet(name_or_path)
        if (
            invalid_row := table.groupBy(self.key)
            .count()
            .filter((F.col("count") > 1) | F.col(self.key).isNull())
            .first()
        ):
            raise ValueError(
                f"{name_or_path} has a missing or repeated {self.key}: {invalid_row[0]!r}"
            )
        return table


NAME_DICTIONARIES = LookupKind(
    "first_name", {"starter": starter_names, "gender-guesser": gender_guesser_names}
)
LEXICONS = LookupKind("word", {"starter": starter_lexicon})
RULE_TABLES = LookupKind("priority", {"catalogue": default_brand_rules})
