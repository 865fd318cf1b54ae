"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting any of the same name.

    The struct is exploded from a single-element array so that downstream filters don't recompute it.
    """
    temp_col = unique_column_name(df, "fields")
    exploded_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return exploded_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
