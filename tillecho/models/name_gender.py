"""Predict a gender label from the suffix of a first name.

The share of female names for each suffix is smoothed towards that of the next shorter suffix. Since the
model consists only of counts, a name's own entries can be subtracted from them. This gives leave-one-out
predictions without training one model per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.functions.names import (
    FEMALE,
    MALE,
    UNKNOWN_GENDER,
    gender_label,
    normalize_name,
)
from tillecho.operators.joins import lookup_join

MAX_SUFFIX_LENGTH = 6

# Prior weight of the shorter suffix's estimate, as a pseudocount of names with the longer suffix.
_SMOOTHING = 3.0


def predict_gender_from_suffix(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `model_label` to distinct rows with a `first_name`. It is null only if no other name is labelled."""
    label = gender_label(F.col("name_class"))
    normalized_name = normalize_name(F.col("first_name"))
    name_counts = (
        dictionary.filter(label != UNKNOWN_GENDER)
        .groupBy(normalized_name.alias("spelling"))
        .agg(
            F.count("*").alias("own_n"), F.count_if(label == FEMALE).alias("own_female")
        )
    )
    suffix_counts = (
        _explode_suffixes(name_counts)
        .groupBy("ending")
        .agg(F.sum("own_n").alias("n"), F.sum("own_female").alias("female"))
    )

    normalized_df = df.withColumn("spelling", normalized_name).join(
        name_counts, "spelling", "left"
    )
    joined_counts = lookup_join(
        _explode_suffixes(normalized_df), suffix_counts, ["ending"]
    ).fillna(0, ["own_n", "own_female", "n", "female"])
    leave_one_out_counts = F.struct(
        "length", F.expr("n - own_n AS n"), F.expr("female - own_female AS female")
    )
    female_share = F.aggregate(
        "others",
        F.lit(0.5),
        lambda prior, counts: (counts["female"] + prior * _SMOOTHING)
        / (counts["n"] + _SMOOTHING),
    )
    prediction = F.when(female_share >= 0.5, FEMALE).otherwise(MALE)
    return (
        joined_counts.groupBy(*df.columns)
        .agg(F.sort_array(F.collect_list(leave_one_out_counts)).alias("others"))
        .select(
            *df.columns,
            F.when(F.col("others")[0]["n"] > 0, prediction).alias("model_label"),
        )
    )


def _explode_suffixes(df: DataFrame) -> DataFrame:
    """Return one row per suffix of `spelling`, with lengths from 0 to `MAX_SUFFIX_LENGTH`."""
    lengths = F.sequence(
        F.lit(0), F.least(F.length("spelling"), F.lit(MAX_SUFFIX_LENGTH))
    )
    return df.withColumn("length", F.explode(lengths)).withColumn(
        "ending", F.right("spelling", "length")
    )
