"""Lexicon-based sentiment scoring with intensifiers and negation.

A polar word contributes its weight, scaled by an intensifier directly before it and multiplied by
-0.5 if a negator directly precedes that phrase. Contributions are clamped to [-1, 1] and
averaged. They are summed as integers, so words that cancel give exactly 0 and equal scores tie.
The method follows Taboada et al., "Lexicon-Based Methods for Sentiment Analysis" (2011).
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillecho.functions.constants import let

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
SENTIMENT_LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

# Fixed-point scale: weights and intensifiers are in hundredths, and the negation factor is in halves.
CONTRIBUTION_SCALE = 100 * 100 * 2

LEXICON_ENTRY_TYPE = "struct<polarity: bigint, intensity: bigint, negates: boolean>"

# Java's regex engine matches an explicit character list faster than a range.
_TOKEN_PATTERN = f"[{string.ascii_lowercase}']+"


def tokenize(text: Column) -> Column:
    """Lowercase the text and extract tokens made of a-z and the ASCII apostrophe."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def bigrams(words: Column) -> Column:
    """Return each pair of consecutive words, joined by a space."""

    def build_bigrams(tokens: Column) -> Column:
        n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
        left_tokens = F.slice(tokens, 1, n_pairs)
        right_tokens = F.slice(tokens, 2, n_pairs)
        return F.zip_with(
            left_tokens, right_tokens, lambda left, right: F.concat_ws(" ", left, right)
        )

    return let(words, build_bigrams)


def lexicon_entry(kind: Column, weight: Column) -> Column:
    """Build a `LEXICON_ENTRY_TYPE` struct from a lexicon row. Weights that don't apply to its `kind` are null."""
    return F.struct(
        F.when(kind == "polar", weight.cast("bigint")).alias("polarity"),
        F.when(kind == "intensifier", weight.cast("bigint")).alias("intensity"),
        (kind == "negator").alias("negates"),
    )


def word_contribution(
    entry: Column, prev_entry: Column, prev_prev_entry: Column
) -> Column:
    """Compute a word's score contribution given the two preceding entries. Return null for non-polar words."""
    polarity = entry["polarity"]
    intensity = prev_entry["intensity"]
    is_negated = F.when(intensity.isNull(), prev_entry["negates"]).otherwise(
        prev_prev_entry["negates"]
    )
    contribution = (
        polarity
        * F.coalesce(intensity, F.lit(100))
        * F.when(is_negated, -1).otherwise(2)
    )
    clamped = F.greatest(
        F.least(contribution, F.lit(CONTRIBUTION_SCALE)), F.lit(-CONTRIBUTION_SCALE)
    )
    return F.when(polarity.isNotNull(), clamped)


def mean_contribution(total: Column, n_polar: Column) -> Column:
    """Convert a sum of fixed-point contributions to a mean score, or 0 if there are no polar words."""
    return F.when(n_polar > 0, total / (n_polar * float(CONTRIBUTION_SCALE))).otherwise(
        0.0
    )


def sentiment_score(text: Column, lookup_entry: Callable[[Column], Column]) -> Column:
    """Compute a sentiment score in [-1, 1]. `lookup_entry` returns a word's `lexicon_entry`, or null if not found."""

    def compute_contributions(entries: Column) -> Column:
        return F.transform(
            entries,
            lambda entry, i: word_contribution(
                entry, F.get(entries, i - 1), F.get(entries, i - 2)
            ),
        )

    def compute_mean(contributions: Column) -> Column:
        total = F.aggregate(
            contributions, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return mean_contribution(total, F.size(contributions))

    return let(
        F.array_compact(
            let(F.transform(tokenize(text), lookup_entry), compute_contributions)
        ),
        compute_mean,
    )


def sentiment_label(score: Column) -> Column:
    """Label a score by its sign. Only a score of exactly 0 or null is neutral."""
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def is_complaint() -> Column:
    """Check whether a scored customer tweet is a complaint, i.e. has negative sentiment."""
    return F.col("sentiment_score") < 0
