"""Tag texts with brands using a priority-ordered rule table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillecho.functions.constants import constant
from tillecho.functions.terms import (
    GAP,
    MATCH_TYPES,
    Term,
    find_matching_owner_ids,
    term_pattern,
)
from tillecho.operators.frames import union_all, with_columns_once
from tillecho.operators.joins import lookup_join
from tillecho.operators.texts import distinct_texts, join_by_digest

RULE_SCHEMA = (
    "priority bigint, brand string, category string, substrings array<string>, words array<string>, "
    "word_starts array<string>, is_fallback boolean"
)

# Default tag for texts that match no rule.
UNKNOWN_BRAND = "Unknown"
UNKNOWN_CATEGORY = "Uncategorized"

MAX_INLINE_RULES = 5_000

_TAG_COLUMNS = ("priority", "brand", "category", "is_fallback")
_TAGS_TYPE = "array<struct<priority: bigint, brand: string, category: string, is_fallback: boolean>>"
_ANCHOR_LENGTHS = (0, 1, 3, 6)


class BrandTagger:
    """Adds `priority`, `brand`, `category` and `is_fallback` from the best matching rule for each row's `text`.

    A rule matches if the lowercased text contains one of its `substrings` anywhere, one of its `words` as a
    whole word or phrase, or one of its `word_starts` as a word prefix; `~` in a term matches optional
    whitespace. The lowest priority value wins, regardless of where the match occurs in the text.

    Tables with up to `max_inline_rules` rules are inlined as expressions, so tagging needs no shuffle and
    works on streams. Larger tables are joined to the texts per batch.
    """

    def __init__(self, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES):
        self.rules = rules
        collected_rules = sorted(
            rules.take(max_inline_rules + 1), key=lambda rule: rule.priority
        )
        self._inline = len(collected_rules) <= max_inline_rules
        if self._inline:
            self._tags = constant(
                [
                    {name: rule[name] for name in _TAG_COLUMNS}
                    for rule in collected_rules
                ],
                _TAGS_TYPE,
            )
            self._places = _matching_rule_indices(F.col("_lowered"), collected_rules)

    def __call__(self, df: DataFrame) -> DataFrame:
        if self._inline:
            tagged = self._search(
                df, _winner=F.get(self._tags, F.array_min(self._places))
            )
        else:
            tagged = (
                self.with_matches(df)
                .withColumn("_winner", F.get("matches", 0))
                .drop("matches")
            )
        tag_cols = {name: F.col("_winner")[name] for name in _TAG_COLUMNS}
        tag_cols["brand"] = F.coalesce(tag_cols["brand"], F.lit(UNKNOWN_BRAND))
        tag_cols["category"] = F.coalesce(tag_cols["category"], F.lit(UNKNOWN_CATEGORY))
        return tagged.withColumns(tag_cols).drop("_winner")

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add `matches`: the tags of all matching rules, in priority order."""
        empty_tags = F.array().cast(_TAGS_TYPE)
        if self._inline:
            rule_indices = F.sort_array(F.array_distinct(self._places))
            return self._search(
                df,
                matches=F.coalesce(
                    F.transform(rule_indices, lambda i: self._tags[i]), empty_tags
                ),
            )
        joined = join_by_digest(df, _matches_by_join(distinct_texts(df), self.rules))
        return joined.withColumn("matches", F.coalesce("matches", empty_tags))

    def with_brands(self, df: DataFrame) -> DataFrame:
        """Add `brands`: the sorted, distinct brands mentioned in each text, excluding fallback rules."""
        brands = F.filter("matches", lambda match: ~match["is_fallback"])["brand"]
        return (
            self.with_matches(df)
            .withColumn("brands", F.sort_array(F.array_distinct(brands)))
            .drop("matches")
        )

    @staticmethod
    def _search(df: DataFrame, **columns: Column) -> DataFrame:
        return with_columns_once(
            df.withColumn("_lowered", F.lower("text")), **columns
        ).drop("_lowered")


def _matching_rule_indices(lowercase_text: Column, rules: Sequence[Row]) -> Column:
    rule_indices_by_term = defaultdict(list)
    for index, rule in enumerate(rules):
        for match_type in MATCH_TYPES:
            for text in filter(None, rule[match_type] or ()):
                rule_indices_by_term[Term(match_type, text)].append(index)
    return F.when(
        lowercase_text.isNotNull(),
        find_matching_owner_ids(lowercase_text, rule_indices_by_term),
    )


def _matches_by_join(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join texts to candidate terms on their anchor n-gram, then check each candidate's full pattern."""
    lowercase_texts = texts.select("digest", F.lower("text").alias("lowered"))
    start_positions = F.sequence(F.lit(1), F.length("lowered") + 1)

    def extract_ngrams(length: int) -> Column:
        return F.transform(
            start_positions, lambda start: F.substring("lowered", start, length)
        )

    anchors = F.array_distinct(F.concat(*map(extract_ngrams, _ANCHOR_LENGTHS)))
    text_anchors = lowercase_texts.select("digest", F.explode(anchors).alias("anchor"))
    return (
        lookup_join(text_anchors, _anchored_terms(rules), ["anchor"], "inner")
        .join(lowercase_texts, "digest")
        .filter(F.rlike("lowered", F.col("pattern")))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("tag")).alias("matches"))
    )


def _anchored_terms(rules: DataFrame) -> DataFrame:
    """Return one row per term with an `anchor` join key: a standard-length substring that every match contains."""
    tag = F.struct(*_TAG_COLUMNS).alias("tag")
    terms = union_all(
        rules.select(
            tag, F.lit(match_type).alias("kind"), F.explode(match_type).alias("term")
        )
        for match_type in MATCH_TYPES
    ).filter(F.col("term") != "")
    first_literal = F.regexp_extract("term", f"[^{GAP}]+", 0)
    anchor_length = F.array_max(
        F.filter(F.lit(list(_ANCHOR_LENGTHS)), lambda n: n <= F.length(first_literal))
    )
    return terms.select(
        "tag",
        F.substring(first_literal, 1, anchor_length).alias("anchor"),
        term_pattern(F.col("kind"), F.col("term")).alias("pattern"),
    )
