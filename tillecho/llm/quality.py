"""Heuristic text quality filters, recorded as per-document metrics and one failure bit per rule.

The texts are scanned once. A policy is a bitmask over the rules, so persisted metrics are enough to evaluate another
policy or measure the impact of each rule without rereading the texts. The rules are based on Rae et al. (2021),
excluding the English-specific ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import let
from tillecho.llm.columns import (
    WORD_PATTERN,
    record,
    sanitize_text,
    with_struct_fields,
    split_words,
)

# Failure condition for each rule. Position determines the rule's bit in persisted metrics, so only append new rules.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
}

_RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Bump the version when a policy changes, so decisions stay traceable."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum(_RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics and `failure_bits` for each full text, without a shuffle.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_letters`, `n_capitals`, `n_lines`
    (lines containing a word), `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words` (words
    covered by a repeated trigram). All rows are kept, including duplicates. A null or empty text has 0 for every
    metric and fails `few_words`.
    """
    metrics = with_struct_fields(
        docs, let(let(sanitize_text(), _text_components), _quality_metrics)
    )
    bits = [
        F.when(F.expr(condition), _RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")
    )


def with_policy_decisions(
    metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Report what each rule in the policy rejects and what removing it would recover. Empty input yields no rows.

    `n_failed` counts the documents that fail the rule. `n_regained` counts those that fail only that rule, and
    `words_regained` is their word count. `fails_with` lists the other rules that any failing document also fails.
    """
    rules = F.array(
        *(
            record(rule=F.lit(rule), bit=F.lit(_RULE_BITS[rule]).cast("long"))
            for rule in policy.rules
        )
    )
    failures, bit = F.col("failures"), F.col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    is_only_failure = failures == bit
    return (
        metrics.groupBy(policy.failures().alias("failures"))
        .agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_only_failure, F.col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_only_failure, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_or(F.when(fails_rule, failures.bitwiseXOR(bit)).otherwise(0)).alias(
                "others"
            ),
        )
        .withColumn(
            "fails_with",
            F.filter(
                rules, lambda other: F.col("others").bitwiseAND(other["bit"]) != 0
            )["rule"],
        )
        .drop("others")
    )


def _text_components(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: record(words=words, lines=lines, chars=F.concat_ws("", words)),
    )


def _quality_metrics(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    chars = parts["chars"]

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(chars, pattern, ""))

    def compute_metrics(word_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": word_chars - count_chars_excluding(_SYMBOL_PATTERN),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
            "n_capitals": word_chars - count_chars_excluding(r"\p{Lu}+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_ngram_words(words),
        }
        return record(**{name: count.cast("long") for name, count in counts.items()})

    return let(F.length(chars), compute_metrics)


def _repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash finds a small set of candidates, which are then sorted by their text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _PHRASE_WORDS)),
        ]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_candidate(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return record(phrase=F.concat_ws(" ", *get_ngram(start)), start=start)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_PHRASE_WORDS - 1), F.lit(0))
    )
    candidates = _filter_duplicate_keys(
        F.transform(first_words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_candidate), lambda candidate: candidate["phrase"]
    )
    covered_positions = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + (_PHRASE_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
