"""Credential detection using regex patterns for known formats and a character randomness model for the rest.

Two first-order character Markov chains are fitted on labelled samples, one on random strings and one on
ordinary identifiers. A token is reported if it is much more likely under the first than under the second.
Transition counting and scanning both use built-in expressions, and scanning requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import constant, let
from tillecho.llm.columns import record, sanitize_text, with_struct_fields
from tillecho.llm.spans import find_match_spans

PATTERN_KINDS = ("assign", "access", "hex")

# The lookahead is only an optimization: it avoids trying all five keywords at every position.
_ASSIGNMENT_PATTERN = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"

# Valid token characters. Each has its own Markov state; state 0 covers the token start and all other characters.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(_ALPHABET) + 1
_PSEUDO_COUNT = 0.5

# A regex prefilter skips tokens up to this length that cannot reach the threshold. Affects performance only.
_PREFILTER_CHARS = 14


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary) of each state transition, in thousandths of a bit."""

    millibits: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both Markov chains on all (`sample`, `is_random`) rows. Rows containing a null are ignored."""
        transitions = samples.dropna(subset="is_random").select(
            "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = count
        log_probs = zip(
            _log_probabilities(counts[True]), _log_probabilities(counts[False])
        )
        return cls(
            tuple(
                round(1000 * (random_logp - ordinary_logp))
                for random_logp, ordinary_logp in log_probs
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits, positive if the token is more likely random than ordinary."""
        scores = constant(self.millibits, "array<int>")
        return (
            F.aggregate(
                _transition_indices(token),
                F.lit(0).cast("long"),
                lambda acc, i: acc + scores[i],
            )
            / 1000
        )

    def surely_below(self, min_bits: float) -> str:
        """Build a regex for short tokens whose transitions all score too low to reach `min_bits`, as in most words."""

        def build_lookahead(state: int) -> str:
            scores = zip(_ALPHABET, self.millibits[state * _N_STATES + 1 :])
            excluded = "".join(
                char
                for char, score in scores
                if max(score, score * _PREFILTER_CHARS) / 1000 >= min_bits
            )
            return f"(?![{re.escape(excluded)}])" if excluded else ""

        branches = "|".join(
            re.escape(char) + build_lookahead(state)
            for state, char in enumerate(_ALPHABET, 1)
        )
        return f"{build_lookahead(0)}(?:(?=[{_ALPHABET}])(?:{branches})){{1,{_PREFILTER_CHARS}}}+(?![{_ALPHABET}])"


def with_secrets(
    docs: DataFrame, model: RandomnessModel, min_chars: int = 1, min_bits: float = 20.0
) -> DataFrame:
    """Add `secrets`, the spans detected in each full text, sorted by start offset and then by kind in this order:

    - `assign`: a password, secret, token or API key assigned 8 or more characters, covering both name and value;
    - `access`: a cloud access key id;
    - `hex`: 32 or more lowercase hex digits;
    - `random`: a token of at least `min_chars` characters with a log-likelihood ratio of at least `min_bits`.

    Spans of different kinds may overlap. All rows are preserved, including duplicates. Null or empty text has no spans.
    """

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        return model.log_ratio(token) >= min_bits

    def scan(text: Column) -> Column:
        token_start = f"(?<![{_ALPHABET}])(?!{model.surely_below(min_bits)})"
        matches_by_kind = {
            "assign": F.filter(
                find_match_spans(text, _ASSIGNMENT_PATTERN), is_long_enough
            ),
            "access": find_match_spans(text, _ACCESS_KEY_PATTERN),
            "hex": find_match_spans(text, _HEX_PATTERN),
            "random": find_match_spans(
                text, f"{token_start}[{_ALPHABET}]{{{min_chars},}}", is_random
            ),
        }
        ranked = [
            _ranked_spans(matches, kind, rank)
            for rank, (kind, matches) in enumerate(matches_by_kind.items())
        ]
        return record(secrets=F.sort_array(F.concat(*ranked))["span"])

    return with_struct_fields(docs, let(sanitize_text(), scan))


def _ranked_spans(matches: Column, kind: str, rank: int) -> Column:
    def to_ranked_span(match: Column) -> Column:
        span = record(
            kind=F.lit(kind),
            start=match["start"],
            end=match["end"],
            learned=F.lit(kind == "random"),
        )
        return record(start=match["start"], rank=F.lit(rank), span=span)

    return F.transform(matches, to_ranked_span)


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index of each (previous character, character) pair."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    characters = F.regexp_extract_all(token, F.lit("(?s)."), 0)
    return let(
        F.transform(characters, lambda character: F.instr(F.lit(_ALPHABET), character)),
        encode_transitions,
    )


def _log_probabilities(counts: Mapping[int, int]) -> list[float]:
    log_probs = []
    for from_state in range(_N_STATES):
        smoothed_counts = [
            counts[from_state * _N_STATES + to_state] + _PSEUDO_COUNT
            for to_state in range(_N_STATES)
        ]
        log_probs += [
            math.log2(count / sum(smoothed_counts)) for count in smoothed_counts
        ]
    return log_probs
