"""Multi-pattern matching of rule terms against text.

Matching each term separately would scan the text hundreds of times. Instead, terms with the same match
type are combined into a trie-based regex, so the text is scanned about three times.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillecho.functions.constants import constant

# Match types, named after the corresponding rule table columns.
SUBSTRINGS = "substrings"
WORDS = "words"
WORD_STARTS = "word_starts"
MATCH_TYPES = (SUBSTRINGS, WORDS, WORD_STARTS)

# Wildcard in a term that matches zero or more whitespace characters.
GAP = "~"

# Java lookbehind steps by code point only if the pattern contains one above U+FFFF, so one is included.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010428]"
_START = f"(?<!{_WORD_CHARACTER})"
_END = f"(?!{_WORD_CHARACTER})"

_MIN_TERMS_PER_GROUP = 4
_MAX_GROUPED_TERM_LENGTH = 100
_LONG_TERM_LENGTH = 7


class Term(NamedTuple):
    """A lowercase search term and its match type, one of `MATCH_TYPES`."""

    kind: str
    text: str


def term_pattern(match_type: Column, term: Column) -> Column:
    """Build the regex that matches a single term."""
    escaped_term = F.regexp_replace(term, rf"[\p{{Punct}}&&[^{GAP}]]", r"\\$0")
    return F.concat(
        F.when(match_type == SUBSTRINGS, "").otherwise(_START),
        F.regexp_replace(escaped_term, f"{GAP}+", r"\\p{IsWhite_Space}*"),
        F.when(match_type == WORDS, _END).otherwise(""),
    )


def find_matching_owner_ids(
    text: Column, owner_ids_by_term: Mapping[Term, Sequence[int]]
) -> Column:
    """Return the owner IDs of all terms found in non-null `text`. The array is unordered and may have duplicates."""
    groups, ungrouped_terms = _group_terms(owner_ids_by_term)
    grouped_matches = [
        _match_term_group(text, group, owner_ids_by_term) for group in groups
    ]
    ungrouped_matches = [
        F.when(_contains_term(text, term), owner_id)
        for term in ungrouped_terms
        for owner_id in owner_ids_by_term[term]
    ]
    return F.concat(
        F.array_compact(F.array(*ungrouped_matches).cast("array<int>")),
        *grouped_matches,
    )


def _group_terms(terms: Iterable[Term]) -> tuple[list[list[Term]], list[Term]]:
    """Split terms into groups that can share a regex and terms that are better matched individually.

    Long substrings are grouped separately from short ones, since their length alone rules out
    most positions in the text.
    """
    groups, ungrouped_terms = defaultdict(list), []
    for term in sorted(terms):
        if GAP in term.text or len(term.text) > _MAX_GROUPED_TERM_LENGTH:
            ungrouped_terms.append(term)
        else:
            groups[
                term.kind,
                term.kind == SUBSTRINGS and len(term.text) >= _LONG_TERM_LENGTH,
            ].append(term)
    ungrouped_terms += [
        term
        for group in groups.values()
        if len(group) < _MIN_TERMS_PER_GROUP
        for term in group
    ]
    return [
        group for group in groups.values() if len(group) >= _MIN_TERMS_PER_GROUP
    ], ungrouped_terms


def _contains_term(text: Column, term: Term) -> Column:
    longest_literal = max(term.text.split(GAP), key=len)
    return text.contains(longest_literal) & F.rlike(
        text, term_pattern(F.lit(term.kind), F.lit(term.text))
    )


def _match_term_group(
    text: Column, group: list[Term], owner_ids_by_term: Mapping[Term, Sequence[int]]
) -> Column:
    """Return the owner IDs of the matching terms in a group.

    A lookahead captures the longest term at each position without consuming it, so matches can overlap.
    """
    match_type = group[0].kind
    term_texts = [term.text for term in group]
    pattern = f"{_prefilter_lookahead(term_texts)}(?=({_build_trie_pattern(term_texts)}){_END if match_type == WORDS else ''})"
    if match_type != SUBSTRINGS:
        pattern = f"[^a-z]{pattern}{_START}"
        text = F.concat(F.lit(" "), text)
    owner_ids_by_text = constant(
        {
            term.text: [
                owner_id
                for prefix in _implied_terms(term)
                for owner_id in owner_ids_by_term.get(prefix, ())
            ]
            for term in group
        },
        "map<string, array<int>>",
    )
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.flatten(F.transform(matches, lambda match: owner_ids_by_text[match]))


def _implied_terms(term: Term) -> list[Term]:
    """Return the term and any of its prefixes that match wherever it does."""
    prefix_ends = [
        end
        for end, next_char in enumerate(term.text[1:] + " ", start=1)
        if term.kind != WORDS or not re.match(r"\w", next_char)
    ]
    return [Term(term.kind, term.text[:end]) for end in prefix_ends]


def _prefilter_lookahead(term_texts: list[str]) -> str:
    """Build a cheap lookahead that rejects most positions: each character must occur at that offset in some term."""
    return (
        "(?="
        + "".join(
            f"[{_escape(sorted(set(chars_at_offset)))}]"
            for chars_at_offset in zip(*term_texts)
        )
        + ")"
    )


def _build_trie_pattern(sorted_texts: list[str]) -> str:
    """Build a regex alternation from sorted strings, factoring out common prefixes and preferring longer matches."""
    branches = [
        _escape(first_char) + _build_trie_pattern([text[1:] for text in group])
        for first_char, group in groupby(
            filter(None, sorted_texts), key=lambda text: text[0]
        )
    ]
    if branches and "" in sorted_texts:
        branches.append("")
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _escape(characters: Iterable[str]) -> str:
    return "".join(
        f"\\{c}" if c.isascii() and not c.isalnum() else c for c in characters
    )
