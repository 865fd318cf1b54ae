"""Detect and redact PII in a slice of texts using strict regex patterns and a learned span tagger."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import regex

from tillecho.llm.kernels.tagger import Span, SpanTagger

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)

# Matches are attempted only at the start of a run of leading characters, keeping the search linear on long runs.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_PATTERN = regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_MIN_MODEL_SPAN_CHARS = 6


def find_spans(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    return pa.array(_find_all_spans(tagger, texts.to_pylist()), _SPANS_TYPE)


def redact(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    """Replace PII spans with placeholders, returning null for texts with no detected PII."""
    texts = texts.to_pylist()
    texts_with_spans = zip(texts, _find_all_spans(tagger, texts))
    return pa.array(
        [
            _redact_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def find_regex_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII type, excluding those that fail validation."""
    matches_by_kind = {"email": _EMAIL_PATTERN.finditer(text) if "@" in text else ()}
    if any(digit in text for digit in "0123456789"):
        matches_by_kind["ip"] = (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        )
        matches_by_kind["card"] = (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        )
        matches_by_kind["phone"] = (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        )
    return [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def _find_all_spans(
    tagger: SpanTagger, texts: list[str]
) -> list[list[tuple[str, int, int, bool]]]:
    kind_priority = [*PII_TYPES, *tagger.kinds]
    spans_per_text = []
    for text, model_spans in zip(texts, tagger.tag(texts)):
        is_model_span = {
            span: True
            for span in model_spans
            if span[2] - span[1] >= _MIN_MODEL_SPAN_CHARS
        }
        is_model_span |= dict.fromkeys(find_regex_spans(text), False)
        spans = sorted(
            is_model_span,
            key=lambda span: (span[1], kind_priority.index(span[0]), span[2]),
        )
        spans_per_text.append([(*span, is_model_span[span]) for span in spans])
    return spans_per_text


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 12 to 19 digits and a valid Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
