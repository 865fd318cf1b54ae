"""Text spans, represented as arrays of (kind, start, end, learned).

Offsets are zero-based code point positions, with `end` exclusive. `learned` is true for model predictions and false
for regex matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillecho.functions.constants import let
from tillecho.llm.columns import record


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value). `pattern` must not match the empty string.

    Offsets come from the cumulative lengths of the matches and the gaps between them, so the text is scanned at most
    twice regardless of the match count. If `predicate` is given, only matches whose value satisfies it are returned.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )
        if predicate is None:
            return F.when(F.size(values) > 0, spans).otherwise(F.array())
        filtered_spans = F.filter(spans, lambda match: predicate(match["value"]))
        return F.when(
            F.exists(F.array_distinct(values), predicate), filtered_spans
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def span_summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return `n_<kind>` and `base_sha256` for regex-matched spans, and all `spans` as `kind:start:end,...`."""
    regex_spans = F.filter(spans, lambda span: ~span["learned"])
    counts = [_count_spans(regex_spans, kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        F.sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan (1986); appending one element at a time would be quadratic."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level.cast("int"))
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(values)))), values, scan_step
        )

    return let(numbers, scan)
