"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validation match the standard formats. A character-level BiLSTM-CRF also scans the full text for
cases they miss, such as local phone numbers, obfuscated addresses and mistyped card numbers. No shuffle is required.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.llm.columns import (
    record,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tillecho.llm.kernels.batches import MEGABYTE, streaming_udf, summary_udf
from tillecho.llm.kernels.personal_data import PII_TYPES, find_spans, redact
from tillecho.llm.kernels.tagger import SpanTagger
from tillecho.llm.pii_examples import generate_synthetic_examples
from tillecho.llm.sampling import bounded_sample

_SPANS_TYPE = "array<struct<kind string, start int, end int, learned boolean>>"
_SLICE_BYTES = 8 * MEGABYTE


def train_tagger(
    labelled_docs: DataFrame, max_examples: int = 20_000, n_steps: int = 800
) -> SpanTagger:
    """Fit a tagger on at most `max_examples` (`text`, `spans`) rows, where each span is (kind, start, end).

    The kinds are inferred from the sample. A null array is treated as empty, and spans with a null field are ignored.
    """
    spans_expr = F.transform(
        "spans", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    rows = bounded_sample(
        labelled_docs.select(sanitize_text().alias("text"), spans_expr),
        max_examples,
        "text",
    ).collect()
    examples = [
        (text, [tuple(span) for span in spans or () if None not in tuple(span)])
        for text, spans in rows
    ]
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    if not kinds:
        raise ValueError("there is no labelled span to learn from")
    return SpanTagger(kinds).fit(examples, n_steps)


@cache
def starter_tagger() -> SpanTagger:
    """Return the default tagger, fitted on synthetic examples. The first call takes a few seconds to train it."""
    return SpanTagger(PII_TYPES).fit(generate_synthetic_examples())


def with_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Add `personal_data`, the PII spans in each full text, sorted by start and then by kind (email, ip, card, phone).

    A span found by both the patterns and the tagger is attributed to the patterns. Distinct spans may overlap.
    All rows are kept, including duplicates, and a null or empty text has no spans. A task needs about 60 bytes of
    memory per character of its longest text.
    """
    spans = summary_udf(
        partial(find_spans, tagger or starter_tagger()), _SPANS_TYPE, _SLICE_BYTES
    )(sanitize_text())
    return with_struct_fields(docs, record(personal_data=spans))


def redact_personal_data(
    docs: DataFrame, tagger: SpanTagger | None = None
) -> DataFrame:
    """Replace PII spans in `text` with placeholders such as `[EMAIL]`, merging overlapping spans.

    Texts without PII, including nulls, are left unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")
    redacted = streaming_udf(
        partial(redact, tagger or starter_tagger()), "string", _SLICE_BYTES
    )(sanitize_text())
    return (
        with_struct_fields(docs, record(**{redacted_col: redacted}))
        .withColumn("text", F.coalesce(redacted_col, "text"))
        .drop(redacted_col)
    )
