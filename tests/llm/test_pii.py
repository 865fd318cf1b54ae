import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    expected_span_row,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.kernels import crf, lstm
from tillecho.llm.kernels.personal_data import PII_TYPES
from tillecho.llm.kernels.tagger import SpanTagger
from tillecho.llm.pii import redact_personal_data, starter_tagger, train_tagger
from tillecho.llm.pii_examples import generate_synthetic_examples
from tillecho.llm.queries import find_personal_data

# These addresses and numbers are synthetic test data.
TEXTS = [
    "😀 a@b.c_d@e.f x@y é.z@mail.example.com. 4111111111111111@example.org",
    "1.2.3.4.5.6.7.8 999.1.2.3.4 1.2.3.256 0001.02.3.4 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  111111111111, 000000000000, 00000000000, 4111111111111111 1",
    "+1 (202) 555-0123. +12345678 +123456789) +1234567890123456 +1 202 555 0123 10.0.0.1",
    "7" * 10_000 + ".1.1.1 " + "1 " * 10_000 + "a" * 5000 + " @ b@" + "c." * 10_000,
]


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + pos % 2))))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(float(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, is_valid, m)
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference(spark, sample_dir, tmp_path):
    rows = make_edge_case_documents(TEXTS) + read_table(sample_dir, "documents")
    result = find_personal_data(spark, write_corpus(tmp_path, rows)).drop("spans")
    assert_same_rows(
        result,
        [
            expected_span_row(row["doc_id"], reference_spans(row["text"]), PII_TYPES)
            for row in rows
        ],
    )


def test_tagger_detects_unseen_spans_and_ignores_clean_texts(sample_dir):
    examples = generate_synthetic_examples(500, seed=1)
    predicted = starter_tagger().tag([text for text, _ in examples])
    n_exact = sum(
        len({*spans} & {*expected}) for spans, (_, expected) in zip(predicted, examples)
    )
    assert n_exact > 0.95 * max(
        sum(map(len, predicted)), sum(len(expected) for _, expected in examples)
    )
    clean_texts = [
        row["text"]
        for row in read_table(sample_dir, "documents")
        if not re.search(r"@|\d\d", row["text"])
    ]
    assert not any(starter_tagger().tag(clean_texts))


def test_tagger_detects_spans_across_window_boundaries():
    texts = [
        f"{generate_prose(1)[:offset]} (202) 555-0123 {generate_prose(2)}"
        for offset in range(400, 470)
    ]
    assert starter_tagger().tag(texts) == [
        [("phone", offset + 1, offset + 15)] for offset in range(400, 470)
    ]


def test_redacts_spans_detected_only_by_tagger(spark):
    redactions = {
        "Write to jo [at] example [dot] org or call 202-555-0123 soon.": "Write to [EMAIL] or call [PHONE] soon.",
        "Mail josé.ruiz@example.com from 10.20.30.40 today": "Mail [EMAIL] from [IP] today",
    }
    rows = make_edge_case_documents(
        [*redactions, "Version 2.0. came out on 2024-03-06 for $19.99."]
    )
    result = redact_personal_data(
        with_conflicting_columns(create_df(spark, rows))
    ).select("doc_id", "text", "_redacted")
    assert_same_rows(
        result,
        [
            (row["doc_id"], redactions.get(row["text"], row["text"]), "?")
            for row in rows
        ],
    )


def test_tagger_learns_new_entity_types_from_labelled_rows(spark):
    rows = [
        {
            "text": f"{'ab ' * (n % 9)}#{n * 7919:06}# on {n}",
            "spans": [{"kind": "badge", "start": start, "end": start + 8}],
        }
        for n in range(100)
        for start in [3 * (n % 9)]
    ]
    labelled_df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"text": None, "spans": None}])
    )
    assert train_tagger(labelled_df, n_steps=80).tag(["xy ab #123456# on 12"]) == [
        [("badge", 6, 14)]
    ]
    with pytest.raises(ValueError, match="no labelled span"):
        train_tagger(labelled_df.limit(0))


def test_tagger_distinguishes_texts_with_same_word_shape():
    # The email address and numbers are synthetic test data.
    texts = [
        "jo at example dot org",
        "we go walking all day",
        "call 202-555-0123",
        "part 100-200-3000",
    ]
    assert starter_tagger().tag(texts) == [
        [("email", 0, 21)],
        [],
        [("phone", 5, 17)],
        [],
    ]


@pytest.mark.parametrize("cue, other", ["ab", "12", "жд", "𠀀𠀁"])
def test_tagger_learns_any_character_as_context_cue(cue, other):
    examples = [(f"{cue} 123456", [("badge", 2, 8)]), (f"{other} 123456", [])]
    tagger = SpanTagger(["badge"]).fit(examples * 20, n_steps=80)
    assert tagger.tag([text for text, _ in examples]) == [
        spans for _, spans in examples
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger = SpanTagger(["a", "b"], n_hidden=3, n_embedded=2)
    tagger.weights = {
        name: values.astype(float) for name, values in tagger.weights.items()
    }
    batch = rng.integers(8, size=(2 * lstm.MARGIN + 5, 3)), rng.integers(3, size=(5, 3))
    loss, gradients = tagger.loss_and_gradients(*batch)
    for name, values in tagger.weights.items():
        delta = 1e-7 * rng.normal(size=values.shape)
        values += delta
        assert tagger.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
        values -= delta


@pytest.mark.parametrize("seed", range(10))
def test_windowed_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3)) + 2 * np.eye(3)

    def score_path(path):
        return (
            emissions[range(8), path].sum() + transitions[[0, *path], [*path, 0]].sum()
        )

    decoded_path = crf.viterbi_decode(
        emissions.reshape(4, 2, 3).transpose(1, 2, 0), transitions, overlap=1
    )
    assert tuple(decoded_path) == max(
        itertools.product(range(3), repeat=8), key=score_path
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert find_personal_data(spark, write_corpus(tmp_path)).collect() == []
