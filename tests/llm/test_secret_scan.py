import base64
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    generate_prose,
    expected_span_row,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.queries import scan_secrets
from tillecho.llm.secret_samples import build_labelled_samples
from tillecho.llm.secret_scan import PATTERN_KINDS, RandomnessModel, with_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# These credentials are fake test data.
TEXTS = [
    f'😀 TOKEN = "{"0a" * 20}" and "Api_Key":abcdefgh, apikey=abcdefg',
    "token: secret: abcdefghij; passwd=secret=abc ſecret=abcdefghij",
    f"AKIA{'X' * 11} AKIA{'X' * 12}x AKIAAKIA{'7' * 8} {'f' * 31} {'f' * 32}g{'1' * 70}",
    f"password = 12345678 é {'ab' * 16} " * 3000,
]


def reference_spans(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    return spans + [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_labelled_samples(
            with_conflicting_columns(
                create_df(spark, documents([generate_prose(1, 3000), None]))
            )
        )
    )


def test_pattern_spans_match_reference_regex_search(spark, sample_dir, tmp_path):
    rows = make_edge_case_documents(TEXTS) + read_table(sample_dir, "documents")
    result = scan_secrets(spark, write_corpus(tmp_path, rows)).drop("spans")
    assert_same_rows(
        result,
        [
            expected_span_row(
                row["doc_id"], reference_spans(row["text"]), PATTERN_KINDS
            )
            for row in rows
        ],
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(5)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    identifiers = """computeWeightedMovingAverage MAXIMUM_PENDING_INVOICE_AGE docs/getting-started/installation
        internationalization unsubscribe_from_newsletter_2024 kalomirentasvudorsilnu""".split()
    docs = with_conflicting_columns(
        create_df(spark, documents([f"é {token}." for token in keys + identifiers]))
    )
    rows = with_secrets(docs, model).orderBy("doc_id").collect()
    assert sum(row.secrets == [("random", 2, 34, True)] for row in rows[:200]) >= 198
    assert [row.secrets for row in rows[200:]] == [[]] * len(identifiers)
    assert rows[0].meta == {1: 2} and rows[0]["_fields"] == "?"


@pytest.mark.parametrize("min_bits", [20.0, 3.0, -5.0])
def test_log_ratio_threshold_applies_to_all_token_lengths(spark, model, min_bits):
    # These keys are fake test data.
    rng = random.Random(7)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(24)).decode()[: 1 + n % 24]
        for n in range(480)
    ]
    tokens = keys + re.findall("[A-Za-z]+", generate_prose(2))
    docs = create_df(spark, documents(tokens)).withColumn(
        "ratio", model.log_ratio(F.col("text"))
    )
    docs = docs.withColumn("text", F.concat(F.lit("é "), "text"))
    rows = with_secrets(docs, model, min_bits=min_bits).collect()
    assert all(
        row.secrets == [("random", 2, len(row.text), True)] * (row.ratio >= min_bits)
        for row in rows
    )
    assert any(row.secrets == [("random", 2, 10, True)] for row in rows)


def test_model_learns_randomness_from_labels(spark):
    samples = spark.sql(
        "VALUES ('abababab', true), ('aaaabbbb', false), (null, true), ('ab', null)"
    )
    model = RandomnessModel.fit(samples.toDF("sample", "is_random"))
    alternating_ratio, repeated_ratio = (
        spark.range(1)
        .select(*(model.log_ratio(F.lit(token)) for token in ("abab", "aaabbb")))
        .first()
    )
    assert alternating_ratio > 0 > repeated_ratio


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert scan_secrets(spark, write_corpus(tmp_path)).collect() == []
