import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    generate_prose,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples
from tillecho.llm.kernels.batches import iter_slices

ROWS = make_edge_case_documents([generate_prose(3), generate_prose(4)])
IDS = [row["doc_id"] for row in ROWS]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [
        generate_prose(1, 100),
        generate_prose(1, 100),
        generate_prose(2).upper(),
        f"{generate_prose(3, 98)} jo@example.org ends",
        "too short",
        None,
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(texts, sources="ab"))
    )
    expected = [(0, sha256(texts[0]))] * 2 + [
        (3, sha256(f"{generate_prose(3, 98)} [EMAIL] ends"))
    ]
    assert to_sorted_tuples(result.select("doc_id", "decoded_sha256")) == expected


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [0, 1, 9, 0, 1, None]),
        ("simhash_near_dedup", [0, 1, 1, 2, 5, 6, 7, 8, 9]),
        ("pii", IDS),
        ("bpe", IDS),
    ],
)
def test_stages_handle_edge_case_rows(spark, name, kept_ids):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(create_df(spark, ROWS)), ""
    ).toArrow()
    assert to_sorted_tuples(result.select(["doc_id"])) == to_sorted_tuples(
        [(doc_id,) for doc_id in kept_ids]
    )
    assert name == "bpe" or result.column_names == corpus_pipeline.COLUMNS


def test_mix_upsamples_edge_case_rows_unchanged(spark):
    mixed = to_sorted_tuples(
        corpus_pipeline.mix(spark, with_conflicting_columns(create_df(spark, ROWS)), "")
    )
    assert set(mixed) == {tuple(row.values()) for row in ROWS} and len(ROWS) < len(
        mixed
    ) <= 2 * len(ROWS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_iter_slices_preserves_order_without_splitting_texts():
    slices = iter_slices(pa.array(["ab", None, "c", "long" * 9, "", "d"]), 3)
    assert [batch.to_pylist() for batch in slices] == [
        ["ab", None, "c"],
        ["long" * 9],
        ["", "d"],
    ]
