import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    LABEL_SCHEMA,
    documents,
    create_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, records, to_sorted_tuples
from tillecho.llm.kernels.positive_unlabelled import (
    SparseMatrix,
    fit_weights,
    negative_risk,
)
from tillecho.llm.queries import score_toxicity
from tillecho.llm.toxicity import ToxicityModel

# These insults are made up for the test.
INSULTS = ["Grumblewart", "SNIVELPUP!", "grumblewarts,"]
ROWS = make_edge_case_documents(
    [
        generate_prose(n, 60) + f" {INSULTS[n % 3]} {INSULTS[n % 3 - 1]}" * (n % 8 == 0)
        for n in range(900)
    ]
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_detects_unlabelled_toxic_texts_without_held_out_label_leakage(
    spark, tmp_path_factory
):
    labels = [{"doc_id": n, "toxic": int(n % 8 == 0)} for n in range(400)] + [
        {"doc_id": 401},
        {"toxic": 1},
    ]
    flipped_labels = [
        {**row, "toxic": 1} if is_held_out(row.get("doc_id")) else row for row in labels
    ]
    result, flipped_result = (
        score_toxicity(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, label_rows)
        ).toArrow()
        for label_rows in (labels, flipped_labels)
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(flipped_result)
    for row, scored in zip(ROWS, records(result), strict=True):
        assert 0 < scored["score"] <= 1
        assert (
            scored["predicted"]
            == ("rumblewart" in (row["text"] or ""))
            == (scored["score"] >= 0.7)
        )
        assert scored["held_out"] == (
            None if row["doc_id"] is None else is_held_out(row["doc_id"])
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    toxic_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")
    }
    held_out = [
        row
        for row in score_toxicity(spark, sample_dir).collect()
        if row.held_out and row.doc_id in toxic_by_id
    ]
    assert np.mean([row.predicted for row in held_out if toxic_by_id[row.doc_id]]) > 0.6
    assert (
        np.mean([row.predicted for row in held_out if not toxic_by_id[row.doc_id]])
        < 0.03
    )


def test_feature_selection_does_not_cap_informative_terms(spark):
    abusive = " ".join(map(str, range(20_000)))
    harmless = " ".join(map(str, range(20_000, 40_000)))
    positive = [abusive] * 8
    unlabelled = [abusive] * 8 + [harmless] * 72
    model = ToxicityModel.fit(
        create_df(spark, documents(positive)),
        create_df(spark, documents(unlabelled)),
        prior=0.1,
    )
    assert len(model.vectorizer.chosen_terms) > 19_500


def test_scores_equal_prior_without_informative_terms(spark):
    docs = create_df(spark, documents([generate_prose(1)] * 4))
    model = ToxicityModel.fit(docs, docs, prior=0.25)
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.25] * 4
    )


def test_scores_equal_prior_without_positive_examples(spark):
    docs = with_conflicting_columns(create_df(spark, ROWS[-20:])).coalesce(1)
    model = ToxicityModel.from_labels(
        docs,
        create_df(
            spark, [{"doc_id": -n, "toxic": n // 4} for n in range(1, 5)], LABEL_SCHEMA
        ),
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.25] * 20
    )


def test_negative_risk_stays_near_zero_when_positives_can_be_overfit():
    positive = SparseMatrix(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = SparseMatrix(100, np.arange(100), np.full(100, 20), np.ones(100))
    weights = fit_weights(positive, unlabelled, prior=0.3, n_slots=21)
    assert (
        negative_risk(positive.margins(weights), unlabelled.margins(weights), 0.3)
        > -0.02
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert score_toxicity(spark, write_corpus(tmp_path)).collect() == []
