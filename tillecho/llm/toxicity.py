"""A toxicity classifier trained with positive-unlabelled (PU) learning; no text is assumed to be non-toxic.

Terms are counted over all input texts, and those overrepresented in confirmed toxic texts become features. Their
weights are fitted in NumPy by `kernels.positive_unlabelled`. Scoring reads only the text and requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.columns import sanitize_text
from tillecho.llm.kernels.batches import summary_udf
from tillecho.llm.kernels.positive_unlabelled import SparseMatrix, fit_weights
from tillecho.llm.kernels.terms import SLICE_BYTES, Vectorizer, task_document_counts
from tillecho.llm.sampling import bounded_sample

# Feature selection thresholds: a term's lift (observed / expected count in positive texts) and log-likelihood ratio.
_MIN_LIFT = 1.5
_MIN_EVIDENCE = 6
_MIN_PRIOR = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier. `weights` holds one weight per vectorizer feature, followed by the bias."""

    vectorizer: Vectorizer
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        max_rows: int = 50_000,
    ) -> ToxicityModel:
        """Fit the model on confirmed toxic (positive) texts and unlabelled texts.

        `prior` is the fraction of toxic texts in `unlabelled`, which may include the positives. Each selected term
        gets a weight, fitted on at most `max_rows` rows from each input. If either input is empty or no term is
        selected, the model predicts the prior for every text.
        """
        prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
        vectorizer = Vectorizer(_select_informative_terms(positives, unlabelled, prior))
        x_positive, x_unlabelled = (
            _sampled_vectors(docs, vectorizer, max_rows)
            for docs in (positives, unlabelled)
        )
        n_features = len(vectorizer.chosen_terms)
        if not (n_features and x_positive.n_rows and x_unlabelled.n_rows):
            return cls(
                vectorizer,
                np.append(np.zeros(n_features), math.log(prior / (1 - prior))),
            )
        return cls(vectorizer, fit_weights(x_positive, x_unlabelled, prior, n_features))

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
    ) -> ToxicityModel:
        """Fit the model given (`doc_id`, `toxic`) labels for a random subset of the documents.

        At most `max_rows` documents labelled 1 form the positive set, and all documents form the unlabelled set.
        Labels of 0 are used only to estimate the prior; null labels are ignored.
        """
        prior = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
        toxic_ids = labels.filter(F.col("toxic").cast("int") == 1).select("doc_id")
        sampled_ids = F.broadcast(bounded_sample(toxic_ids, max_rows, "doc_id"))
        positives = materialize(
            docs.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
        )
        return cls.fit(positives, docs, prior, max_rows)

    def probability(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. Null or empty text gets the model's lowest score."""
        margin = summary_udf(
            partial(self.vectorizer.dot, self.weights), "double", SLICE_BYTES
        )(sanitize_text(text))
        return 1 / (1 + F.exp(-margin - float(self.weights[-1])))

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add the toxicity probability `score` and `predicted` (1 if score >= `threshold`, else 0) to every row."""
        scored = docs.withColumn("score", self.probability())
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_informative_terms(
    positives: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Return all terms significantly overrepresented in positive texts (at most 2^TERM_BITS, as terms are hashed)."""

    def count_terms(docs: DataFrame, name: str) -> DataFrame:
        return (
            docs.select(sanitize_text())
            .mapInArrow(task_document_counts, "term long, n_docs long")
            .toDF("term", name)
        )

    partial_counts = (
        count_terms(positives, "found")
        .unionByName(count_terms(unlabelled, "overall"), allowMissingColumns=True)
        .fillna(0)
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("found").alias("found"), F.sum("overall").alias("overall")
        )
    )
    positive_total, unlabelled_total = counts.agg(
        F.sum("found"), F.sum("overall")
    ).first()
    if not (positive_total and unlabelled_total):
        return np.empty(0, np.int64)
    observed = F.col("found")
    expected = F.greatest("overall", F.lit(1)) * (positive_total / unlabelled_total)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    # A term that occurs only in toxic texts has a lift of 1 / prior.
    is_informative = (observed > max(_MIN_LIFT, prior**-0.5) * expected) & (
        log_likelihood_ratio > _MIN_EVIDENCE
    )
    return counts.filter(is_informative).select("term").toArrow()["term"].to_numpy()


def _sampled_vectors(
    docs: DataFrame, vectorizer: Vectorizer, max_rows: int
) -> SparseMatrix:
    vector = summary_udf(
        vectorizer.vectors, "slots array<int>, values array<float>", SLICE_BYTES
    )(sanitize_text())
    keyed_vectors = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), vector.alias("vector")
    )
    sample = bounded_sample(keyed_vectors, max_rows, "key").select("vector.*").toArrow()
    feature_indices, values = (column.combine_chunks() for column in sample.columns)
    coo_arrays = (
        pc.list_parent_indices(feature_indices),
        feature_indices.flatten(),
        values.flatten(),
    )
    return SparseMatrix(len(sample), *(array.to_numpy() for array in coo_arrays))
