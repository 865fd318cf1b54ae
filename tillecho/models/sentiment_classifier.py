"""Train a sentiment classifier on manually labelled examples to catch complaints that a lexicon misses.

The model is naive Bayes over binary unigram and bigram features. It needs only counts, so training
takes a fixed number of passes and the model size doesn't grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import let
from tillecho.functions.sentiment import NEUTRAL, bigrams
from tillecho.models.text import extract_tokens

# Number of hash buckets for terms. Also used as the vocabulary size, so no bucket is dropped.
NUM_FEATURES = 1 << 20


def fit_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a model that predicts `verdict` from `text`. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(
            inputCol="terms", outputCol="features", binary=True, vocabSize=NUM_FEATURES
        ),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(
        examples.select("verdict", _extract_terms().alias("terms"))
    )


def classify(tweets: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_label` and its probability, `confidence`. They default to Neutral and 0 if `model` is None."""
    if model is None:
        return tweets.withColumns(
            {"predicted_label": F.lit(NEUTRAL), "confidence": F.lit(0.0)}
        )
    indexer, vectorizer, classifier = model.stages
    return classifier.transform(
        vectorizer.transform(tweets.withColumn("terms", _extract_terms()))
    ).select(
        *tweets.columns,
        F.lit(list(indexer.labels))[F.col("prediction").cast("int")].alias(
            "predicted_label"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _extract_terms() -> Column:
    """Return hashed unigrams and bigrams. A start token marks the first word and gives empty texts one term."""
    tokens = F.array_prepend(extract_tokens(F.col("text")), "^")
    terms = let(tokens, lambda words: F.concat(words, bigrams(words)))
    return F.transform(
        terms, lambda term: F.pmod(F.hash(term), NUM_FEATURES).cast("string")
    )
