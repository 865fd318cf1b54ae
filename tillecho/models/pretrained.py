"""Score sentiment with a pretrained model instead of a lexicon table.

A model is a saved Spark ML pipeline, or any function that maps a list of texts to one polarity per text.
Functions are supplied through a loader, so each task loads the model once and it need not be picklable.
The loaders defined here are closures, so they can be shipped to executors that don't have this package installed.
"""

from __future__ import annotations

import logging
import pkgutil
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.functions.sentiment import NEGATIVE, POSITIVE, sentiment_label
from tillecho.lookups.starter import starter_lexicon
from tillecho.models.sentiment_classifier import classify
from tillecho.operators.facts import Enricher
from tillecho.operators.frames import with_columns_once
from tillecho.operators.sentiment import SentimentScorer

logger = logging.getLogger(__name__)

MODEL_SETTING = "spark.tillecho.sentiment.model"

Model = Callable[[list[str]], Sequence[float]]
ModelLoader = Callable[[], Model]


class ModelScorer:
    """Adds `sentiment_score`, `sentiment_label` and `model_failed`. A drop-in replacement for `SentimentScorer`.

    If the model raises or returns no finite score for a text, that text scores 0 and is flagged; the rest of
    its batch is unaffected. Null texts score 0. A model that cannot be loaded fails the job.
    """

    def __init__(self, load_model: ModelLoader, batch_size: int = 2048):
        def score_with_bisection(model: Model, texts: list[str]) -> np.ndarray:
            try:
                return np.asarray(model(texts), dtype=float).reshape(len(texts))
            except Exception:
                if len(texts) == 1:
                    return np.array([np.nan])
                mid = len(texts) // 2
                return np.concatenate(
                    [
                        score_with_bisection(model, texts[:mid]),
                        score_with_bisection(model, texts[mid:]),
                    ]
                )

        def predict_polarity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                scores = np.zeros(len(texts))
                non_null_indices = np.flatnonzero(texts.notna())
                for start in range(0, len(non_null_indices), batch_size):
                    batch_indices = non_null_indices[start : start + batch_size]
                    scores[batch_indices] = score_with_bisection(
                        model, texts.iloc[batch_indices].tolist()
                    )
                yield pd.Series(scores).where(np.isfinite(scores))

        self._polarity = F.pandas_udf(predict_polarity, "double")

    def __call__(self, df: DataFrame) -> DataFrame:
        return _with_sentiment_labels(
            with_columns_once(df, sentiment_score=self._polarity("text"))
        )


class SavedModelScorer:
    """Like `ModelScorer`, but for a saved Spark ML pipeline, which runs in the JVM.

    For pipelines from `train_sentiment_classifier`, the score is the confidence, signed by the predicted label.
    Any other pipeline must read `text` and write a polarity to `prediction`.
    """

    def __init__(self, path: str):
        self._model = PipelineModel.load(path)

    def __call__(self, df: DataFrame) -> DataFrame:
        first_stage = self._model.stages[0]
        filled = df.withColumns(
            {"_text": F.col("text"), "text": F.coalesce("text", F.lit(""))}
        )
        if (
            isinstance(first_stage, StringIndexerModel)
            and first_stage.getInputCol() == "verdict"
        ):
            label = F.col("predicted_label")
            sign = F.when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)
            scored = classify(filled, self._model).withColumn(
                "prediction", sign * F.col("confidence")
            )
        else:
            scored = self._model.transform(filled)
        polarity = F.col("prediction").cast("double")
        score = F.when(F.col("_text").isNull(), 0.0).when(
            F.abs(polarity) < float("inf"), polarity
        )
        restored = scored.withColumns(
            {"text": F.col("_text"), "sentiment_score": score}
        )
        return _with_sentiment_labels(
            restored.select(*dict.fromkeys([*df.columns, "sentiment_score"]))
        )


def textblob_model() -> ModelLoader:
    """Return a loader for the `textblob` polarity model. The package must be installed on the executors."""

    def load() -> Model:
        from textblob.sentiments import PatternAnalyzer

        analyzer = PatternAnalyzer()
        return lambda texts: [analyzer.analyze(text).polarity for text in texts]

    return load


def get_configured_scorer(spark: SparkSession) -> Enricher:
    """Return the scorer set in `spark.tillecho.sentiment.model`. If unset, warn and use the starter lexicon."""
    name = spark.conf.get(MODEL_SETTING, None)
    if not name:
        logger.warning(
            "%s names no model; the starter word list will miss many complaints",
            MODEL_SETTING,
        )
    return get_scorer_by_name(spark, name or "starter")


def get_scorer_by_name(spark: SparkSession, name: str) -> Enricher:
    """Return the scorer for `starter`, `textblob`, a `package.module:function` loader or a Spark ML pipeline path."""
    if name == "starter":
        lexicon_scorer = SentimentScorer(starter_lexicon(spark))
        return lambda df: _with_sentiment_labels(lexicon_scorer(df))
    if name == "textblob":
        return ModelScorer(textblob_model())
    return (
        ModelScorer(pkgutil.resolve_name(name))
        if re.fullmatch(r"[\w.]+:\w+", name)
        else SavedModelScorer(name)
    )


def _with_sentiment_labels(scored: DataFrame) -> DataFrame:
    score = F.col("sentiment_score")
    return scored.withColumns(
        {
            "sentiment_score": F.coalesce(score, F.lit(0.0)),
            "sentiment_label": sentiment_label(score),
            "model_failed": score.isNull(),
        }
    )
