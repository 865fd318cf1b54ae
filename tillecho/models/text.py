"""Tokenization and accuracy reporting shared by the text classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.sinks.lake import VersionedTable

logger = logging.getLogger(__name__)


def extract_tokens(text: Column) -> Column:
    """Tokenize text into lowercase words, handles, emoji, question marks and exclamation marks."""
    normalized = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("’"), F.lit("'"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}_']+|[?!\p{So}]"), 0)


def report_accuracy(
    predictions: DataFrame, prediction_col: str, label_col: str, table: VersionedTable
) -> None:
    """Write the prediction accuracy to `table` and log it. Accuracy is null for empty input."""
    is_correct = F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("double")
    table.replace(
        predictions.agg(
            F.count("*").alias("n_examples"), F.avg(is_correct).alias("accuracy")
        )
    )
    n_examples, accuracy = table.read(predictions.sparkSession).first()
    logger.info(
        "accuracy of %s on %d unseen examples: %s (in %s)",
        prediction_col,
        n_examples,
        accuracy,
        table.path,
    )
