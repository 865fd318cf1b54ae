"""Evaluate the sentiment lexicon, which all complaint counts depend on, against manually labelled texts.

`examples` has a `text` and its manual label, `verdict`, as returned by `operators.verdicts.get_labelled_texts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.functions.sentiment import NEGATIVE, POSITIVE, tokenize
from tillecho.functions.stats import ratio, share_of_total
from tillecho.operators.facts import Enricher


def label_confusion_matrix(examples: DataFrame, scorer: Enricher) -> DataFrame:
    """Count examples by manual and predicted label. On the diagonal, the shares are recall and precision."""
    return (
        scorer(examples)
        .groupBy("verdict", "sentiment_label")
        .agg(F.count("*").alias("n_examples"))
        .withColumn("verdict_share", share_of_total("n_examples", "verdict"))
        .withColumn("label_share", share_of_total("n_examples", "sentiment_label"))
    )


def missing_words(
    examples: DataFrame,
    lexicon: DataFrame,
    scorer: Enricher,
    min_examples: int = 3,
    min_polarity: float = 0.8,
) -> DataFrame:
    """Find words missing from the lexicon that predict the manual label of texts scored as neutral.

    `lean` is a word's polarity, from -1 if all such texts containing it are labelled negative to 1 if all
    are labelled positive.
    """
    manual_label = F.col("verdict")
    return (
        scorer(examples)
        .filter(F.col("sentiment_score") == 0)
        .select(
            "verdict",
            F.explode(F.array_distinct(tokenize(F.col("text")))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_examples"),
            ratio(
                F.count_if(manual_label == POSITIVE)
                - F.count_if(manual_label == NEGATIVE),
                F.count("*"),
            ).alias("lean"),
        )
        .filter((F.col("n_examples") >= min_examples) & (F.abs("lean") >= min_polarity))
        .join(lexicon, "word", "left_anti")
    )
