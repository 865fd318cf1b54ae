"""A smoothed unigram model with exact word counts, used as the baseline for other language models.

Text is tokenized into words, with ASCII letters lowercased, plus one end token. The vocabulary grows with the corpus,
so it stays in a DataFrame. Only a bounded set of common words is serialized with the tasks, which also keeps hot keys
out of the join for the remaining words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.columns import unique_column_name, sanitize_text
from tillecho.llm.kernels.batches import summary_udf
from tillecho.llm.kernels.word_counts import (
    END_TOKEN,
    SLICE_BYTES,
    look_up,
    task_token_counts,
)
from tillecho.operators.joins import lookup_join

_MAX_COMMON_BYTES = 32

# Quantizing to multiples of a power of two makes floating-point sums independent of summation order.
_LOG_STEP = 2.0**-34


@dataclass(frozen=True)
class UnigramModel:
    """Unigram statistics for a corpus of `n_texts` texts and `n_tokens` tokens.

    `counts` has one (token, count) row for each of the `n_distinct` distinct tokens.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count tokens in the full text of every row, including duplicates. Empty input gives an empty vocabulary."""
        partial_counts = docs.select(sanitize_text()).mapInArrow(
            task_token_counts, "token string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        totals = counts.agg(
            F.sum("count"),
            F.count("*"),
            F.sum(F.when(F.col("token") == END_TOKEN, F.col("count"))),
        ).first()
        return cls(counts, *(total or 0 for total in totals))

    def score(
        self, docs: DataFrame, smoothing: float = 0.1, max_common: int = 1 << 21
    ) -> DataFrame:
        """Replace `text` with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

        `smoothing` is added to every count, including that of a single unknown token. A word is common if its
        relative frequency exceeds 1 / `max_common`; this affects performance only. All rows are preserved, including
        duplicates. Null or empty text contains only the end token.
        """
        is_short = F.octet_length("token").between(1, _MAX_COMMON_BYTES)
        is_common = is_short & (F.col("count") > self.n_tokens / max_common)
        common = self.counts.filter(is_common).toArrow()
        kernel = partial(
            look_up,
            common["token"].combine_chunks(),
            np.log10(common["count"].to_numpy() + smoothing),
        )
        lookup = summary_udf(
            kernel,
            "n_common long, n_others long, log_sum double, others array<string>",
            SLICE_BYTES,
        )

        row_id_col, common_col, rare_col = (
            unique_column_name(docs, stem) for stem in ("row", "head", "tail")
        )
        common_stats = docs.withColumn(common_col, lookup(sanitize_text())).drop("text")
        common_stats = materialize(
            common_stats.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        rare_tokens = common_stats.select(
            row_id_col, F.explode(f"{common_col}.others").alias("token")
        )
        log_gain = (
            F.rint(F.log10(F.col("count") / smoothing + 1) / _LOG_STEP) * _LOG_STEP
        )
        rare_stats = (
            lookup_join(rare_tokens, self.counts.filter(~is_common), ["token"], "inner")
            .groupBy(row_id_col)
            .agg(
                F.struct(
                    F.count("*").alias("n_known"), F.sum(log_gain).alias("gain")
                ).alias(rare_col)
            )
        )

        n_common = F.col(f"{common_col}.n_common")
        n_rare = F.col(f"{common_col}.n_others")
        n_tokens = n_common + n_rare + 1
        rare_log_sum = n_rare * math.log10(smoothing) + F.coalesce(
            f"{rare_col}.gain", F.lit(0.0)
        )
        log_sum = (
            F.col(f"{common_col}.log_sum")
            + rare_log_sum
            + math.log10(self.n_texts + smoothing)
        )
        scores = {
            "n_tokens": n_tokens,
            "n_known": n_common
            + F.coalesce(f"{rare_col}.n_known", F.lit(0))
            + int(self.n_texts > 0),
            "base_score": log_sum
            - n_tokens * math.log10(self.n_tokens + smoothing * (self.n_distinct + 1)),
        }
        return (
            common_stats.join(rare_stats, row_id_col, "left")
            .withColumns(scores)
            .drop(row_id_col, common_col, rare_col)
        )
