"""Score texts by how well a context-mixing model compresses them. See `kernels.context_mixing` for the model.

The predictors use exact counts over every byte of the training texts, so their table grows with the corpus.
Common contexts are broadcast. Any remaining contexts are looked up for each text with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.columns import record, unique_column_name, sanitize_text
from tillecho.llm.kernels.batches import streaming_udf
from tillecho.llm.kernels.context_mixing import (
    Mixer,
    adapt_partition,
    warm_up_partition,
    total_bits,
    warm_up_mixer,
)
from tillecho.llm.kernels.context_table import (
    SLICE_BYTES,
    ContextTable,
    iter_slices_with_tables,
    task_gram_counts,
    task_log_odds,
    find_missing_ngrams,
)
from tillecho.llm.sampling import bounded_sample, uniform
from tillecho.operators.joins import lookup_join


@dataclass(frozen=True)
class Predictors:
    """Broadcast log-odds for the `common` contexts, and (context, grams) rows for the `rare` ones, if any."""

    common: Broadcast[ContextTable]
    rare: DataFrame | None

    @classmethod
    def fit(cls, docs: DataFrame, max_common: int) -> Predictors:
        ngrams = materialize(
            docs.select(sanitize_text())
            .mapInArrow(task_gram_counts, "gram long, count long")
            .repartition(_ngram_context())
            .sortWithinPartitions("gram")
            .mapInArrow(task_log_odds, "gram long, log_odds long, seen long")
        )
        freq_bucket = F.floor(4 * F.log2("seen"))
        n_common = 0
        rare = None
        for bucket, n_ngrams in sorted(
            ngrams.groupBy(freq_bucket).count().collect(), reverse=True
        ):
            n_common += n_ngrams
            if n_common > max_common:
                by_context = ngrams.filter(freq_bucket <= bucket).groupBy(
                    _ngram_context().alias("context")
                )
                rare = materialize(
                    by_context.agg(
                        F.collect_list(F.struct("gram", "log_odds")).alias("grams")
                    )
                )
                ngrams = ngrams.filter(freq_bucket > bucket)
                break
        common = ngrams.select("gram", "log_odds").toArrow()
        table = ContextTable(common["gram"].to_numpy(), common["log_odds"].to_numpy())
        return cls(docs.sparkSession.sparkContext.broadcast(table), rare)

    def with_rare_grams(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of the rare-context (gram, log_odds) entries each text needs, or null if there are none.

        The arrays are joined back on a hash of the text, so the texts need not be materialized. On a hash collision,
        both texts receive both sets of n-grams, which does not affect the results.
        """
        if self.rare is None:
            return docs.withColumn(
                output_col, F.lit(None).cast("array<struct<gram long, log_odds long>>")
            )
        common = self.common
        join_key = unique_column_name(docs, "key")
        keyed_docs = docs.withColumn(join_key, F.xxhash64(sanitize_text()))
        missing_ngrams_udf = streaming_udf(
            lambda texts: find_missing_ngrams(common.value, texts),
            "array<long>",
            SLICE_BYTES,
        )
        missing_ngrams = materialize(
            keyed_docs.select(
                join_key, F.explode(missing_ngrams_udf(sanitize_text())).alias("gram")
            )
        )
        matched_ngrams = (
            lookup_join(
                missing_ngrams.withColumn("context", _ngram_context()),
                self.rare,
                ["context"],
                "inner",
            )
            .groupBy(join_key)
            .agg(F.collect_set(_nearest_ngram()).alias(output_col))
        )
        return lookup_join(keyed_docs, materialize(matched_ngrams), [join_key]).drop(
            join_key
        )


@dataclass(frozen=True)
class ContextMixingModel:
    """The predictors' log-odds and the initial mixer state used for each text."""

    predictors: Predictors
    start: Mixer

    @classmethod
    def fit(
        cls, docs: DataFrame, max_common: int = 1 << 22, warm_up_texts: int = 200
    ) -> ContextMixingModel:
        """Fit on the full text of every document. With empty input, each of a text's first bits costs 1 bit.

        At most `max_common` n-grams (16 bytes each) are broadcast. The limit affects performance but not results.

        The initial mixer state is the mean of the states reached on all texts, not weighted by length. Each of those
        runs starts from a warm-up state fitted on `warm_up_texts` full texts. The mixer keeps adapting during scoring.
        """
        texts = docs.select(sanitize_text().alias("text"))
        predictors = Predictors.fit(texts, max_common)
        common = predictors.common
        sample = predictors.with_rare_grams(
            bounded_sample(texts, warm_up_texts, "text"), "rare"
        )
        ordered_sample = sample.repartition(1).sortWithinPartitions(uniform("text"))
        warm_up_state = _fit_mean_state(
            ordered_sample, lambda batches: warm_up_partition(common.value, batches)
        ) or warm_up_mixer(common.value, [])
        training_texts = predictors.with_rare_grams(texts, "rare")
        initial_state = _fit_mean_state(
            training_texts,
            lambda batches: adapt_partition(common.value, warm_up_state, batches),
        )
        return cls(predictors, initial_state or warm_up_state)

    @property
    def table(self) -> ContextTable:
        """The broadcast table of common contexts."""
        return self.predictors.common.value

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the text's log10 probability) and `bits_per_byte`, counting end-of-text as one byte.

        ASCII letters are lower-cased and each text is scored independently. All rows are kept, including duplicates.
        A null or empty text is scored on end-of-text alone. If the model has rare contexts, `docs` is evaluated more
        than once and its texts must be deterministic.
        """
        common = self.predictors.common
        initial_state = self.start
        rare_col = unique_column_name(docs, "rare")

        def compute_code_lengths(texts: pa.Array, rare_ngrams: pa.Array) -> pa.Array:
            slices = iter_slices_with_tables(common.value, texts, rare_ngrams)
            return pa.concat_arrays(
                [
                    total_bits(table, initial_state, text_slice)
                    for table, text_slice in slices
                ]
            )

        bits = F.arrow_udf(compute_code_lengths, "double")(sanitize_text(), rare_col)
        n_bytes = F.octet_length(sanitize_text()) + 1
        scores = {"score": -bits * math.log10(2), "bits_per_byte": bits / n_bytes}
        return (
            self.predictors.with_rare_grams(docs, rare_col)
            .withColumns(scores)
            .drop(rare_col)
        )


def _fit_mean_state(
    df: DataFrame,
    fit_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Mixer | None:
    """Return the mean of the mixer states fitted across all partitions, or None if there are none."""
    totals = df.mapInArrow(fit_partition, "place long, total long").groupBy("place")
    state_sums = [
        float(total)
        for _, total in sorted(
            totals.agg(F.sum(F.col("total").cast("decimal(20)"))).collect()
        )
    ]
    return Mixer.mean(state_sums) if any(state_sums) else None


def _ngram_context() -> Column:
    return F.shiftright("gram", 8)


def _nearest_ngram() -> Column:
    """Return the entry of `grams` sharing the longest bit prefix with `gram`, the only entry a lookup needs."""
    by_distance = F.transform(
        "grams",
        lambda entry: record(
            distance=entry["gram"].bitwiseXOR(F.col("gram")), listed=entry
        ),
    )
    return F.array_min(by_distance)["listed"]
