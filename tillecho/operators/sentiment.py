"""Lexicon-based sentiment scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillecho.functions.constants import constant
from tillecho.functions.sentiment import (
    LEXICON_ENTRY_TYPE,
    word_contribution,
    lexicon_entry,
    mean_contribution,
    sentiment_label,
    sentiment_score,
    tokenize,
)
from tillecho.operators.frames import with_columns_once
from tillecho.operators.joins import hot_keys, lookup_join
from tillecho.operators.texts import distinct_texts, join_by_digest

MAX_INLINE_WORDS = 100_000
_WORDS_PER_BUCKET = 4


class SentimentScorer:
    """Adds `sentiment_score` and `sentiment_label` to a DataFrame with a `text` column.

    The lexicon has one row per `word`, with its `kind` (polar, intensifier or negator) and `weight` in
    hundredths. A lexicon of up to `max_inline_words` is inlined in the query plan as a hash table, so scoring
    needs no shuffle and supports streaming. A larger one is joined to the tokens and must be applied per batch.
    """

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._entries = lexicon.select(
            "word", lexicon_entry(F.col("kind"), F.col("weight")).alias("entry")
        )
        head = self._entries.withColumn("hash", F.hash("word")).take(
            max_inline_words + 1
        )
        can_inline = len(head) <= max_inline_words
        self._score = (
            sentiment_score(F.col("text"), _build_hash_lookup(head))
            if can_inline
            else None
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        if self._score is None:
            scored = self._score_by_join(df.drop("sentiment_score"))
        else:
            scored = with_columns_once(df, sentiment_score=self._score)
        return scored.withColumn(
            "sentiment_label", sentiment_label(F.col("sentiment_score"))
        )

    def _score_by_join(self, df: DataFrame) -> DataFrame:
        token_cols = ["own", "previous", "before_previous"]
        trigrams = (
            distinct_texts(df)
            .select("digest", tokenize(F.col("text")).alias("words"))
            .select("digest", "words", F.posexplode_outer("words"))
            .select(
                "digest",
                *[
                    F.get("words", F.col("pos") - i).alias(name)
                    for i, name in enumerate(token_cols)
                ],
            )
        )
        hot_words = hot_keys(trigrams, ["before_previous"])
        for token_col in token_cols:
            words = trigrams.withColumnRenamed(token_col, "word")
            joined = lookup_join(words, self._entries, ["word"], hot=hot_words)
            trigrams = joined.drop("word").withColumnRenamed("entry", token_col)
        contribution = word_contribution(*map(F.col, token_cols))
        scores = trigrams.groupBy("digest").agg(
            mean_contribution(F.sum(contribution), F.count(contribution)).alias(
                "sentiment_score"
            )
        )
        return join_by_digest(df, scores).fillna({"sentiment_score": 0.0})


def _build_hash_lookup(entries: Sequence[Row]) -> Callable[[Column], Column]:
    """Build a word lookup from many small hash-bucketed maps, because Spark map lookups are linear scans."""
    n_buckets = 1 << (len(entries) // _WORDS_PER_BUCKET).bit_length()
    buckets = [{} for _ in range(n_buckets)]
    for word, entry, word_hash in entries:
        if word:
            buckets[word_hash % n_buckets][word] = entry.asDict()
    hash_table = constant(buckets, f"array<map<string, {LEXICON_ENTRY_TYPE}>>")
    return lambda word: hash_table[F.hash(word).bitwiseAND(n_buckets - 1)][word]
