"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and tokenize.

Each stage reads the previous stage's output and is materialized to shared storage before the next one starts, so
losing an executor only reruns its own tasks. Stages ignore columns outside the document schema and return no rows
for empty input. `sf_dir` is the data directory, for stages that need additional tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.bpe import Tokenizer
from tillecho.llm.mixing import (
    explode_copies,
    with_sampling_plan,
    with_size_and_quality,
)
from tillecho.llm.pii import redact_personal_data
from tillecho.llm.quality import PROSE_POLICY, with_quality_metrics
from tillecho.llm.queries import MIX_CONFIG, rebalance_documents, read_table
from tillecho.llm.simhash import drop_near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return (
        with_quality_metrics(_prepare_input(docs))
        .filter(PROSE_POLICY.keeps())
        .select(COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id (nulls last). Texts with no words form one cluster."""
    return drop_near_duplicates(_prepare_input(docs)).select(COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_personal_data(_prepare_input(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per sampled copy, keeping the original id. Null counts as its own source; null text has size 0."""
    return explode_copies(
        with_sampling_plan(with_size_and_quality(_prepare_input(docs)), **MIX_CONFIG)
    ).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids, adding checksums of the ids and the decoded text. Null text yields no tokens."""
    encoded_df = Tokenizer().with_round_trip(_prepare_input(docs))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
        "lang",
        "source",
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _prepare_input(docs: DataFrame) -> DataFrame:
    return rebalance_documents(docs.select(COLUMNS))
