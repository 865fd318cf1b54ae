"""Entry points that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.functions.constants import constant_table
from tillecho.jvm import estimate_size_bytes
from tillecho.llm.bpe import Tokenizer
from tillecho.llm.kernels.batches import MEGABYTE
from tillecho.llm.kernels.personal_data import PII_TYPES
from tillecho.llm.language_model import ContextMixingModel
from tillecho.llm.mixing import with_sampling_plan, with_size_and_quality
from tillecho.llm.pii import with_personal_data
from tillecho.llm.quality import (
    BASE_POLICY,
    with_policy_decisions,
    with_quality_metrics,
)
from tillecho.llm.secret_samples import build_labelled_samples
from tillecho.llm.secret_scan import PATTERN_KINDS, RandomnessModel, with_secrets
from tillecho.llm.simhash import near_duplicate_groups
from tillecho.llm.spans import span_summary
from tillecho.llm.toxicity import ToxicityModel
from tillecho.llm.unigrams import UnigramModel
from tillecho.llm.url_filter import RULE_SCHEMA, with_url_verdicts

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = [
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
]

MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def rebalance_documents(docs: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes so that CPU-heavy text processing uses all cores instead of one task.

    Also set a byte limit on Arrow batches if the session has none, since Spark's default sizing assumes short rows.
    """
    spark = docs.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, 6 * MEGABYTE)
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if 2 * MEGABYTE < estimate_size_bytes(docs) < cores * 3 * MEGABYTE
        else docs
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regex-matched credentials and random-looking tokens in each document."""
    docs = _read_documents(spark, data_dir)
    scanned = with_secrets(docs, RandomnessModel.fit(build_labelled_samples(docs)))
    return scanned.select("doc_id", *span_summary(F.col("secrets"), PATTERN_KINDS))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and the verdict of its longest matching rule. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdicts(pages, constant_table(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times each document is sampled for a mix of 1.5x the corpus size, capped at two epochs."""
    doc_metrics = with_size_and_quality(_read_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "quality"
    )
    plan = with_sampling_plan(materialize(doc_metrics), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the checksums of its token ids and decoded text."""
    tokenized = Tokenizer(vocabulary).with_round_trip(_read_documents(spark, data_dir))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII detected in each document by the regex patterns and the tagger."""
    scanned = with_personal_data(_read_documents(spark, data_dir))
    return scanned.select("doc_id", *span_summary(F.col("personal_data"), PII_TYPES))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of exact and near duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the documents are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = ToxicityModel.from_labels(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule failures and outcomes under the base and prose policies."""
    decisions = with_policy_decisions(
        with_quality_metrics(_read_documents(spark, data_dir))
    )
    return decisions.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *(
            "kept",
            "policy_version",
            "failure_bits",
            "n_lines",
            "n_letters",
            "n_capitals",
        ),
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a context-mixing model.

    A tenth of the documents are held out of training.
    """
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", (_assign_fold(10) == 0).alias("held_out")
    )
    train_docs = docs.filter(~F.col("held_out"))
    baseline = UnigramModel.fit(train_docs)
    return baseline.score(ContextMixingModel.fit(train_docs).score(docs)).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_documents(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. A null id gets a null fold, so the document is scored but never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
