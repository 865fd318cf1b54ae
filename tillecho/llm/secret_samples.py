"""Synthetic training samples for the secret scanner, for users without their own labelled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.functions.constants import constant
from tillecho.llm.columns import sanitize_text
from tillecho.llm.sampling import bounded_sample

# Words commonly found in source code identifiers, paths and URLs.
_CODE_WORDS = """
    abstract access account adapter address application archive array async attribute authentication backup block
    buffer builder byte cache callback change check child class client column command component configuration
    connection content context controller count create current customer database default delete dependency directory
    display document download dynamic element empty engine environment error event exception execute export factory
    field file filter folder format framework function get global graph group handler header helper html http image
    implementation index initialize input instance interface internal item java job json key layout length library
    limit link list listener local logger manager map maximum message method minimum model module name network next
    node number object offset option order output package page parameter parser path payment policy pool process
    product project property provider proxy public python query queue read reference registry remove request
    resource response result retry row schema search security server service session set settings size source
    start status storage stream string style system table task template test thread timeout type update url user
    util validate value variable version view visible window with worker wrapper write xml zone
""".split()

_THREE_PLAIN_WORDS = r"(?<!\S)(?:[A-Za-z][a-z]{0,19}+[.,]?\s+){3}"


def build_labelled_samples(
    docs: DataFrame, n_synthetic: int = 10_000, max_docs: int = 50
) -> DataFrame:
    """Build a training set with columns (`sample`, `is_random`).

    Positives are `n_synthetic` hash digests in common key encodings. Negatives are the same number of identifiers
    built from source code words, plus identifiers built from the words of at most `max_docs` documents, so that
    the corpus's own languages are not classified as random.
    """
    ids = docs.sparkSession.range(n_synthetic, numPartitions=2)
    vocabulary = constant(_CODE_WORDS, "array<string>")
    sampled_words = [
        vocabulary[F.pmod(F.hash("id", F.lit(i)), len(_CODE_WORDS))] for i in range(3)
    ]
    corpus_trigrams = (
        bounded_sample(docs.select("doc_id", "text"), max_docs, "doc_id")
        .select(
            F.explode(
                F.regexp_extract_all(sanitize_text(), F.lit(_THREE_PLAIN_WORDS), 0)
            ).alias("phrase")
        )
        .select(F.regexp_extract_all(F.lower("phrase"), F.lit("[a-z]+"), 0))
    )
    identifier_parts = ids.select(F.array(*sampled_words).alias("parts")).union(
        corpus_trigrams
    )
    return ids.select(
        _random_string(F.col("id")).alias("sample"), F.lit(True).alias("is_random")
    ).union(
        identifier_parts.select(_synthetic_identifier(F.col("parts")), F.lit(False))
    )


def _random_string(seed: Column) -> Column:
    hex_digits = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digits))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        hex_digits,
        F.upper(hex_digits),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    encodings += [alphanumeric, F.upper(alphanumeric), F.lower(alphanumeric)]
    return F.substring(_choose_by_hash(encodings, seed), 1, 32)


def _synthetic_identifier(parts: Column) -> Column:
    snake = F.array_join(parts, "_")
    joined = F.array_join(parts, "")
    camel = F.array_join(F.transform(parts, lambda part: F.initcap(part)), "")
    styles = [
        snake,
        F.upper(snake),
        joined,
        F.upper(joined),
        camel,
        F.array_join(parts, "-"),
        F.array_join(parts, "/"),
    ]
    suffix = F.pmod(F.xxhash64(parts), 10**8)
    return _choose_by_hash(
        [*styles, F.concat(camel, suffix % 100), F.concat_ws("_", snake, suffix)], parts
    )


def _choose_by_hash(choices: list[Column], key: Column) -> Column:
    return F.elt(F.pmod(F.hash(key), len(choices)) + 1, *choices)
