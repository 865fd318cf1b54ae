"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. Distinct fingerprints are
indexed by (position, byte). Within a posting list, matching bytes are counted per pair, and pairs that reach 8 - d
are verified bit by bit. A single-byte key would put 1/256 of the corpus in each list, so lists are intersected with
those of two later positions, and of further positions while they remain oversized. Every near-duplicate pair is
still guaranteed to share at least one list.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.columns import record, unique_column_name, sanitize_text
from tillecho.llm.components import STAR_SCHEMA, component_labels, relabel
from tillecho.llm.kernels.batches import summary_udf
from tillecho.llm.kernels.simhash import N_BYTES, fingerprints, task_links
from tillecho.operators.frames import union_all
from tillecho.operators.joins import lookup_join

_POSTING_LIST_KEYS = ["mask", "bytes"]
_MIN_POSITIONS = 3


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. Text with fewer than `shingle_words` words forms a single shingle. Null text
    and text without words have fingerprint 0.
    """
    return summary_udf(partial(fingerprints, shingle_words), "long")(
        sanitize_text(text)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    `component_id` is the smallest id in the connected component, where edges join fingerprints within Hamming
    distance `max_distance`. Rows with null ids are connected like any other, but `component_id` is null only if
    all ids in the component are null. All texts without words belong to the same component.
    """
    grouped = _assign_groups(
        docs, F.col("doc_id"), shingle_words, max_distance
    ).withColumnRenamed("identity", "doc_id")
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
    )
    duplicate_groups = materialize(
        group_stats.filter(F.col("n_docs") > 1).drop("n_docs")
    )
    return lookup_join(grouped, duplicate_groups, ["group"]).select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and arbitrarily among rows with
    the same id and text.
    """
    # Plain non-null join keys let the join reuse the dropDuplicates shuffle, so the text is shuffled only once.
    keys = {
        unique_column_name(docs, "no_id"): F.col("doc_id").isNull(),
        unique_column_name(docs, "id"): F.coalesce(
            "doc_id", F.lit(0).cast(docs.select("doc_id").schema[0].dataType)
        ),
        unique_column_name(docs, "text_hash"): F.xxhash64("text"),
    }
    grouped = _assign_groups(docs, record(**keys), shingle_words, max_distance)
    canonical_keys = (
        grouped.groupBy("group").agg(F.min("identity").alias("first")).select("first.*")
    )
    return (
        docs.withColumns(keys)
        .dropDuplicates(list(keys))
        .join(canonical_keys, list(keys), "left_semi")
        .drop(*keys)
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_size: int = 256
) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as the full set of near-duplicate pairs.

    The input must be materialized and contain distinct `fingerprint` values. Posting lists longer than
    `max_list_size` are split, which affects performance only.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, or near fingerprints need not share a byte"
        )
    postings = (
        _build_postings(distinct_fingerprints, max_distance, max_list_size)
        .repartition(*_POSTING_LIST_KEYS)
        .sortWithinPartitions(*_POSTING_LIST_KEYS)
    )
    star_edges = postings.select("mask", "fingerprint").mapInArrow(
        partial(task_links, max_distance), STAR_SCHEMA
    )
    return star_edges.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _assign_groups(
    docs: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `group`. Fingerprints are deduplicated before the search."""
    hashed = materialize(
        docs.select(
            row_key.alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    labels = component_labels(
        find_near_duplicate_edges(
            materialize(hashed.select("fingerprint").distinct()), max_distance
        )
    )
    return relabel(hashed.withColumn("group", F.col("fingerprint")), "group", labels)


def _build_postings(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Assign fingerprints to posting lists, keyed by a `mask` of positions and the `bytes` at those positions.

    The n-th matching position of a near-duplicate pair is among the first n + d, so only those are tried. A list
    keyed on 8 - d positions is not split further, since it cannot hold more than 256^d distinct fingerprints.
    """
    pending = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(-1).alias("position")
    )
    finalized = []
    for n_shared in range(1, N_BYTES - max_distance + 1):
        later_positions = F.sequence(
            F.col("position") + 1, F.lit(n_shared + max_distance - 1)
        )
        postings = (
            pending.withColumn("position", F.explode(later_positions))
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        if n_shared == N_BYTES - max_distance:
            break
        if n_shared < _MIN_POSITIONS:
            pending = postings
            continue
        hot_keys = materialize(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .filter(F.col("count") > max_list_size)
            .select(*_POSTING_LIST_KEYS)
        )
        if hot_keys.isEmpty():
            break
        finalized.append(
            lookup_join(postings, hot_keys, _POSTING_LIST_KEYS, "left_anti")
        )
        pending = materialize(
            lookup_join(postings, hot_keys, _POSTING_LIST_KEYS, "left_semi")
        )
    return union_all([postings, *finalized])
