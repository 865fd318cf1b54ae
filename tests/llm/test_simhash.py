import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    reference_components,
    create_df,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tillecho.llm.components import component_labels
from tillecho.llm.queries import group_near_duplicates
from tillecho.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from tillecho.session import setting

LONG_TEXT = generate_prose(7, 900)
ROWS = make_edge_case_documents(
    [
        generate_prose(1),
        generate_prose(2),
        generate_prose(2).replace("k", "K"),
        *(f"{LONG_TEXT} {'end ' * n}" for n in range(12)),
    ]
)


def reference_fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_components(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(row["text"]) for row in ROWS]
    components = reference_simhash_components(fingerprints, 2)
    ids_by_component = defaultdict(list)
    assert len(set(components.values())) < len(components)
    for row, fingerprint in zip(ROWS, fingerprints):
        ids_by_component[components[fingerprint]] += [row["doc_id"]] * (
            row["doc_id"] is not None
        )
    return [
        (
            row["doc_id"],
            f"{fingerprint:016x}",
            min(ids_by_component[components[fingerprint]]),
        )
        for row, fingerprint in zip(ROWS, fingerprints)
    ]


def test_groups_match_brute_force_comparison(spark, expected, tmp_path):
    assert_same_rows(
        group_near_duplicates(spark, write_corpus(tmp_path, ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    representatives = {
        (row["doc_id"], row["text"], "?")
        for row, (doc_id, _, group_id) in zip(ROWS, expected)
        if doc_id == group_id
    }
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, ROWS))
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text", "_id"), list(representatives)
    )


def test_texts_are_shuffled_once(spark, capsys):
    deduplicated = drop_near_duplicates(create_df(spark, ROWS[:2]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduplicated.explain()
    # One exchange shuffles the documents; the other shuffles only the join keys of the retained rows.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(_no_id") == 2


@pytest.mark.parametrize("max_distance, list_limit", [(2, 3), (3, 1000)])
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, list_limit
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = list({fingerprint - 2**63 for fingerprint in fingerprints})
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        edges = to_sorted_tuples(
            find_near_duplicate_edges(
                spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
                max_distance,
                list_limit,
            )
        )
    assert reference_components(fingerprints, edges) == reference_simhash_components(
        fingerprints, max_distance
    )


def test_contraction_labels_chain_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, 100 + n) for n in range(300)]
        + [(-1, -2), (-2, -1)]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        labels = dict(
            component_labels(
                spark.createDataFrame(pa.table([*zip(*edges)], ["a", "b"]))
            ).collect()
        )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert (
        len(
            {
                (labels.get(node, node), expected_label)
                for node, expected_label in expected.items()
            }
        )
        == 3
    )
    assert len({labels.get(node, node) for node in expected}) == 3


def test_rejects_max_distance_too_large_for_byte_blocks(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 8)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert group_near_duplicates(spark, write_corpus(tmp_path)).collect() == []
