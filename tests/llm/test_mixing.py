from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_table, to_sorted_tuples
from tillecho.llm.mixing import explode_copies, with_sampling_plan
from tillecho.llm.queries import mix_sources


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir, tmp_path):
    multi_source_rows = documents(
        [generate_prose(n, 5 + n % 90) for n in range(300)],
        [f"{'Zé😀～'[n % 4]}{n}" for n in range(70)],
    )
    rows = (
        make_edge_case_documents([generate_prose(1), generate_prose(2)])
        + multi_source_rows
        + documents([""], ["mute"])
        + read_table(sample_dir, "documents")
    )
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_targets(sizes)

    result = mix_sources(spark, write_corpus(tmp_path, rows))
    expected = [
        (r["doc_id"], len(words(r["text"])), sizes[r["source"]], targets[r["source"]])
        for r in rows
    ]
    assert_same_rows(result.select("doc_id", "size", "source_size", "target"), expected)
    by_source = defaultdict(list)
    for row in result.collect():
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        epochs = targets[source] // max(sizes[source], 1)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    quality = F.expr(
        "CASE id % 4 WHEN 0 THEN 4 WHEN 1 THEN 1 WHEN 2 THEN double('nan') END"
    )
    docs = with_conflicting_columns(spark.range(8000)).withColumns(
        {
            "doc_id": F.col("id"),
            "source": F.expr("if(id < 7900, 'a', 'b')"),
            "size": F.lit(1),
            "quality": quality,
        }
    )
    plans = (
        with_sampling_plan(
            docs.repartition(n), {"a": 1}, budget_share=0.05, max_epochs=1
        )
        for n in (1, 5)
    )
    first_df, second_df = (
        explode_copies(plan_df).select("doc_id", "quality", "source")
        for plan_df in plans
    )
    sampled_rows = to_sorted_tuples(first_df)
    counts = Counter(row[1:] for row in sampled_rows)
    assert sampled_rows == to_sorted_tuples(second_df) and len(sampled_rows) == 400
    assert counts.keys() == {(4.0, "a"), (1.0, "a")} and counts[
        4.0, "a"
    ] == pytest.approx(316, abs=30)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert mix_sources(spark, write_corpus(tmp_path)).collect() == []
