from collections import Counter

from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.quality import (
    BASE_POLICY,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    with_policy_decisions,
    with_quality_metrics,
)
from tillecho.llm.queries import check_quality

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "few_words": generate_prose(1, 49),
    "repeated_phrases": f"{generate_prose(2, 19)} " * 4,
    "many_symbols": generate_prose(3).replace(" ", " | ", 20),
    "repeated_lines": generate_prose(4, 200) + "\nHome" * 15,
    "odd_word_length": " ".join(word * 4 for word in words(generate_prose(5))),
    "few_letters": generate_prose(6).replace(" ", "123456 "),
    "shouting": generate_prose(7).upper(),
}


def reference_metrics(row):
    tokens = words(row["text"])
    lines = [line for line in (row["text"] or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in row["text"] or "")
    failed = len(tokens) < 50 or 2 * n_repeat > len(tokens)
    return (
        row["doc_id"],
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeat,
        failed,
    )


def test_metrics_match_reference(spark, sample_dir, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \n \nx\r\nx\n<x>",
        generate_prose(1, 50),
    ]
    rows = make_edge_case_documents([*texts, *LOW_QUALITY_TEXTS.values()]) + read_table(
        sample_dir, "documents"
    )
    result = check_quality(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        result.select(result.columns[:7]), [reference_metrics(row) for row in rows]
    )


def test_decisions_match_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    rows = check_quality(spark, sample_dir).collect()
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_each_rule_sets_its_own_failure_bit(spark):
    metrics_df = with_quality_metrics(
        with_conflicting_columns(
            create_df(
                spark,
                documents(
                    [
                        *(LOW_QUALITY_TEXTS[rule] for rule in RULES),
                        generate_prose(8),
                        None,
                    ]
                ),
            )
        )
    )
    assert [row.failure_bits for row in metrics_df.orderBy("doc_id").collect()] == [
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        0,
        1,
    ]


def test_policies_and_ablations_require_only_metric_columns(spark):
    metrics_df = spark.sql(
        "VALUES (0L, 1), (1, 2), (1, 4), (65, 8), (64, 16), (68, 32)"
    ).toDF("failure_bits", "n_words")
    assert [
        row.kept for row in with_policy_decisions(metrics_df, BASE_POLICY).collect()
    ] == [1, 0, 0, 0, 1, 1]
    assert_same_rows(
        compute_rule_ablations(
            metrics_df, QualityPolicy(3, ("few_words", "repeated_lines", "shouting"))
        ),
        [
            ("few_words", 3, 2, 6, ["shouting"]),
            ("repeated_lines", 0, 0, 0, []),
            ("shouting", 3, 2, 48, ["few_words"]),
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    metrics_df = check_quality(spark, write_corpus(tmp_path))
    assert metrics_df.collect() == compute_rule_ablations(metrics_df).collect() == []
