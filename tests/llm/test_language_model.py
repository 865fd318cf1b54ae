import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    create_df,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.kernels.context_mixing import total_bits, warm_up_mixer
from tillecho.llm.kernels.context_table import (
    ORDERS,
    ContextTable,
    distinct_ngrams,
    task_gram_counts,
    task_log_odds,
)
from tillecho.llm.language_model import ContextMixingModel, Predictors
from tillecho.llm.queries import score_likelihood
from tillecho.llm.unigrams import UnigramModel
from tillecho.session import setting

TRAINING_DOCS = documents([generate_prose(n) for n in range(200)])


def reference_base_scores(rows, train_rows):
    def tokenize(row):
        return [*words(lower_ascii(row["text"])), None]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_doc = [
        (row["doc_id"], [counts[token] for token in tokenize(row)]) for row in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((count + 0.1) / total) for count in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    ]


def bits_with_contexts(text):
    """Yield a list of (bit, prediction contexts) pairs for each byte of the text, including the end marker."""
    data = b"\xff" * max(ORDERS) + lower_ascii(text).encode() + b"\xff"
    for pos in range(max(ORDERS), len(data)):
        bits = f"{data[pos]:08b}"
        yield [
            (int(bits[n]), [(data[pos - order : pos], bits[:n]) for order in ORDERS])
            for n in range(8)
        ]


def reference_total_bits(text, train_texts):
    """Compute the context-mixing model's code length one bit at a time, using unhashed contexts."""
    train_steps = [
        step
        for train_text in train_texts
        for byte in bits_with_contexts(train_text)
        for step in byte
    ]
    counts = Counter(
        (context, bit) for bit, contexts in train_steps for context in contexts
    )

    def log_odds(context):
        zeros, ones = (max(counts[context, bit] - 1, 0) + 0.4 for bit in (0, 1))
        return round(12 * math.log(ones / zeros)) / 12

    weights = np.full((8, 2, len(ORDERS)), 1.2 / len(ORDERS))
    corrections = np.zeros((8, 21))
    total = 0.0
    steps = list(bits_with_contexts(text))
    for start in range(0, len(steps), 256):
        gradient = np.zeros_like(weights)
        errors = np.zeros_like(corrections)
        for byte in steps[start : start + 256]:
            for bit_pos, (bit, contexts) in enumerate(byte):
                inputs = np.array([log_odds(context) for context in contexts])
                gate = int(inputs[-1] != 0)
                logit = min(max(weights[bit_pos, gate] @ inputs, -10), 10)
                bucket = int(logit + 10.5)
                prob_one = 1 / (
                    1
                    + math.exp(-min(max(logit + corrections[bit_pos, bucket], -10), 10))
                )
                total -= math.log2(prob_one if bit else 1 - prob_one)
                gradient[bit_pos, gate] += (bit - prob_one) * inputs
                errors[bit_pos, bucket] += bit - prob_one
        weights += (0.001 * gradient).clip(-0.1, 0.1)
        corrections += 0.005 * errors
    return total


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(
        with_conflicting_columns(create_df(spark, TRAINING_DOCS))
    )


def test_base_scores_match_reference(spark, sample_dir, tmp_path):
    rows = make_edge_case_documents([generate_prose(1), "</s> <end> é É"]) + read_table(
        sample_dir, "documents"
    )
    train_rows = [
        row
        for row in rows
        if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 10
    ]
    result = score_likelihood(spark, write_corpus(tmp_path, rows)).toArrow()
    assert_same_rows(
        result.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        reference_base_scores(rows, train_rows),
    )
    assert set(result["train_tokens"].to_pylist()) == {
        sum(len(words(row["text"])) + 1 for row in train_rows)
    }
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
    assert np.median(result.filter(result["held_out"])["bits_per_byte"]) < 2.6


def test_rare_word_join_preserves_base_scores(spark):
    rows = make_edge_case_documents([generate_prose(1), f"{'long' * 20} " * 500])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        scored_df = UnigramModel.fit(create_df(spark, rows[1:])).score(
            with_conflicting_columns(create_df(spark, rows)), max_common=20
        )
        result = scored_df.select(
            "doc_id", "n_tokens", "n_known", "base_score"
        ).toArrow()
    assert_same_rows(result, reference_base_scores(rows, rows[1:]))


def test_in_distribution_text_costs_fewer_bits_than_reversed_text(spark, model):
    unseen = generate_prose(999)
    docs = with_conflicting_columns(
        create_df(
            spark, documents([unseen, unseen.replace("k", "K"), unseen[::-1], "", None])
        )
    )
    original, mixed_case, reversed_doc, empty, null = (
        model.score(docs).orderBy("doc_id").collect()
    )
    assert original.bits_per_byte < 2 < 4 < reversed_doc.bits_per_byte
    assert original.score == pytest.approx(
        -original.bits_per_byte * (len(unseen.encode()) + 1) * math.log10(2)
    )
    assert (
        original.score == pytest.approx(mixed_case.score)
        and empty.score == null.score < 0
    )


def test_counts_are_independent_of_partitioning(spark, model):
    table = ContextMixingModel.fit(create_df(spark, TRAINING_DOCS).coalesce(1)).table
    assert np.array_equal(table.grams, model.table.grams) and np.array_equal(
        table.log_odds, model.table.log_odds
    )


def test_each_bit_is_counted_once_per_ngram_order():
    texts = ["", "aaaaaaaaaaaa", "é" * 300, generate_prose(1)]
    rows = pa.Table.from_batches(
        task_gram_counts(iter([pa.record_batch({"text": texts})]))
    )
    counted_bits = np.unpackbits(
        rows["gram"].to_numpy().astype(np.uint8).repeat(rows["count"].to_numpy())
    )
    bits = np.unpackbits(
        np.frombuffer(
            b"".join(text.lower().encode() + b"\xff" for text in texts), np.uint8
        )
    )
    assert np.bincount(counted_bits).tolist() == list(len(ORDERS) * np.bincount(bits))


def test_code_lengths_match_reference():
    train_texts = [generate_prose(n, 60) for n in range(4)]
    texts = [generate_prose(9, 150), generate_prose(9, 70)[::-1], "Ünï 😀", ""]
    counts = pa.Table.from_batches(
        task_gram_counts(iter([pa.record_batch({"text": train_texts})]))
    )
    rows = pa.Table.from_batches(
        task_log_odds(iter(counts.sort_by("gram").to_batches(7)))
    )
    table = ContextTable(rows["gram"].to_numpy(), rows["log_odds"].to_numpy())
    bits = total_bits(table, warm_up_mixer(table, []), pa.array(texts)).to_pylist()
    assert bits == pytest.approx(
        [reference_total_bits(text, train_texts) for text in texts], rel=1e-5
    )


def test_unseen_contexts_stay_unknown_with_high_cardinality_training_data(spark):
    # Synthetic noise that shares no bytes with the scored text.
    noise = np.random.default_rng(0).integers(33, 127, (20, 20_000), np.uint8)
    noise_model = ContextMixingModel.fit(
        create_df(spark, documents([row.tobytes().decode() for row in noise] * 2))
    )
    text = "".join(map(chr, range(0x410, 0x450)))
    first_char_bits, full_text_bits = total_bits(
        noise_model.table,
        warm_up_mixer(noise_model.table, []),
        pa.array([text[0], text]),
    ).to_pylist()
    assert full_text_bits - first_char_bits == pytest.approx(8 * len(text[1:].encode()))


@pytest.mark.parametrize("max_common", [0, 500])
def test_rare_context_join_preserves_scores(spark, model, max_common):
    docs = with_conflicting_columns(
        create_df(
            spark,
            make_edge_case_documents(
                [generate_prose(1), generate_prose(999), generate_prose(5)[::-1]]
            ),
        )
    )
    join_model = ContextMixingModel.fit(
        create_df(spark, TRAINING_DOCS), max_common=max_common
    )
    assert (
        np.count_nonzero(join_model.table.log_odds)
        <= max_common
        < np.count_nonzero(model.table.log_odds)
    )
    joined_df = join_model.score(docs)
    baseline_df = model.score(docs)
    assert joined_df.columns == baseline_df.columns
    assert_same_rows(
        joined_df.select("doc_id", "score"),
        [tuple(row) for row in baseline_df["doc_id", "score"].collect()],
    )


def test_fetches_only_required_rare_ngrams_per_text(spark):
    predictors = Predictors.fit(
        create_df(spark, documents(list("abcdefghijklmnopqrstuvwxyz") * 3)),
        max_common=0,
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        rows = predictors.with_rare_grams(
            with_conflicting_columns(create_df(spark, documents(["q"] * 300))), "rare"
        ).collect()
    assert [len(row.rare) for row in rows] == [2 * len(ORDERS)] * 300


def test_rare_ngrams_extend_table_without_copying():
    grams = 1 << 56 | np.arange(1 << 16)
    rare_grams = pa.array([[{"gram": 2 << 56, "log_odds": 7}], None])
    table = ContextTable(grams, np.full(len(grams), 5))
    tracemalloc.start()
    extended = table.extended(rare_grams)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < grams.nbytes
    assert extended.look_up(np.array([1 << 56, 2 << 56, 3 << 56])).tolist() == [5, 7, 0]


def test_ngram_lookups_are_deduplicated():
    lookup_counts = Counter()

    class SpyContextTable(ContextTable):
        def look_up(self, grams):
            lookup_counts.update(grams.tolist())
            return super().look_up(grams)

    table = SpyContextTable(np.array([1 << 56]), np.array([1]))
    total_bits(
        table,
        warm_up_mixer(table, []),
        pa.array([generate_prose(n) for n in range(40)]),
    )
    assert set(lookup_counts.values()) == {1}


@pytest.mark.parametrize("n_windows", [0, 1, 200_000])
def test_distinct_ngrams_handles_hash_collisions(n_windows):
    windows = np.tile(np.random.default_rng(0).integers(0, 1 << 48, n_windows), 2)
    grams, inverse = distinct_ngrams(windows)
    expected, expected_inverse = np.unique(
        windows | max(ORDERS) << 56, return_inverse=True
    )
    assert np.array_equal(grams, expected) and np.array_equal(inverse, expected_inverse)


def test_scores_are_batch_independent_and_valid_probabilities(model):
    texts = [generate_prose(n, 3 * n) for n in range(40)]
    unbatched_bits = [
        total_bits(model.table, model.start, pa.array([text]))[0].as_py()
        for text in texts
    ]
    assert total_bits(
        model.table, model.start, pa.array(texts)
    ).to_pylist() == pytest.approx(unbatched_bits, rel=1e-5)
    short_texts = pa.array(
        list({a + b for a in ["", *"abcdeklmnot. "] for b in ["", *"abcdeklmnot. "]})
    )
    assert (
        0.5 ** total_bits(model.table, model.start, short_texts).to_numpy()
    ).sum() < 1


def test_mixer_adapts_within_a_text(model):
    passage = generate_prose(3)[::-1][:256]
    single_bits, repeated_bits = total_bits(
        model.table, model.start, pa.array([passage, passage * 20])
    ).to_pylist()
    assert repeated_bits < 0.9 * 20 * single_bits


def test_mixer_warms_up_on_long_texts(spark):
    trained_model = ContextMixingModel.fit(
        create_df(spark, documents([generate_prose(n, 6000) for n in range(3)]))
    )
    short_texts = pa.array([generate_prose(9, 20)])
    untrained_mixer = warm_up_mixer(trained_model.table, [])
    bits, untrained_bits = (
        total_bits(trained_model.table, mixer, short_texts)[0].as_py()
        for mixer in (trained_model.start, untrained_mixer)
    )
    assert bits < untrained_bits


def test_mixer_warms_up_beyond_initial_sample_regardless_of_partitioning(spark):
    single_partition, multi_partition = (
        ContextMixingModel.fit(
            create_df(spark, TRAINING_DOCS).repartition(n), warm_up_texts=0
        ).start
        for n in (1, 5)
    )
    assert single_partition.corrections.any()
    assert np.array_equal(
        single_partition.weights, multi_partition.weights
    ) and np.array_equal(single_partition.corrections, multi_partition.corrections)


def test_empty_training_set_leaves_all_tokens_unknown(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(str(n).encode()) % 10 == 0)
    result = score_likelihood(
        spark, write_corpus(tmp_path, [{"doc_id": held_out_id, "text": "a b"}])
    )
    assert result.drop("score").collect() == [(held_out_id, True, 3, 0, 0, 0.0, 8.0)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert score_likelihood(spark, write_corpus(tmp_path)).collect() == []
