import os
import struct
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import regex
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.bpe import DEFAULT_VOCABULARY, Tokenizer
from tillecho.llm.kernels.merge_tree import GAP, MergeTable
from tillecho.llm.queries import encode_and_decode

TEXTS = [
    "It's 'll I'M we've  \n\n  x 12345 ½ e\u0301 \u00a0\u3000 ",
    "a <|endoftext|><|endoftext|> b  <|endoftext| <|endoftext|>",
    *("=" * n for n in (2, 127, 128, 129, 1000)),
    "漢字かな" * 500,
]
MERGE_RULES = [
    (0, 0, 2),
    (1, 0, 3),
    (0, 1, 4),
    (2, 2, 5),
    (3, 1, 6),
    (2, 4, 7),
    (5, 3, 8),
    (1, 1, 9),
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )


def reference_merge(symbols):
    ranks = {rule[:2]: rank for rank, rule in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], MERGE_RULES[rank][2], *symbols[pos + 2 :]]
    return symbols


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=20), max_size=6),
    st.sampled_from([1, 9]),
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, repeats):
    pieces = [piece * repeats for piece in pieces]
    merged = MergeTable(np.array(MERGE_RULES)).apply(
        np.array(sum(pieces, []), int), np.array([len(p) for p in pieces], int)
    )
    assert merged[merged != GAP].tolist() == [
        token for piece in pieces for token in reference_merge(piece)
    ]


def test_encode_and_decode_match_reference_tokenizer(
    spark, library, sample_dir, tmp_path
):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(list("  \n\t'stlrevdm1é.😀"), 40)) for _ in range(300)
    ]
    rows = make_edge_case_documents(TEXTS + random_texts) + read_table(
        sample_dir, "documents"
    )
    expected = []
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_same_rows(encode_and_decode(spark, write_corpus(tmp_path, rows)), expected)


def test_new_unicode_letters_and_whitespace_match_reference_tokenizer(spark, library):
    characters = regex.findall(
        r"[\p{L}\p{N}\p{Z}\p{Cc}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    edge_case_chars = [
        character
        for character in characters
        if unicodedata.category(character)[0] in "CZ"
    ]
    texts = [
        f"{character}'s 1{character}'t a {character} b" for character in edge_case_chars
    ]
    encoded_df = (
        create_df(spark, documents(texts)).coalesce(1).select(Tokenizer().encode())
    )
    assert [ids for (ids,) in encoded_df.collect()] == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_round_trips_text_and_tolerates_invalid_input(spark, library):
    tokenizer = Tokenizer()
    docs = (
        with_conflicting_columns(create_df(spark, documents(TEXTS)))
        .coalesce(1)
        .withColumn("token_ids", tokenizer.encode())
    )
    assert [text for (text,) in docs.select(tokenizer.decode()).collect()] == TEXTS

    truncated_ids = library.encode("a😀").ids[:-1]
    invalid_ids_df = (
        spark.sql(f"VALUES (array{(*truncated_ids, 99999, -1)}), (array(null)), (null)")
        .toDF("token_ids")
        .coalesce(1)
    )
    assert [
        text for (text,) in invalid_ids_df.select(tokenizer.decode()).collect()
    ] == [library.decode(truncated_ids), "", ""]

    invalid_utf8_df = with_conflicting_columns(spark.range(1)).withColumn(
        "text", F.unhex(F.lit("61FF")).cast("string")
    )
    assert tokenizer.with_round_trip(invalid_utf8_df).select(
        "decoded", "n_tokens"
    ).collect() == [("a\ufffd", 2)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Tokenizer(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert encode_and_decode(spark, write_corpus(tmp_path)).collect() == []
