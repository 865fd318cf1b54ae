import itertools
import random

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillecho.llm.spot_signatures import COMMON_WORDS, SpotSigs


def variant(seed):
    rng = random.Random(seed)
    tokens = generate_prose(seed % 5, 200).split()[: rng.randint(140, 200)]
    return (
        " ".join(token for token in tokens if rng.random() > 0.01)
        + " All of the rights are with the owner."
    )


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{n}" for n in range(n_words))


MENUS = ["home | shop | cart", "home | shop | help", "the"]
GAPS = [
    f"{make_numbered_words('x', n)} of the {make_numbered_words('y', n)} and {make_numbered_words('z', 49 - n)}"
    for n in (0, 24, 25, 49)
]
ROWS = make_edge_case_documents(
    [*map(variant, range(60)), variant(3).upper(), *MENUS, *GAPS]
)


def reference_signatures(text, chain_length=2, distance=1):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(start):
        content_words = (
            tokens[i]
            for i in range(start, len(tokens))
            if tokens[i] not in COMMON_WORDS
        )
        return tuple(
            itertools.islice(
                content_words, distance - 1, chain_length * distance, distance
            )
        )

    anchored = {
        (token, *build_chain(i))
        for i, token in enumerate(tokens)
        if token in COMMON_WORDS
    }
    runs = itertools.groupby(
        range(len(tokens)), key=lambda i: tokens[i] in COMMON_WORDS
    )
    gaps = [list(run) for is_stopword, run in runs if not is_stopword]
    starts = [gap[0] for gap in gaps[:1]] + [
        i for gap in gaps if len(gap) > 24 or not anchored for i in gap
    ]
    return frozenset(anchored | set(map(build_chain, starts)))


def jaccard(a, b, min_size_ratio=0.0):
    if a == b:
        return 1.0
    return (
        len(a & b) / len(a | b)
        if min(len(a), len(b)) / max(len(a), len(b)) >= min_size_ratio
        else 0.0
    )


@pytest.mark.parametrize("chain_length, distance", [(2, 1), (3, 2)])
def test_similarity_matches_reference_jaccard(spark, chain_length, distance):
    docs = with_conflicting_columns(create_df(spark, ROWS)).withColumns(
        {"other": F.lit(variant(5)), "none": F.lit(None)}
    )
    result = SpotSigs(COMMON_WORDS, chain_length, distance).compare(
        docs, {"other": "other", "none": "none"}, floor=0.8
    )
    other_signatures = reference_signatures(variant(5), chain_length, distance)
    doc_signatures = [
        (row["doc_id"], reference_signatures(row["text"], chain_length, distance))
        for row in ROWS
    ]
    assert_same_rows(
        result.select("doc_id", F.size("signatures"), "near_other", "near_none"),
        [
            (
                doc_id,
                len(signatures),
                jaccard(signatures, other_signatures, 0.8),
                float(not signatures),
            )
            for doc_id, signatures in doc_signatures
        ],
    )


def test_shared_footer_does_not_dominate_body_without_stopwords(spark):
    body = make_numbered_words("слово", 200)
    other_body = (
        make_numbered_words("слово", 5) + " " + make_numbered_words("λέξη", 200)
    )
    footer = " Back to top"
    texts = {"text": body + footer, "bare": body, "other": other_body + footer}
    df = spark.range(1).withColumns({name: F.lit(text) for name, text in texts.items()})
    result = SpotSigs().compare(df, {"bare": "bare", "other": "other"}).first()
    assert result.near_bare > 0.95 and result.near_other < 0.05


def test_menu_within_prose_does_not_change_signatures(spark):
    texts = [
        f"the old mill stood {menu} by the quiet river"
        for menu in ("", make_numbered_words("link", 20))
    ]
    without_menu, with_menu = (
        spark.range(1)
        .select(*(SpotSigs().signatures(F.lit(text)) for text in texts))
        .first()
    )
    assert without_menu == with_menu


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_groups_and_edges_match_brute_force_comparison(spark, threshold):
    doc_signatures = [
        (row["doc_id"], reference_signatures(row["text"])) for row in ROWS
    ]
    group_ids = {
        signatures: min(
            doc_id
            for doc_id, other_signatures in doc_signatures
            if other_signatures == signatures and doc_id is not None
        )
        for _, signatures in doc_signatures
    }
    pairs = [
        (*sorted([group_ids[a], group_ids[b]]), jaccard(a, b))
        for a, b in itertools.combinations(group_ids, 2)
    ]
    members, edges = SpotSigs().match(
        with_conflicting_columns(create_df(spark, ROWS)), threshold
    )
    assert_same_rows(
        members,
        [(doc_id, group_ids[signatures]) for doc_id, signatures in doc_signatures],
    )
    assert_same_rows(edges, [pair for pair in pairs if pair[2] >= threshold])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [])
    members, edges = SpotSigs().match(empty_df)
    assert (
        members.collect()
        == edges.collect()
        == SpotSigs().compare(empty_df, {"same": "text"}).collect()
        == []
    )
