import random
import re

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import EDITS, RULES
from tests.support import (
    assert_same_rows,
    create_df,
    read_table,
    records,
    rule,
    run_reference_query,
    write_tables,
)
from tillecho.lookups.brand_catalogue import default_brand_rules
from tillecho.operators.brands import BrandTagger
from tillecho.operators.rule_edits import apply_rule_edits
from tillecho.plans.lookups import retag_after_rule_edits
from tillecho.plans.records import tag_brand_builtin_catalogue
from tillecho.sinks.lake import VersionedTable


def matching_priorities(text, rules):
    """Return the sorted priorities of the rules that match `text`, checking every term by brute force."""
    boundaries = {
        "substrings": ("", ""),
        "words": (r"(?<!\w)", r"(?!\w)"),
        "word_starts": (r"(?<!\w)", ""),
    }
    return sorted(
        {
            candidate["priority"]
            for candidate in rules
            for kind, (lookbehind, lookahead) in boundaries.items()
            for term in filter(None, candidate[kind] or ())
            if text is not None
            and re.search(
                lookbehind + r"\s*".join(map(re.escape, term.split("~"))) + lookahead,
                text.lower(),
            )
        }
    )


@pytest.mark.parametrize("max_inline_rules", [1000, 0], ids=["inline", "joined"])
@pytest.mark.parametrize("alphabet", ["ab ", "aab_ -~", "aé𝐚1 😀 ~", "a[]^&\\.$+( \n"])
def test_overlapping_terms_match_brute_force_search(spark, alphabet, max_inline_rules):
    rng = random.Random(alphabet)
    texts = [
        "".join(rng.choices(alphabet + "AÉ", k=rng.randrange(30))) for _ in range(300)
    ]

    def sample_terms():
        starts = [
            (rng.choice(texts).lower(), rng.randrange(3))
            for _ in range(rng.randrange(3))
        ]
        return [text[start : start + rng.randrange(1, 11)] for text, start in starts]

    rules = [
        rule(priority, "B", sample_terms(), sample_terms(), sample_terms())
        for priority in rng.sample(range(999), 60)
    ]
    tagger = BrandTagger(create_df(spark, "brand_rules", rules), max_inline_rules)
    df = create_df(spark, "tweets", [{"text": text} for text in [*texts, None]]).select(
        "text"
    )
    expected_matches = [
        (text, matching_priorities(text, rules)) for text in [*texts, None]
    ]
    assert_same_rows(
        tagger.with_matches(df).select("text", "matches.priority"), expected_matches
    )
    expected_top_matches = [
        (text, min(priorities, default=None)) for text, priorities in expected_matches
    ]
    assert_same_rows(tagger(df).select("text", "priority"), expected_top_matches)


def test_builtin_catalogue_preserves_known_quirks(spark):
    cases = {
        "@AppleSupport help": "Apple",
        "xbox or iphone": "Apple",
        "pineapple": "General Tech",
        "firetv  stick": "Amazon",
        "fire tv\nstick": "Amazon",
        "sainsbury's": "Sainsburys",
        "xbox battery": "AT&T",
        "latte": "AT&T",
        "at&t": "Unknown",
        "ticket 4021": "O2",
        "burger": "Unknown",
        "urger": "General Food",
        "@office": "Microsoft",
        "office": "Unknown",
        "ubereats": "Uber Eats",
        "uber eats": "Uber",
        "flight card": "General Transport",
        "flight": "General Airline",
        "filter": "General ISP",
        "parcel": "General Courier",
        "happy": "General Tech",
        "dell_x": "Unknown",
        "édell": "Unknown",
        "x " * 50_000 + "hulu": "Hulu",
        "": "Unknown",
        None: "Unknown",
    }
    tagged = BrandTagger(default_brand_rules(spark))(
        create_df(spark, "tweets", [{"text": text} for text in cases])
    )
    assert_same_rows(tagged.select("text", "brand"), list(cases.items()))


def test_every_builtin_rule_is_reachable(spark):
    rules = default_brand_rules(spark)
    assert dict(rules.groupBy("is_fallback").count().collect()) == {False: 89, True: 5}
    terms = rules.select(
        F.explode(F.concat("substrings", "words", "word_starts")).alias("term")
    )
    texts = terms.select(F.translate("term", "~", " ").alias("text"))
    assert {row.priority for row in BrandTagger(rules)(texts).collect()} == set(
        range(1, 95)
    )


def test_builtin_catalogue_on_stored_tweets(spark, awkward_dir):
    rules = records(default_brand_rules(spark))
    assert_same_rows(
        tag_brand_builtin_catalogue(spark, awkward_dir).select("tweet_id", "priority"),
        [
            (
                row["tweet_id"],
                min(matching_priorities(row["text"], rules), default=None),
            )
            for row in read_table(awkward_dir, "tweets")
        ],
    )


def edited(rules, edits):
    """Return the rules after applying upserts and deletes in `edit_id` order."""
    rules_by_priority = {row["priority"]: row for row in rules}
    for edit in sorted(edits, key=lambda row: row["edit_id"]):
        if edit["edit_kind"] == "drop":
            rules_by_priority.pop(edit["priority"], None)
        elif edit["edit_kind"] == "put" and None not in (
            edit["brand"],
            edit["category"],
        ):
            rules_by_priority[edit["priority"]] = edit
    return list(rules_by_priority.values())


def test_apply_rule_edits_is_idempotent(spark):
    edits = create_df(spark, "brand_rule_edits", EDITS)
    updated_rules = apply_rule_edits(create_df(spark, "brand_rules", RULES), edits)
    assert sorted(row.priority for row in updated_rules.collect()) == [
        -5,
        7,
        10,
        30,
        40,
        50,
        55,
        60,
        90,
    ]
    assert_same_rows(apply_rule_edits(updated_rules, edits), updated_rules)


def test_retagging_matches_full_recompute(spark, data_dir, tmp_path):
    tweets = read_table(data_dir, "tweets")
    updated_rules = edited(
        read_table(data_dir, "brand_rules"), read_table(data_dir, "brand_rule_edits")
    )
    recomputed = run_reference_query(
        write_tables(tmp_path / "edited", tweets=tweets, brand_rules=updated_rules),
        "split_brand_pair",
    )
    old_tags, new_tags = (
        {row["tweet_id"]: (row["brand"], row["category"]) for row in records(tags)}
        for tags in (run_reference_query(data_dir, "split_brand_pair"), recomputed)
    )
    changes = [
        (tweet_id, *old_tags[tweet_id], *new_tags[tweet_id])
        for tweet_id in old_tags
        if old_tags[tweet_id] != new_tags[tweet_id]
    ]
    assert changes
    assert_same_rows(retag_after_rule_edits(spark, data_dir, tmp_path), changes)

    stored = VersionedTable(f"{tmp_path}/tables/tagged_tweets").read(spark)
    assert_same_rows(
        stored.select("tweet_id", "brand", "category"),
        recomputed.drop_columns("brand_info"),
    )
    assert retag_after_rule_edits(spark, data_dir, tmp_path).isEmpty()
