import random
import re

import pyarrow as pa

from tests.llm.corpus import (
    PAGE_SCHEMA,
    create_df,
    lower_ascii,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table
from tillecho.llm.queries import URL_RULES, judge_urls
from tillecho.llm.url_filter import with_url_verdicts

RULE_SCHEMA = pa.schema(dict.fromkeys(["host", "path", "verdict"], pa.string()))

URLS = [
    *(
        None,
        "",
        "example.com/en/1",
        "://",
        "http://com",
        "http://com/",
        "http://a.com?x=/en/",
        "http://a.com#/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/",
        "http://www.example.com/EN/",
        "http://myexample.com/en/",
        "x://É.net/fr/\n😀",
    ),
    *(
        "http://example.com.org/en/",
        "http://example.com:80/en/",
        "http://example.com./en/",
        "http://.net/es/",
    ),
    *(
        "http://a.www.example.com/en/x?u=http://b.net/fr/",
        "http://example.com/en",
        "http://a.net/es/" + "x" * 50_000,
    ),
]


def reference_verdict(page, rules):
    host, path = re.match(
        "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    valid_rules = [
        (lower_ascii(r["host"]), r["path"] or "", r["verdict"])
        for r in rules
        if r["host"] and r["verdict"]
    ]
    host_matches = [rule for rule in valid_rules if f".{host}".endswith(f".{rule[0]}")]
    candidates = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in host_matches
        if path.startswith(p)
    ]
    *_, verdict, rule = max(candidates, default=("allow", None))
    return page["page_id"], host, path, rule, verdict


def test_verdicts_match_brute_force_comparison(spark, sample_dir, tmp_path):
    pages = [
        {"page_id": n % 5 or None, "url": url} for n, url in enumerate(URLS)
    ] * 2 + read_table(sample_dir, "pages")
    result = judge_urls(spark, write_corpus(tmp_path, pages=pages))
    assert result.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert_same_rows(result, [reference_verdict(page, URL_RULES) for page in pages])


def test_many_nested_and_conflicting_rules_with_host_skew(spark):
    rng = random.Random(2)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "B", "a-b"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("x/\U0010ffff", k=rng.randint(0, 5)))

    rules = [
        {
            "host": generate_host(),
            "path": generate_path(),
            "verdict": rng.choice(["allow", "block"]),
        }
        for _ in range(400)
    ]
    rules += [
        {"host": "ab.a", "path": None, "verdict": "block"},
        dict.fromkeys(RULE_SCHEMA.names),
    ]
    pages = [
        {
            "page_id": n,
            "url": (
                f"http://{generate_host()}{generate_path()}"
                if n % 3
                else "http://a.a/x"
            ),
        }
        for n in range(900)
    ]
    result = with_url_verdicts(
        with_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA)),
        create_df(spark, rules, RULE_SCHEMA),
    )
    expected = [reference_verdict(page, rules) for page in pages]
    assert_same_rows(
        result.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_uses_default_verdict_without_rules(spark):
    pages = with_conflicting_columns(
        create_df(spark, [{"url": "http://a.com/"}], PAGE_SCHEMA)
    )
    result = with_url_verdicts(
        pages, create_df(spark, [], RULE_SCHEMA), default="block"
    )
    assert result.select("rule", "verdict", "_row").collect() == [(None, "block", "?")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert judge_urls(spark, write_corpus(tmp_path)).collect() == []
