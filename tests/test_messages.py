"""Tests for message encoding and decoding. Payloads are synthetic, and some are intentionally malformed."""

import json
import time

from tests.support import (
    assert_same_rows,
    create_df,
    message,
    read_table,
    records,
    to_sorted_tuples,
)
from tillecho.feeds import SALES, TWEETS
from tillecho.operators.messages import decode
from tillecho.plans.loading import replay_tweet_history
from tillecho.plans.records import encode_messages


def messages(spark, payloads):
    return create_df(
        spark,
        "tweet_messages",
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def decoded(spark, feed, field_name, payloads, column=None):
    df = decode(messages(spark, payloads), feed, [field_name]).orderBy("msg_offset")
    return [row[0] for row in df.select(column or field_name).collect()]


def assert_parsed_values(spark, feed, field_name, cases):
    key = feed.pick(field_name)[0].key
    results = decoded(
        spark,
        feed,
        field_name,
        [f'{{"{key}": {raw_value}, "other": NaN}}' for raw_value in cases],
    )
    assert dict(zip(cases, results)) == cases


def test_decodes_string_fields(spark):
    cases = {
        '" a\\n\\"b\\" \\ud83d\\ude00"': ' a\n"b" 😀',
        '""': "",
        "7": "7",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "7000049842.0": "7000049842.0",
        "1.50": "1.50",
        "-0": "-0",
        "1e400": "1e400",
        '12000000.0, "meta": {"text": 1}': "12000000.0",
        '{"a" : [1.50, true]}': '{"a":[1.50,true]}',
        '"1.50"': "1.50",
        "true": "true",
        "[1,2]": "[1,2]",
        "null": None,
        "NaN": None,
        '"NaN"': "NaN",
        '"\\"NaN\\""': '"NaN"',
        '"x\\": NaN, "': 'x": NaN, ',
        '"NaN} \\\\"': "NaN} \\",
    }
    assert_parsed_values(spark, TWEETS, "text", cases)


def test_decodes_numeric_fields(spark):
    invalid = dict.fromkeys(
        ['"1"', '"NaN"', '"Infinity"', "true", "[1]", '{"a":1}', "null", "NaN"]
    )
    assert_parsed_values(
        spark,
        SALES,
        "sales",
        {"1": 1.0, "-2.5e2": -250.0, "0.123456789": 0.123456789, **invalid},
    )
    assert_parsed_values(
        spark,
        SALES,
        "quantity",
        {"-3": -3, "2.0": None, "2e0": None, "2147483648": None, **invalid},
    )
    assert_parsed_values(
        spark,
        SALES,
        "row_id",
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "5.0": None, **invalid},
    )
    id_cases = {
        "12": "12",
        "12.0": "12",
        "1.2e1": "12",
        "12.5": None,
        "1234567890123456789.0": "1234567890123456789",
    }
    assert_parsed_values(
        spark, TWEETS, "in_response_to_tweet_id", {**id_cases, **invalid}
    )


def test_decodes_boolean_fields(spark):
    assert_parsed_values(
        spark,
        TWEETS,
        "inbound",
        {"true": True, "false": False, '"true"': None, "1": None, "NaN": None},
    )


def test_decode_uses_last_matching_top_level_key(spark):
    cases = {
        '{"Sales": 1, "Sales": 2}': 2.0,
        '{"Sales": 1, "Sales": "2"}': None,
        '{"Sales": 1, "Sales": NaN}': None,
        '{"Sales": 1, "Sales": {"a": 1, "a": 2}}': None,
        '{"Sales": {"a": {"b": 1, "b": 2}, "Sales": 7}, "Sales": 4}': 4.0,
        '{"SALES": 1}': None,
        '{"meta": {"Sales": 1}}': None,
        '{"S\\u0061les": 1}': 1.0,
        ' \n{ "x" : [NaN ] ,\t"Sales"\n:3}\r\n': 3.0,
    }
    assert decoded(spark, SALES, "sales", cases) == list(cases.values())


def test_well_formed_requires_single_complete_json_object(spark):
    valid = '{"text": "a", "meta": {"k": [1]}}'
    malformed = [
        None,
        b"\xff\xfe",
        b'{"text": "\xff"}',
        "null",
        "7",
        '"text"',
        "{'text': 'a'}",
        '{"text": "a",}',
    ]
    malformed += [
        f"[{valid}]",
        f"{valid}]",
        f"{valid} junk",
        valid * 2,
        f"{valid},{valid}",
        '{"text": "a", "n": nan}',
    ]
    malformed += [
        f"{valid},null] junk",
        valid + ",{}]",
        f'{valid},"k":1',
        "{1: 2}",
        '{"text": 01}',
        '{"text": "\\x"}',
    ]
    malformed += [valid[:end] for end in range(len(valid))]
    assert decoded(spark, TWEETS, "text", [valid, "{}", *malformed], "well_formed") == [
        True
    ] * 2 + [False] * len(malformed)
    assert set(decoded(spark, TWEETS, "text", malformed)) == {None}


def test_decodes_long_text_without_truncation(spark):
    text = 'a "quoted" \\ line\n' * 50_000
    assert decoded(
        spark, TWEETS, "text", [{"inbound": float("nan"), "text": text}]
    ) == [text]


def test_decodes_repeated_nan_tokens_in_linear_time(spark):
    text = "NaN, " * 200_000
    start_time = time.monotonic()
    assert decoded(
        spark, TWEETS, "text", [{"text": text, "more": [float("nan")] * 100_000}]
    ) == [text]
    assert time.monotonic() - start_time < 30


def test_replayed_tweets_round_trip(spark, data_dir):
    tweets = read_table(data_dir, "tweets")
    replayed_df = replay_tweet_history(spark, data_dir)
    assert_same_rows(
        replayed_df.drop("payload"),
        [
            (str(row["tweet_id"]), row["inbound"], row["created_at"], row["text"])
            for row in tweets
        ],
    )
    payloads = [
        sorted(json.loads(row["payload"]).items()) for row in records(replayed_df)
    ]
    assert to_sorted_tuples(payloads) == to_sorted_tuples(
        [sorted(row.items()) for row in tweets]
    )


def test_encoded_sales_use_header_names_and_preserve_nulls(spark, data_dir):
    payloads = [
        json.loads(row["payload"]) for row in records(encode_messages(spark, data_dir))
    ]
    assert {tuple(record) for record in payloads} == {
        tuple(field.key for field in SALES.fields)
    }
    source_rows = json.loads(
        json.dumps(read_table(data_dir, "order_lines"), default=float)
    )
    assert_same_rows(
        [tuple(record.values()) for record in payloads],
        [tuple(row.values()) for row in source_rows],
    )
