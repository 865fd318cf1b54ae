"""Property-based tests. Inputs are synthetic, and some are intentionally malformed."""

import csv
import io
import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.awkward_data import RULES
from tests.plain_csv import parse
from tests.support import LEXICON, NAMES, assert_same_rows, create_df, message, records
from tillecho.feeds import SALES, TWEETS
from tillecho.operators.brands import BrandTagger
from tillecho.operators.csv_records import SCHEMA_DRIFT_COLUMNS, parse_files
from tillecho.operators.facts import build_sales_facts, tweet_facts
from tillecho.operators.messages import decode, encode
from tillecho.operators.sentiment import SentimentScorer

# Each example runs a Spark job, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

SPECIAL_TOKENS = [
    *'"",\n\r \t\\#\'}]:1é😀\x85\u2028\ufeff',
    "\r\n",
    "NaN",
    "null",
    "1.0E7",
]
WORDS = [entry["word"] + " " for entry in LEXICON] + ["acme", "bolt", "émile", "parcel"]
random_generators = st.randoms(use_true_random=True)


def text(rng, tokens=SPECIAL_TOKENS):
    return "".join(rng.choices(tokens, k=rng.randrange(8)))


@few_large_examples
@given(random_generators)
def test_parses_python_csv_writer_output(spark, rng):
    def generate_csv():
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(field.key for field in TWEETS.fields)
        writer.writerows(
            [n, text(rng), "true", text(rng), text(rng), text(rng)][: rng.randint(2, 6)]
            for n in range(9)
        )
        return buffer.getvalue().encode()

    files = [{"file_id": n, "content": generate_csv()} for n in range(100)]
    expected = [
        (file["file_id"], *row.values())
        for file in files
        for row in parse(file["content"], TWEETS)
    ]
    parsed_df = parse_files(create_df(spark, "tweet_files", files), TWEETS, "file_id")
    assert_same_rows(parsed_df.drop(*SCHEMA_DRIFT_COLUMNS), expected)


@few_large_examples
@given(random_generators)
def test_encode_decode_round_trip(spark, rng):
    tokens = [*SPECIAL_TOKENS, "\0", "\uffff"]
    tweets = [
        {"tweet_id": rng.getrandbits(63), "text": rng.choice([text(rng, tokens), None])}
        for _ in range(1000)
    ]
    decoded_df = decode(encode(create_df(spark, "tweets", tweets), TWEETS), TWEETS)
    assert_same_rows(
        decoded_df.select("tweet_id", "text"),
        [(str(row["tweet_id"]), row["text"]) for row in tweets],
    )


@few_large_examples
@given(random_generators)
def test_corrupt_messages_produce_facts_without_affecting_valid_rows(spark, rng):
    valid_payload = json.dumps(
        {"Customer Name": "Maria Lopez", "Order Date": "3/6/2024", "Sales": 1.5}
    ).encode()

    def corrupt_payload():
        start = rng.randrange(len(valid_payload))
        return (
            valid_payload[:start]
            + rng.choice([rng.randbytes(2), text(rng).encode()])
            + valid_payload[start + rng.randrange(4) :]
        )

    messages_df = create_df(
        spark,
        "order_messages",
        [
            message(n, corrupt_payload() if n % 2 else valid_payload)
            for n in range(1000)
        ],
    )
    facts = records(
        build_sales_facts(
            decode(messages_df, SALES),
            create_df(spark, "first_names", NAMES),
            keep=["msg_offset"],
        )
    )
    assert sorted(row["msg_offset"] for row in facts) == list(range(1000))
    assert {row["gender_predicted"] for row in facts} == {"Female", "Unknown"}
    assert {
        (row["sales"], row["gender_predicted"])
        for row in facts
        if row["msg_offset"] % 2 == 0
    } == {(1.5, "Female")}


@few_large_examples
@given(random_generators)
def test_every_text_gets_bounded_score_and_tag_regardless_of_case(spark, rng):
    texts = [text(rng, SPECIAL_TOKENS + WORDS * 2) for _ in range(500)]
    tweets = [
        {"tweet_id": n, "inbound": True, "text": t}
        for n, original in enumerate(texts)
        for t in (original, original.upper())
    ]
    scorer = SentimentScorer(create_df(spark, "sentiment_lexicon", LEXICON))
    facts_df = tweet_facts(
        create_df(spark, "tweets", tweets),
        scorer,
        BrandTagger(create_df(spark, "brand_rules", RULES)),
    )
    results = (
        facts_df.select(
            "tweet_id", "sentiment_score", "sentiment_label", "brand", "category"
        )
        .distinct()
        .collect()
    )
    assert len(results) == len(texts)
    assert all(None not in row and -1 <= row.sentiment_score <= 1 for row in results)


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def reference_parse_payload(payload):
    try:
        record = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=lambda _: None,
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return False, None, None
    state = record.get("State")
    sales = record.get("Sales")
    state = state if state is None or isinstance(state, str) else json.dumps(state)
    return (
        True,
        normalize_state(state),
        (
            float(sales)
            if isinstance(sales, RawJsonNumber) and abs(float(sales)) < 1e308
            else None
        ),
    )


def normalize_state(state):
    """Normalize a state value for comparison.

    Nested JSON is reduced to its opening bracket because whitespace can vary.
    Lone surrogates are replaced because UTF-8 cannot encode them.
    """
    return state and (state[0] if state[0] in "[{" else state.encode(errors="replace"))


@few_large_examples
@given(random_generators)
def test_decode_matches_python_json_on_nested_reordered_and_malformed_payloads(
    spark, rng
):
    def generate_value(depth):
        if depth and rng.random() < 0.3:
            return rng.choice(
                [
                    generate_object(depth - 1),
                    f"[{generate_value(depth - 1)} ,{generate_value(depth - 1)}]",
                ]
            )
        return rng.choice(
            [json.dumps(text(rng))] * 3
            + ["NaN", "null", "true", "-0", "7", "12000000.0", "1.5E+3"]
        )

    def generate_object(depth):
        keys = rng.choices(["State", "Sales", "other"], k=rng.randrange(5))
        return "{" + ", ".join(f'"{key}":{generate_value(depth)}' for key in keys) + "}"

    def generate_payload():
        original = generate_object(3)
        position = rng.randrange(len(original) + 1)
        return rng.choice(
            [
                original,
                original[:position]
                + rng.choice([*SPECIAL_TOKENS, "", *"{[."])
                + original[position + rng.randrange(3) :],
            ]
        )

    payloads = [generate_payload() for _ in range(4000)]
    messages_df = create_df(
        spark,
        "order_messages",
        [message(*indexed_payload) for indexed_payload in enumerate(payloads)],
    )
    for row in records(decode(messages_df, SALES, ["state", "sales"])):
        payload = payloads[row["msg_offset"]]
        assert (
            row["well_formed"],
            normalize_state(row["state"]),
            row["sales"],
        ) == reference_parse_payload(payload), payload
