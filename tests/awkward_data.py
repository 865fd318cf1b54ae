"""Small edge-case tables covering nulls, duplicates, ties, cycles, hot keys and malformed messages.

All people, brands and tweets are synthetic test data, and the corruption is intentional.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

from tests.support import (
    LEXICON,
    NAMES,
    NOON,
    message,
    order_line,
    rule,
    tweet,
    write_tables,
)
from tillecho.feeds import SALES, TWEETS

RULES = [
    rule(-5, "Anything", ["parcel"], category="Post", is_fallback=True),
    rule(10, "Acme", ["acmehelp"], ["acme", "road~runner"]),
    rule(20, "Bolt", ["bolt", None, ""], None, ["zap"], category="Power"),
    rule(30, "Acme", [], ["anvil"], category="Tools"),
    rule(40, "Émile & Co", ["e+c"], ["émile", "e&c"]),
    rule(50, "Hidden", ["bolted"]),
    rule(55, "Unknown", ["mystery"]),
    rule(60, "Dead", ["neverwritten"]),
    rule(90, "Other", ["app"], category="Tech", is_fallback=True),
]

EDITS = [
    {"edit_id": 1, "edit_kind": "drop", "priority": 20},
    {"edit_id": 2, "edit_kind": "put", **rule(20, None, ["bolt"])},
    {"edit_id": 3, "edit_kind": "put", **rule(5, "Early", ["anvil"])},
    {"edit_id": 4, "edit_kind": "drop", "priority": 5},
    {
        "edit_id": 5,
        "edit_kind": "put",
        **rule(7, "Acme", ["acmehelp"], is_fallback=None),
    },
    {"edit_id": 6, "edit_kind": "rename", **rule(10, "Ignored", ["acme"])},
    {"edit_id": 7, "edit_kind": "put", **rule(90, "Other", ["app"], category="tech")},
    {"edit_id": 8, "edit_kind": "drop", "priority": 999},
]

_WORDS = (
    "bad bad awful AWFUL! good great meh very very slightly not isn't isn’t the refund queue it 😡 注文 \n \" , \\ "
    "@AcmeHelp acme acme_x ACME roadrunner road runner bolt bolted zapped unzap anvil Émile e&c e+c parcel "
    "happy mystery @123 @1st @New_Shop a@b @ NaN"
).split(" ")
_CUSTOMERS = ["Counter Sale"] * 8 + [
    *[
        "Maria Lopez",
        "maria lopez",
        " Maria Lopez",
        "Kelly Ng",
        "David, Jr",
        "Chris",
        "Casey Moore",
        "Dr. Vel",
    ],
    *["Zoë Park", "Anna-Maria Diaz", "DAVID X", "123 Ltd", "😀 A", "Ａ B", "", None],
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xfe\xfa\x01",
    b"ping",
    b"[1, 2]",
    b"null",
    b"{}",
    b'{"Sales": 1} junk',
    b"{'a': 1}",
]


def generate_edge_case_tables():
    rng = random.Random(7)
    tweets = _generate_tweets(rng)
    lines = _generate_order_lines(rng)
    sales_records = [
        {field.key: line.get(field.name) for field in SALES.fields} for line in lines
    ]
    verdicts = ["Positive", "Negative", "Neutral", "negative", None]
    return {
        "tweets": tweets + [tweets[3]] * 500 + rng.sample(tweets, 50),
        "order_lines": lines + rng.sample(lines, 50),
        "tweet_messages": _messages(
            rng,
            tweets + [tweets[3]] * 200 + [{**t, "text": "edited"} for t in tweets[::9]],
        ),
        "order_messages": _messages(rng, sales_records + [sales_records[0]] * 200),
        "tweet_files": _files(rng, tweets, TWEETS),
        "order_files": _files(rng, sales_records, SALES),
        "tweet_labels": [
            {
                "tweet_id": rng.randrange(1300),
                "verdict": rng.choice(verdicts),
                "held_out": rng.random() < 0.3,
            }
            for _ in range(200)
        ],
        "brand_rules": RULES,
        "brand_rule_edits": EDITS,
        "first_names": NAMES,
        "sentiment_lexicon": LEXICON,
    }


def write_edge_case_tables(output_dir):
    return write_tables(output_dir, **generate_edge_case_tables())


def _generate_tweets(rng):
    # Tweet 3 is a hot key with a third of the replies; 20 to 24 form or lead into cycles; 100 to 250 are one long chain.
    parents = {
        3: None,
        20: 20,
        21: 22,
        22: 23,
        23: 21,
        24: 21,
        **{i: i + 1 for i in range(100, 250)},
    }
    tweets, times = [], {}
    for i in range(1200):
        parent = parents.get(i, rng.choice([3, 3, None, 5000, i - 1, i - 2]))
        random_time = rng.randrange(60) * 86400 + rng.randrange(12) * 900
        times[i] = (
            times[parent] + rng.choice([-1, 0, 1800, 1801, 3600, 3601])
            if parent in times and i % 3
            else random_time
        )
        words = rng.choices(
            _WORDS[:14] if 100 <= i < 240 else _WORDS, k=rng.randrange(7)
        )
        inbound = rng.choice([True] * 7 + [False] * 3 + [None])
        author = rng.choice(
            ["1", "1", "2", "3", "", None]
            if inbound
            else ["AcmeHelp", "acmehelp", "BoltDesk", None]
        )
        row = tweet(
            i,
            rng.choice([" ".join(words)] * 20 + [None]),
            times[i],
            parent,
            author,
            inbound,
        )
        created_at = row["created_at"]
        row["created_at"] = rng.choice(
            [created_at] * 20
            + [created_at.replace("+0000", "-1245"), created_at + " ", "", None]
        )
        tweets.append(row)
    tweets[3] = tweet(3, "@AcmeHelp awful bolt refund", times[3])
    return tweets


def _generate_order_lines(rng):
    lines = []
    for row_id in sorted(rng.sample(range(-50, 900), 700)) + [70_000, 2**40, 2**62]:
        line = order_line(
            row_id,
            rng.choice([*range(-5, 20), *range(23, 50), 100, -4000]),
            rng.choice([None, 0, 10, 10, -10, rng.uniform(1, 500)]),
            order_id=rng.choice(["BIG", None, f"O-{rng.randrange(100)}"]),
            customer_name=rng.choice(_CUSTOMERS),
            state=rng.choice(["Ohio", "Ohio", "Ohio ", "OHIO", "", None]),
            category=rng.choice(["Desks", "Desks ", "DESKS", None]),
            sub_category=rng.choice(["Pens", "pens", "Lamps", "", None]),
            product_name=rng.choice(
                ['24" wide, €5 off', "café™\nedition", " x ", "back\\slash", None]
            ),
            quantity=rng.choice([None, -1, 2, 2**31 - 1]),
            discount=rng.choice(
                [None, *map(Decimal, ["0", "0.2", "0.2001", "0.5", "1", "1.5", "-0.1"])]
            ),
            profit=rng.choice([None, *map(Decimal, ["0", "-3.25", "7.5"])]),
        )
        line["order_date"] = rng.choice(
            [line["order_date"]] * 20 + ["03/06/2024", "2/30/2024", "3/6/24", "", None]
        )
        lines.append(line)
    return lines + [order_line(1000, 1, None, sub_category="Unsold")]


def _messages(rng, records):
    payloads = list(_MALFORMED_PAYLOADS)
    for record in records:
        record = {
            key: rng.choice([float("nan"), None]) if value is None else value
            for key, value in record.items()
        }
        if isinstance(record.get("in_response_to_tweet_id"), int):
            record["in_response_to_tweet_id"] += rng.choice([0, 0.0, 0.0, 0.0, 0.5])
        if rng.random() < 0.15:
            key = rng.choice(list(record))
            record[rng.choice([key, key, key.upper()])] = rng.choice(
                [str(record[key]), "NaN", 2.0, 1, True, [1]]
            )
        text = json.dumps(record, default=float, ensure_ascii=rng.random() < 0.5)
        duplicate_key_json = (
            text[:-1]
            + ', "Sales": "1.5", "inbound": false, "meta": {"text": NaN, "Row ID": 1}}'
        )
        payloads.append(
            rng.choice([text] * 30 + [text[: len(text) // 2], duplicate_key_json])
        )
    rng.shuffle(payloads)
    return [
        message(
            offset * 3,
            payload,
            NOON + dt.timedelta(days=rng.randrange(5), seconds=rng.uniform(0, 86400)),
        )
        for offset, payload in enumerate(payloads)
    ]


def _files(rng, records, feed):
    contents = [b""]
    for start, stop in [
        (0, 0),
        (0, 400),
        (400, 410),
        (400, 410),
        (410, 600),
        (600, len(records)),
    ]:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow([field.key for field in feed.fields])
        for record in records[start:stop]:
            cells = [record[field.key] for field in feed.fields]
            malformed_variants = [
                [cells[:3]],
                [cells + ["surplus"]],
                [[], ["two"] + cells[1:]],
            ]
            writer.writerows(rng.choice([[cells]] * 12 + malformed_variants))
        content = buffer.getvalue().encode(feed.encoding, "replace")
        contents.append(rng.choice([content, content.rstrip(b"\r\n")]))
    return [
        {
            "file_id": i,
            "file_name": f"{feed.name}.csv",
            "landed_at": NOON - dt.timedelta(days=30 * i),
            "content": data,
        }
        for i, data in enumerate(contents)
    ]
