"""Helpers for building small test tables and comparing results."""

import datetime as dt
import json
import math
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillecho.sources.tables import SCHEMAS
from tillecho.specs import load_sql_specs

NOON = dt.datetime(2024, 3, 6, 12, tzinfo=dt.timezone.utc)

LEXICON = [
    {"word": word, "kind": kind, "weight": weight}
    for word, kind, weight in [
        ("good", "polar", 60),
        ("great", "polar", 80),
        ("bad", "polar", -60),
        ("awful", "polar", -100),
        ("meh", "polar", 0),
        ("very", "intensifier", 150),
        ("slightly", "intensifier", 50),
        ("not", "negator", -50),
        ("isn't", "negator", -50),
    ]
]

NAMES = [
    {"first_name": name, "name_class": name_class}
    for name, name_class in [
        ("Maria", "female"),
        ("Kelly", "mostly_female"),
        ("David", "male"),
        ("Chris", "mostly_male"),
        ("Casey", "ambiguous"),
        ("Zoë", "female"),
    ]
]


def rule(
    priority,
    brand,
    substrings=None,
    words=None,
    word_starts=None,
    category="Shops",
    is_fallback=False,
):
    return {
        "priority": priority,
        "brand": brand,
        "category": category,
        "substrings": substrings,
        "words": words,
        "word_starts": word_starts,
        "is_fallback": is_fallback,
    }


def tweet(tweet_id, text="", seconds=0, parent=None, author="1", inbound=True):
    """Build a tweet record created `seconds` seconds after NOON."""
    return {
        "tweet_id": tweet_id,
        "author_id": author,
        "inbound": inbound,
        "created_at": (NOON + dt.timedelta(seconds=seconds)).strftime(
            "%a %b %d %H:%M:%S +0000 %Y"
        ),
        "text": text,
        "in_response_to_tweet_id": parent,
    }


def order_line(row_id, day_offset, sales, **extra_fields):
    """Build an order line record dated `day_offset` days after NOON."""
    date = NOON + dt.timedelta(days=day_offset)
    amount = None if sales is None else Decimal(f"{sales:.4f}")
    return {
        "row_id": row_id,
        "order_date": f"{date.month}/{date.day}/{date.year}",
        "sales": amount,
        **extra_fields,
    }


def message(offset, payload, sent_at=NOON):
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return {"msg_offset": offset, "sent_at": sent_at, "payload": payload}


@cache
def arrow_schema(name):
    columns = (
        SCHEMAS[name]
        .replace("array<string>", "string[]")
        .replace("timestamp", "timestamptz")
    )
    return (
        duckdb.connect()
        .sql(f"CREATE TABLE t ({columns}); FROM t")
        .to_arrow_table()
        .schema
    )


def write_part_file(folder, name, rows, part="0"):
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(name)),
        path / f"part-{part}.parquet",
    )


def write_tables(folder, **tables):
    """Write the given tables to `folder` as Parquet and return its path. All other tables are written empty."""
    for name in SCHEMAS:
        write_part_file(folder, name, tables.get(name, ()))
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, name, rows):
    """Create a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(name)))


def query_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run the named SQL spec in DuckDB and return the result as an Arrow table."""
    return query_sql(data_dir, load_sql_specs()[name])


def records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps normalized to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result):
    """Return the rows as tuples in a deterministic order."""
    rows = (
        result
        if isinstance(result, list)
        else [tuple(row.values()) for row in records(result)]
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
