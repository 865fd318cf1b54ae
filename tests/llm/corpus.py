"""Helpers for small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

_SYLLABLES = "ka lo mi ren tas vu pé dor sil nu ba gro".split()
_CONFLICTING_COLUMNS = """_fields _row _salt _head _tail _group _plan _id _winner _redacted row key size range count group
    fingerprint score kept n_words n_tokens secrets personal_data signatures token_ids host verdict TARGET a.b"""


def generate_prose(seed, n_words=120):
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]).capitalize() + "."
        for start in range(0, n_words, 20)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Ünï\u00a0çode İ 😀 \u2028 \x85 \x1c 漢字\x00 nul\r\nend ",
    "x" * 20_000,
    generate_prose(0, 30_000),
]


def documents(texts, sources=("a", "b", None)):
    return [
        {
            "doc_id": n,
            "text": text,
            "lang": "en",
            "source": sources[n % len(sources)],
            "n_chars": len(text or ""),
        }
        for n, text in enumerate(texts)
    ]


def make_edge_case_documents(texts):
    """Build rows for `texts` and `EDGE_CASE_TEXTS`, plus a duplicate row, duplicate id, null id and all-null row."""
    rows = documents([*texts, *EDGE_CASE_TEXTS])
    return [
        *rows,
        rows[0],
        {**rows[1], "text": generate_prose(-1)},
        {**rows[0], "doc_id": None},
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df):
    """Add columns that collide with the operators' temporary and output columns, plus a pass-through map column."""
    return df.withColumns(
        dict.fromkeys(_CONFLICTING_COLUMNS.split(), F.lit("?"))
        | {"meta": F.create_map(F.lit(1), F.lit(2))}
    )


def write_corpus(output_dir, documents=(), labels=(), pages=()):
    for name, rows, schema in [
        ("documents", documents, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("pages", pages, PAGE_SCHEMA),
    ]:
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def expected_span_row(doc_id, spans, kinds):
    """Return the id, per-kind counts and checksum that a scan should report for the (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)),
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in parent}
