"""Parse CSV files into typed records, mapping columns by each file's own header.

In addition to the feed's fields, each record has two columns that capture schema drift:
`other_cells` maps extra header names to their values, and `absent_keys` lists the fields missing from the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.feeds import Feed
from tillecho.functions.cells import (
    split_csv_cells,
    split_csv_records,
    decode_file_content,
    cast_cell,
    remap_to_encoding,
)
from tillecho.operators.csv_chunks import chunk_by_record_boundary
from tillecho.operators.frames import repartition_if_needed, with_columns_once

SCHEMA_DRIFT_COLUMNS = {
    "other_cells": "map<string, string>",
    "absent_keys": "array<string>",
}


def parse_files(
    files: DataFrame, feed: Feed, source_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Parse each file's full `content` into one typed row per record, with the file's `source_col` first.

    If `n_partitions` is set, records are repartitioned before parsing so that a single large file
    doesn't become a straggler task.
    """
    text = F.ltrim(
        decode_file_content(F.col("content"), feed.encoding),
        F.lit("\N{BYTE ORDER MARK}"),
    )
    chunks = files.select(
        source_col,
        split_csv_records(text).alias("records"),
        F.lit(True).alias("holds_header"),
    )
    return _parse_records(
        chunks.withColumn("header", F.get("records", 0)), feed, source_col, n_partitions
    )


def parse_lines(lines: DataFrame, feed: Feed, source_col: str) -> DataFrame:
    """Like `parse_files`, but for files split across tasks. Each input row is a line from a `block` of a `file`."""
    decoded_lines = lines.select(
        F.struct("file", source_col).alias("file"),
        "block",
        decode_file_content(F.col("content"), feed.encoding).alias("text"),
    )
    chunks = chunk_by_record_boundary(decoded_lines).select(
        F.col("file")[source_col].alias(source_col),
        split_csv_records(F.col("text")).alias("records"),
        "holds_header",
        "header",
    )
    return _parse_records(chunks, feed, source_col)


def _parse_records(
    chunks: DataFrame, feed: Feed, source_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Explode each chunk's `records` into typed rows, skipping the first record if `holds_header` is true."""
    field_keys = F.lit([field.key for field in feed.fields])
    header_names = F.col("names")
    columns = F.transform(
        header_names,
        lambda name, position: F.struct(name.alias("name"), position.alias("position")),
    )
    with_positions = with_columns_once(
        with_columns_once(
            chunks, names=_deduplicate_header_names(_parse_cells(F.col("header"), feed))
        ),
        positions=F.transform(
            field_keys, lambda key: F.array_position(header_names, key).cast("int") - 1
        ),
        others=F.filter(
            columns, lambda column: ~F.array_contains(field_keys, column["name"])
        ),
        absent_keys=F.array_except(field_keys, header_names),
    )
    data_records = F.slice(
        "records", F.when(F.col("holds_header"), 2).otherwise(1), F.size("records")
    )
    records = with_positions.select(
        source_col,
        "positions",
        "others",
        "absent_keys",
        F.explode(data_records).alias("record"),
    )

    def get_cell(position: Column, data_type: str = "string") -> Column:
        return cast_cell(F.get("cells", position), data_type)

    other_cells = F.transform(
        "others", lambda column: F.struct(column["name"], get_cell(column["position"]))
    )
    return with_columns_once(
        repartition_if_needed(records, n_partitions),
        cells=_parse_cells(F.col("record"), feed),
    ).select(
        source_col,
        *[
            get_cell(F.get("positions", i), field.type).alias(field.name)
            for i, field in enumerate(feed.fields)
        ],
        F.map_from_entries(other_cells).alias("other_cells"),
        "absent_keys",
    )


def _deduplicate_header_names(names: Column) -> Column:
    """Make header names unique by suffixing duplicates with `.1`, `.2` and so on."""

    def append_unique(acc: Column, name: Column) -> Column:
        candidates = F.transform(acc, lambda _, i: F.concat_ws(".", name, i + 1))
        unique_name = F.when(
            F.array_contains(acc, name), F.get(F.array_except(candidates, acc), 0)
        ).otherwise(name)
        return F.array_append(acc, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique)


def _parse_cells(record: Column, feed: Feed) -> Column:
    return split_csv_cells(remap_to_encoding(record, feed.encoding))
