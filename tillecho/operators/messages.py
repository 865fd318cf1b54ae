"""Serialize and deserialize records as JSON messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.feeds import Feed, Field
from tillecho.functions.payloads import (
    as_id,
    as_text,
    as_typed,
    parse_json_object,
    decode_json_payload,
)
from tillecho.operators.csv_records import SCHEMA_DRIFT_COLUMNS
from tillecho.operators.frames import quoted_col, with_columns_once

# Tweet IDs are numeric in files but compared as strings after decoding. Replies format them as floats, e.g. 12.0.
_DECODED_TYPES = {"tweet_id": "string", "in_response_to_tweet_id": "id"}


def encode(records: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each record to a `payload`: a UTF-8 JSON object of all columns, keyed by header name.

    A record from a CSV file gets exactly the keys in that file's header.
    """
    keys = {field.name: field.key for field in feed.fields}
    values = {
        keys.get(name, name): quoted_col(name)
        for name in records.columns
        if name not in SCHEMA_DRIFT_COLUMNS
    }
    payload = _as_json(values)
    if SCHEMA_DRIFT_COLUMNS.keys() <= set(records.columns):
        absent_keys = F.col("absent_keys")
        other_cells = F.col("other_cells")
        parts = [
            F.when(~F.array_contains(absent_keys, key), _as_json({key: value}))
            for key, value in values.items()
        ]
        parts.append(F.when(F.size(other_cells) > 0, F.to_json(other_cells)))
        members = F.transform(
            F.array(*parts), lambda part: F.substr(part, F.lit(2), F.length(part) - 2)
        )
        merged = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        payload = F.when(
            F.size(absent_keys) + F.size(other_cells) == 0, payload
        ).otherwise(merged)
    return records.select(payload.cast("binary").alias("payload"))


def decode(
    messages: DataFrame, feed: Feed, field_names: Sequence[str] = ()
) -> DataFrame:
    """Parse each `payload`, adding `field_names` (default: the feed's declared fields) and a `well_formed` flag.

    No messages are dropped. Missing, empty or mistyped values become null, as do all fields of a payload
    that is not a JSON object. Keys are case-sensitive, and duplicate keys resolve to the last value.
    """
    fields = [
        replace(field, type=_DECODED_TYPES.get(field.name, field.type))
        for field in feed.pick(*field_names)
    ]
    record = parse_json_object(
        decode_json_payload(F.col("payload")), [field.key for field in fields]
    )
    parsed = with_columns_once(messages, _record=record)
    return parsed.select(
        *messages.columns,
        F.col("_record").isNotNull().alias("well_formed"),
        *[_decode_field(field).alias(field.name) for field in fields],
    )


def _as_json(values: Mapping[str, Column]) -> Column:
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in values.items()]),
        {"ignoreNullFields": "false"},
    )


def _decode_field(field: Field) -> Column:
    value = F.col("_record")[field.key]
    if field.type == "string":
        return as_text(value)
    return as_id(value) if field.type == "id" else as_typed(value, field.type)
