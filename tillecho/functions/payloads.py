"""Strict parsing of JSON message payloads that never raises on malformed input.

Spark's JSON reader is lenient enough to accept corrupt data: it ignores anything after the first object, coerces
quoted words to numbers and reformats numbers read as strings. It also rejects the unquoted NaN that producers
write for an empty cell. A single linear pass therefore converts each unquoted number, boolean and NaN to a string
with a marker prefix. All values are then parsed as strings and cast according to their original JSON type.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillecho.functions.constants import let

# The marker is random so that payloads cannot spoof it. It never appears in the final output.
_LITERAL_MARKER = f"m{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UNQUOTED_LITERAL_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|NaN"
)
_NEXT_UNQUOTED_LITERAL_PATTERN = rf"\G((?:{_STRING_PATTERN}|[\s,:{{}}\[\]nul]++)*+)({_UNQUOTED_LITERAL_PATTERN})(?!\s*+:)"


def decode_json_payload(payload: Column) -> Column:
    """Decode payload bytes to JSON text and mark its unquoted literals. Return null for invalid UTF-8."""
    text = payload.cast("string")
    return F.when(
        F.is_valid_utf8(text),
        F.regexp_replace(
            text, _NEXT_UNQUOTED_LITERAL_PATTERN, f'$1"{_LITERAL_MARKER}$2"'
        ),
    )


def parse_json_object(text: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse `decode_json_payload` output into a struct of `keys`, or a map of all values if `keys` is None.

    Return null unless the text is exactly one JSON object. To detect trailing content, the text is wrapped in
    an array with a sentinel, which must be parsed as the second and last element.
    """
    fields = ", ".join(f"`{key}`: string" for key in [*(keys or ()), _LITERAL_MARKER])
    element_type = "map<string, string>" if keys is None else f"struct<{fields}>"
    wrapped = F.concat(
        F.lit(f'{{"{_LITERAL_MARKER}":['),
        text,
        F.lit(f',{{"{_LITERAL_MARKER}":""}}]}}'),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        pair = parsed[_LITERAL_MARKER]
        return F.when(
            parsed["damaged"].isNull()
            & (F.size(pair) == 2)
            & F.get(pair, 1)[_LITERAL_MARKER].isNotNull(),
            pair[0],
        )

    return let(
        F.from_json(
            wrapped,
            f"{_LITERAL_MARKER} array<{element_type}>, damaged string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def is_unquoted_literal(value: Column) -> Column:
    """Check whether a value from `parse_json_object` was an unquoted number, boolean or NaN."""
    return value.startswith(_LITERAL_MARKER)


def as_text(value: Column) -> Column:
    """Return strings unchanged, NaN as null, and other values as JSON text with their original number formatting."""
    unmarked_json = F.regexp_replace(value, f'"{_LITERAL_MARKER}([^"]*+)"', "$1")
    return (
        F.when(~value.contains(_LITERAL_MARKER), value)
        .when(is_unquoted_literal(value), _raw_literal_text(value))
        .otherwise(unmarked_json)
    )


def as_typed(value: Column, data_type: str) -> Column:
    """Cast a value to boolean, int, bigint or double, returning null on a JSON type mismatch or overflow."""
    if data_type == "boolean":
        return F.when(value == f"{_LITERAL_MARKER}true", True).when(
            value == f"{_LITERAL_MARKER}false", False
        )
    number = _raw_literal_text(value).try_cast(data_type)
    return (
        F.when(F.abs(number) < float("inf"), number)
        if data_type == "double"
        else number
    )


def as_id(value: Column) -> Column:
    """Normalize a whole number in any notation to an integer string, e.g. `12.0` to `12`."""
    raw_text = _raw_literal_text(value)
    # Limit the length and exponent: casting a number with thousands of digits to decimal would take minutes.
    rounded = F.when(
        raw_text.rlike(r"\A[\d.-]{1,60}(?:[eE][+-]?\d\d?)?\z"),
        raw_text.try_cast("decimal(38,0)"),
    )
    return F.when(rounded == as_typed(value, "double"), rounded.cast("string"))


def json_value_types(text: Column) -> Column:
    """Return the JSON type of each top-level value in key order, or null if `text` is not an object.

    Expects `decode_json_payload` output. A space is inserted after every quote. It has no effect outside
    strings, and distinguishes strings that contain JSON from actual objects and arrays.
    """

    def infer_type(value: Column) -> Column:
        return (
            F.when(value.isNull() | (value == f" {_LITERAL_MARKER}NaN"), "empty")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(~value.startswith(f" {_LITERAL_MARKER}"), "string")
            .when(
                value.isin(f" {_LITERAL_MARKER}true", f" {_LITERAL_MARKER}false"),
                "boolean",
            )
            .when(value.rlike(rf"{_LITERAL_MARKER}-?\d+\z"), "integer")
            .otherwise("fraction")
        )

    return F.transform(
        F.map_values(parse_json_object(F.replace(text, F.lit('"'), F.lit('" ')))),
        infer_type,
    )


def _raw_literal_text(value: Column) -> Column:
    return F.when(
        is_unquoted_literal(value) & (value != f"{_LITERAL_MARKER}NaN"),
        F.substr(value, F.lit(len(_LITERAL_MARKER) + 1)),
    )
