"""Column expressions for decoding CSV files and parsing them into typed cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillecho.functions.constants import let

WINDOWS_1252 = "windows-1252"

# Quotes inside a quoted cell are escaped by doubling; backslash is not an escape character.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'

# A quote opens a quoted cell only at the start of a cell. Only quoted cells can span lines.
_RECORD_PATTERN = r'(?:[^"\r\n]+|(?<![^,\n])"(?:[^"]+|"")*+"?|"|\r(?!\n))++'
_BALANCED_QUOTES_PATTERN = r'\A(?:[^"]+|(?<![^,\n])"(?:[^"]+|"")*+"|(?<=[^,\n])")*+\z'

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Maps ISO-8859-1 characters to Windows-1252 for the bytes where the two encodings differ.
_WINDOWS_1252_CHAR_MAP = {
    chr(byte): character
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode(WINDOWS_1252, "ignore"))
}


def spark_charset(encoding: str) -> str:
    """Return the charset Spark should read with. Apply `remap_to_encoding` to the decoded text.

    Spark supports Windows-1252 only through a session-wide legacy config, which a library should not change.
    """
    return "iso-8859-1" if encoding == WINDOWS_1252 else encoding


def decode_file_content(content: Column, encoding: str) -> Column:
    """Decode file bytes using the encoding's `spark_charset`, replacing invalid bytes with U+FFFD."""
    if encoding == "utf-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, spark_charset(encoding))


def remap_to_encoding(text: Column, encoding: str) -> Column:
    """Remap text decoded with `spark_charset` to the characters of its actual encoding."""
    if encoding != WINDOWS_1252:
        return text
    remapped = F.translate(
        text, "".join(_WINDOWS_1252_CHAR_MAP), "".join(_WINDOWS_1252_CHAR_MAP.values())
    )
    return F.when(text.rlike(r"[\x80-\x9f]"), remapped).otherwise(text)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an array of records, skipping blank lines. The text must start at a record boundary."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_csv_cells(record: Column) -> Column:
    """Split a record into an array of all its cells, unquoted but otherwise unchanged."""

    def unquote(cell: Column) -> Column:
        def unescape_and_append_suffix(content: Column) -> Column:
            return F.concat(
                F.replace(content, F.lit('""'), F.lit('"')),
                F.substr(cell, F.length(content) + 3),
            )

        return F.when(
            cell.startswith('"'),
            let(
                F.regexp_extract(cell, f'"({_QUOTED_CONTENT_PATTERN})', 1),
                unescape_and_append_suffix,
            ),
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(f',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'),
    )
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def ends_quoted(lines: Column, starts_quoted: bool) -> Column:
    """Check whether `lines` ends inside a quoted cell, given whether it starts inside one."""
    return ~(_prepend_quote(lines) if starts_quoted else lines).rlike(
        _BALANCED_QUOTES_PATTERN
    )


def record_continuation_length(lines: Column) -> Column:
    """Return the number of characters left in the current record, for lines that start inside a quoted cell."""
    return F.length(F.regexp_extract(_prepend_quote(lines), _RECORD_PATTERN, 0)) - 1


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(cell != "", cell)
    if data_type == "boolean":
        return F.when(cell.rlike(r"(?i)\A(?:true|false)\z"), cell.try_cast("boolean"))
    if data_type == "double":
        number = cell.try_cast("double")
        return F.when(
            cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))


def _prepend_quote(text: Column) -> Column:
    return F.concat(F.lit('"'), text)
