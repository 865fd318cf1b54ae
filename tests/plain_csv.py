"""Reference parser for feed files, built on Python's csv module and used to validate the Spark reader."""

import csv
import io
import re

from tests.support import read_table
from tillecho.feeds import SALES

csv.field_size_limit(10**9)


def file_table_name(feed):
    return "order_files" if feed is SALES else "tweet_files"


def read_stored_records(data_dir, feed):
    """Return each record in a feed's stored files as a dict, with `file_id` as the first key."""
    return [
        {"file_id": file["file_id"], **record}
        for file in read_table(data_dir, file_table_name(feed))
        for record in parse(file["content"], feed)
    ]


def parse(content, feed):
    return [
        {
            field.name: _cast_cell(row.get(field.key), field.type)
            for field in feed.fields
        }
        for row in csv.DictReader(
            io.StringIO(content.decode(feed.encoding).lstrip("\ufeff\r\n"), newline="")
        )
    ]


def _cast_cell(cell, data_type):
    if not cell or data_type == "string":
        return cell or None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    if data_type == "double":
        return (
            float(cell)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d\d?)?", cell)
            else None
        )
    limit = 2**63 if data_type == "bigint" else 2**31
    return (
        int(cell)
        if re.fullmatch(r"[+-]?\d+", cell) and -limit <= int(cell) < limit
        else None
    )
