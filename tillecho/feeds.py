"""Sales and tweet feed definitions: file encodings, schemas and fact table columns."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A field in a feed's schema. `key` is both its CSV header and its JSON key."""

    key: str
    type: str = "string"

    @property
    def name(self) -> str:
        """The normalized column name, which needs no quoting in SQL."""
        return re.sub(r"\W+", "_", self.key.lower())


@dataclass(frozen=True)
class Feed:
    """An input feed definition. `declared` lists the fields stored in its fact table, in column order."""

    name: str
    encoding: str
    fields: tuple[Field, ...]
    declared: tuple[str, ...]
    record_id: str

    def pick(self, *column_names: str) -> list[Field]:
        """Return the fields with the given column names, defaulting to the declared fields."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in column_names or self.declared]


SALES = Feed(
    name="sales",
    encoding="windows-1252",
    fields=(
        Field("Row ID", "bigint"),
        Field("Order ID"),
        Field("Order Date"),
        Field("Customer Name"),
        Field("Segment"),
        Field("State"),
        Field("Category"),
        Field("Sub-Category"),
        Field("Product Name"),
        Field("Sales", "double"),
        Field("Quantity", "int"),
        Field("Discount", "double"),
        Field("Profit", "double"),
    ),
    declared=(
        "order_id",
        "order_date",
        "customer_name",
        "category",
        "sub_category",
        "sales",
        "quantity",
        "discount",
        "profit",
        "state",
    ),
    record_id="row_id",
)

TWEETS = Feed(
    name="tweets",
    encoding="utf-8",
    fields=(
        Field("tweet_id", "bigint"),
        Field("author_id"),
        Field("inbound", "boolean"),
        Field("created_at"),
        Field("text"),
        Field("in_response_to_tweet_id", "bigint"),
    ),
    declared=("tweet_id", "inbound", "created_at", "text"),
    record_id="tweet_id",
)

FEEDS = (SALES, TWEETS)
