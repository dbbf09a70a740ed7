"""Definitions of the four CSV feeds: field names, headers and data types, in file order."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class Field(NamedTuple):
    name: str
    header: str
    data_type: str = "string"


@dataclass(frozen=True)
class Feed:
    """A CSV feed's schema and its landing table, which also holds any columns added during ingestion."""

    name: str
    table: str
    fields: tuple[Field, ...]
    accepts_nan: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


BOOKS = Feed(
    "books",
    "books",
    (
        Field("title", "Title"),
        Field("description", "description"),
        Field("authors", "authors"),
        Field("image", "image"),
        Field("preview_link", "previewLink"),
        Field("publisher", "publisher"),
        Field("published_date", "publishedDate"),
        Field("info_link", "infoLink"),
        Field("categories", "categories"),
        Field("ratings_count", "ratingsCount"),
    ),
)
RATINGS = Feed(
    "ratings",
    "book_ratings",
    (
        Field("title", "Title"),
        Field("price", "Price"),
        Field("user_id", "User_id"),
        Field("profile_name", "profileName"),
        Field("review_helpfulness", "review/helpfulness"),
        Field("review_score", "review/score"),
        Field("review_time", "review/time"),
        Field("review_summary", "review/summary"),
        Field("review_text", "review/text"),
    ),
)
ORDERS = Feed(
    "orders",
    "electronics_orders",
    (
        Field("order_id", "Order ID", "bigint"),
        Field("product", "Product"),
        Field("quantity_ordered", "Quantity Ordered", "int"),
        Field("price_each", "Price Each", "double"),
        Field("order_date", "Order Date"),
        Field("purchase_address", "Purchase Address"),
    ),
)
LIQUOR = Feed(
    "liquor",
    "liquor_sales",
    (
        Field("invoice_line_id", "Invoice Line", "bigint"),
        Field("sale_date", "Date"),
        Field("store_number", "Store Number", "bigint"),
        Field("store_name", "Store Name"),
        Field("store_location", "Store Location"),
        Field("county", "County"),
        Field("category_name", "Category Name"),
        Field("item_number", "Item Number", "bigint"),
        Field("item_description", "Item Description"),
        Field("bottle_volume_ml", "Bottle Volume (ml)", "int"),
        Field("bottles_sold", "Bottles Sold", "int"),
        Field("sale_dollars", "Sale (Dollars)", "double"),
        Field("volume_liters", "Volume (Liters)", "double"),
    ),
    accepts_nan=True,
)
FEEDS = (BOOKS, RATINGS, ORDERS, LIQUOR)


def with_field_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename columns from the feed's headers (case-insensitive) to its field names, leaving others unchanged."""
    header_to_name = {field.header.lower(): field.name for field in feed.fields}
    return df.toDF(*(header_to_name.get(name.lower(), name) for name in df.columns))


def headers_by_name(*feeds: Feed) -> dict[str, str]:
    """Map each field name in the given feeds to its CSV header."""
    return {field.name: field.header for feed in feeds for field in feed.fields}
