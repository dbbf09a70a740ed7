"""Read a feed's files despite schema drift: missing, extra, reordered or renamed columns, or no header.

Reading such files by position silently misaligns columns, e.g. loading prices as quantities. Instead, each file's
header is resolved once and the resulting layout is used to extract its fields. All files are processed in one job.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    size,
    sort_array,
    transform,
    try_element_at,
)

from martkit.functions import csv_text
from martkit.operators.joins import lookup
from martkit.sources.feeds import Feed
from martkit.sources.records import typed_field

# Alternative headers for the orders feed, mapped to canonical column names.
ORDER_ALIASES = {
    "Order No": "order_id",
    "Item": "product",
    "Qty": "quantity_ordered",
    "Quantity": "quantity_ordered",
    "Price": "price_each",
    "Unit Price": "price_each",
    "Date": "order_date",
    "Address": "purchase_address",
}

_NON_ALPHANUMERIC = "[^A-Za-z0-9]"
_MIN_KNOWN_NAMES = 2


def read_by_layout(
    lines: DataFrame, feed: Feed, aliases: Mapping[str, str]
) -> DataFrame:
    """Parse rows of `file_name`, `line_no` and `line_text` into the feed's typed records plus `source_file`.

    Columns are matched by their standard header or one of `aliases`, ignoring case, spaces and punctuation. The first
    match is used, missing columns are null, and other fields are dropped. Line 1 is treated as a header if it matches
    at least two columns; otherwise the file is read by position, including line 1. Blank lines, lines with malformed
    quoting and repeated headers are dropped.
    """
    text = col("line_text")
    joined = lookup(
        lines,
        _infer_layouts(lines, feed, aliases).select("file_name", "header", "places"),
        "file_name",
    )
    data = joined.filter(
        ~text.eqNullSafe(col("header"))
        & ~csv_text.is_blank(text)
        & csv_text.is_well_formed(text)
    )
    data = data.withColumn("fields", csv_text.split_fields(text))
    raw_cols = (
        get("fields", coalesce(get("places", i), lit(i)))
        for i in range(len(feed.fields))
    )
    typed_cols = (
        typed_field(raw_col, field, feed)
        for raw_col, field in zip(raw_cols, feed.fields)
    )
    return data.select(*typed_cols, col("file_name").alias("source_file"))


def detect_layout_drift(
    lines: DataFrame, feed: Feed, aliases: Mapping[str, str]
) -> DataFrame:
    """Report how `read_by_layout` resolves each file, to catch unknown headers before they produce null columns.

    Returns `file_name`, `has_header`, the feed's `missing_columns`, the `unused_headers` in their original spelling,
    and whether the matched columns are `reordered`. The last three are null for files without a header.
    """
    positions = col("places")
    matched_positions = array_remove("places", -1)
    reports = _infer_layouts(lines, feed, aliases).select(
        "file_name",
        lit(True).alias("has_header"),
        F.filter(lit(feed.columns), lambda _, i: positions[i] < 0).alias(
            "missing_columns"
        ),
        F.filter("names", lambda _, i: ~array_contains(positions, i)).alias(
            "unused_headers"
        ),
        (matched_positions != sort_array(matched_positions)).alias("reordered"),
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(reports, "file_name", "left")
        .fillna({"has_header": False})
    )


def _infer_layouts(
    lines: DataFrame, feed: Feed, aliases: Mapping[str, str]
) -> DataFrame:
    """For each file with a `header`, return its `names` and each feed column's index in `places` (-1 if missing)."""
    header_to_name = {**aliases, **{field.header: field.name for field in feed.fields}}
    name_map = {
        re.sub(_NON_ALPHANUMERIC, "", alias).lower(): name
        for alias, name in header_to_name.items()
    }

    def resolve_column_name(name: Column) -> Column:
        normalized = lower(regexp_replace(name, _NON_ALPHANUMERIC, ""))
        return try_element_at(
            map_from_arrays(lit(list(name_map)), lit(list(name_map.values()))),
            normalized,
        )

    header = col("line_text")
    names = transform(
        csv_text.split_fields(header),
        lambda name: coalesce(csv_text.field_value(name), lit("")),
    )
    first_lines = lines.filter((col("line_no") == 1) & csv_text.is_well_formed(header))
    headers = first_lines.select(
        "file_name", header.alias("header"), names.alias("names")
    )
    headers = headers.withColumn("columns", transform("names", resolve_column_name))
    positions = array(
        *(array_position("columns", name).cast("int") - 1 for name in feed.columns)
    )
    return headers.withColumn("places", positions).filter(
        size(array_remove("places", -1)) >= _MIN_KNOWN_NAMES
    )
