"""Validation, schema inference and header matching for a delivery's numbered lines, processing all files in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    signum,
    size,
    transform,
    trim,
    when,
)

from martkit.functions import csv_text
from martkit.functions.numeric import INTEGER, SCIENTIFIC_PATTERN, cast_if_matches
from martkit.functions.text import matches
from martkit.operators.aggregates import most_frequent
from martkit.operators.joins import lookup
from martkit.sources.feeds import FEEDS, Feed
from martkit.sources.records import typed_field
from martkit.workspace import materialize_with_metrics

LINE_CLASSES = (
    "blank_lines",
    "header_lines",
    "bad_quoting",
    "short_lines",
    "long_lines",
    "good_lines",
)
# Inferred types, ordered from narrowest to widest.
WIDENING_ORDER = ("int", "bigint", "double", "string")


def check_files(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate the header and count the lines in each of `LINE_CLASSES`, per `feed` and `file_name`.

    A header is valid if it matches the feed's most frequent header. Feeds are loaded by column position, so a
    header mismatch is the only way to detect swapped columns.
    """
    lines = lines.filter(col("feed").isin([feed.name for feed in feeds]))
    file_keys = ["feed", "file_name"]
    headers = _headers(lines, file_keys)
    class_counts = (
        lookup(lines, headers, file_keys)
        .groupBy(*file_keys, _classify_line(feeds).alias("line_class"))
        .count()
    )
    count_exprs = (
        F.sum(when(col("line_class") == name, col("count")).otherwise(0))
        for name in LINE_CLASSES
    )
    counts = class_counts.groupBy(*file_keys).agg(
        *(expr.alias(name) for expr, name in zip(count_exprs, LINE_CLASSES))
    )

    header_counts = headers.groupBy("feed", "header").count()
    expected_headers = header_counts.groupBy("feed").agg(
        most_frequent(col("header"), col("count")).alias("header")
    )
    conforming = lookup(headers, expected_headers, ["feed", "header"], "inner").select(
        *file_keys, lit(True).alias("header_ok")
    )
    return (
        counts.join(conforming, file_keys, "left")
        .fillna({"header_ok": False})
        .select(*file_keys, "header_ok", *LINE_CLASSES)
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the 1-based `column_position`, `column_name` and narrowest `column_type` per file and header field.

    Blank lines, malformed lines and repeated headers are ignored so they do not widen every column to string.
    """
    headers = _headers(lines, ["file_name"]).filter(
        csv_text.is_well_formed(col("header"))
    )
    values = _split_valid_lines(lookup(lines, headers, "file_name", "inner")).select(
        "file_name", _explode_with_index(col("fields"))
    )
    type_ranks = values.groupBy("file_name", "index").agg(
        F.max(_type_rank(col("field"))).alias("rank")
    )
    header_fields = headers.select(
        "file_name", _explode_with_index(csv_text.split_fields(col("header")))
    )
    return header_fields.join(type_ranks, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("column_position"),
        coalesce(csv_text.field_value(col("field")), lit("")).alias("column_name"),
        coalesce(get(lit(list(WIDENING_ORDER)), col("rank")), lit("string")).alias(
            "column_type"
        ),
    )


def union_inferred(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Union files by position into the columns `names` and `source_file`, with inferred types.

    Types are inferred per file, then each column is widened to its widest type across files. Values are
    cast to their own file's type first, so '007' in an int column becomes '7' when widened to string.
    Blank lines, malformed lines and repeated headers are dropped.
    """
    rank = array_position(lit(list(WIDENING_ORDER)), col("column_type")) - 1
    rank_exprs = (
        F.max(when(col("column_position") == pos, rank)).alias(name)
        for pos, name in enumerate(names, 1)
    )
    file_ranks, max_ranks = materialize_with_metrics(
        infer_schemas(lines).groupBy("file_name").agg(*rank_exprs),
        "types",
        **{name: F.max(name) for name in names},
    )
    files = _headers(lines, ["file_name"]).join(file_ranks, "file_name", "left")
    rows = _split_valid_lines(
        lookup(
            lines,
            files.select("file_name", "header", array(*names).alias("ranks")),
            "file_name",
        )
    )
    typed_cols = (
        _cast_to_widest_type(index, max_ranks[name]).alias(name)
        for index, name in enumerate(names)
    )
    return rows.select(*typed_cols, col("file_name").alias("source_file"))


def read_by_header(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's typed records with `source_file` and `reordered`, matching columns by each file's header.

    Matching ignores case and surrounding spaces. A file whose header is missing an expected column is read
    by position. Blank lines, malformed lines and repeated headers are dropped.
    """
    header = col("header")
    default_positions = lit(list(range(len(feed.fields))))
    names = transform(csv_text.split_fields(header), lambda name: lower(trim(name)))
    header_positions = array(
        *(
            array_position(names, field.header.lower()).cast("int") - 1
            for field in feed.fields
        )
    )
    positions = when(
        csv_text.is_well_formed(header) & ~array_contains(header_positions, -1),
        header_positions,
    )
    rows = _split_valid_lines(
        lookup(
            lines,
            _headers(lines, ["file_name"]).withColumn("places", positions),
            "file_name",
        )
    )
    rows = rows.withColumn("places", coalesce("places", default_positions))
    typed_cols = (
        typed_field(get("fields", get("places", i)), field, feed)
        for i, field in enumerate(feed.fields)
    )
    is_reordered = col("places") != default_positions
    return rows.select(
        *typed_cols,
        col("file_name").alias("source_file"),
        is_reordered.alias("reordered"),
    )


def _classify_line(feeds: Sequence[Feed]) -> Column:
    """Return the first of `LINE_CLASSES` that matches a line, or null for the header on line 1."""
    text = col("line_text")
    expected_count = coalesce(
        *(when(col("feed") == feed.name, len(feed.fields)) for feed in feeds)
    )
    count_diff_sign = signum(size(csv_text.split_fields(text)) - expected_count).cast(
        "int"
    )
    return (
        when(col("line_no") == 1, None)
        .when(csv_text.is_blank(text), "blank_lines")
        .when(text == col("header"), "header_lines")
        .when(~csv_text.is_well_formed(text), "bad_quoting")
        .otherwise(
            get(lit(["short_lines", "good_lines", "long_lines"]), count_diff_sign + 1)
        )
    )


def _cast_to_widest_type(index: int, widest_rank: int | None) -> Column:
    """Cast a field to its file's inferred type (from the `ranks` column), then to the widest type."""
    text = csv_text.field_value(get("fields", index))
    file_rank = get("ranks", index)
    *narrower_types, target_type = (
        WIDENING_ORDER if widest_rank is None else WIDENING_ORDER[: widest_rank + 1]
    )
    casts = (
        when(file_rank == rank, text.try_cast(dtype).cast(target_type))
        for rank, dtype in enumerate(narrower_types)
    )
    return coalesce(*casts, text.try_cast(target_type))


def _headers(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    return lines.filter(col("line_no") == 1).select(
        *file_keys, col("line_text").alias("header")
    )


def _split_valid_lines(lines_with_header: DataFrame) -> DataFrame:
    """Filter to well-formed data lines and split each into a `fields` array."""
    text = col("line_text")
    is_data = (
        ~text.eqNullSafe(col("header"))
        & ~csv_text.is_blank(text)
        & csv_text.is_well_formed(text)
    )
    return lines_with_header.filter(is_data).withColumn(
        "fields", csv_text.split_fields(text)
    )


def _explode_with_index(fields: Column) -> Column:
    return posexplode(fields).alias("index", "field")


def _type_rank(field: Column) -> Column:
    """Return the `WIDENING_ORDER` index of the narrowest type that fits a field, or null if it is empty."""
    integer_value = cast_if_matches(field, INTEGER, "bigint")
    return coalesce(
        (~integer_value.between(-(2**31), 2**31 - 1)).cast("int"),
        when(matches(field, f"{SCIENTIFIC_PATTERN}|NaN"), 2).when(field != "", 3),
    )
