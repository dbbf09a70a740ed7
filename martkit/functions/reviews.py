"""Parse typed values from the string columns of books and ratings. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    length,
    lit,
    substring,
    transform,
    when,
)

from martkit.functions.numeric import cast_if_matches
from martkit.functions.text import split_literal, matches, piece


def valid_score(text: Column) -> Column:
    """Parse a plain decimal score from 1 to 5."""
    return cast_if_matches(text, r"0*([1-4](\.\d+)?|5(\.0+)?)")


def whole_score(text: Column) -> Column:
    """Parse a score such as `4` or `4.0` as an int."""
    return when(matches(text, r"[1-5](\.0)?"), substring(text, 1, 1).try_cast("int"))


def parse_unsigned_number(text: Column) -> Column:
    """Parse an unsigned number with at most nine integer digits and an optional fractional part."""
    return cast_if_matches(text, r"\d{1,9}(\.\d+)?")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds. The ten-digit limit rejects millisecond timestamps."""
    return cast_if_matches(text, r"\d{1,10}", "bigint")


def votes(helpfulness: Column) -> tuple[Column, Column]:
    """Parse a ratio such as `7/10` into helpful and total vote counts."""
    is_ratio = matches(helpfulness, r"\d{1,9}/\d{1,9}")
    helpful, total = (
        when(is_ratio, piece(helpfulness, "/", index).try_cast("int"))
        for index in (0, 1)
    )
    return helpful, total


def published_year(text: Column) -> Column:
    """Extract the year from a date such as `1996`, `2005-02` or `2005-02-01`. Month and day are not validated."""
    return when(
        matches(text, r"\d{4}(-\d{2}){0,2}"), substring(text, 1, 4).try_cast("int")
    )


def author_names(authors: Column) -> Column:
    """Parse the names from a stringified list such as `['A B', 'C D']`, or return null if the brackets are missing."""
    items = split_literal(substring(authors, 2, length(authors) - 2))
    names = array_remove(transform(items, lambda item: btrim(item, lit(" '"))), "")
    return when(authors.startswith("[") & authors.endswith("]"), names)
