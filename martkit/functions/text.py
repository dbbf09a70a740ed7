"""Full-string regex matching, field splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, lit, lower, rtrim, split, when

# Regex patterns for values in the book and rating columns. They are ASCII and case-sensitive.
DIGITS_PATTERN = r"\d+"
URL = r"(https?|ftp)://[^\s/$.?#].[^\s]*"
NUMBER_PATTERN = r"\d+(\.\d+)?"
RATIO_PATTERN = r"\d+(\.\d+)?(/\d+(\.\d+)?)?"

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots, spaces or slashes."""
    return col("`" + name.replace("`", "``") + "`")


def matches(text: Column, pattern: str) -> Column:
    """Check that `text` fully matches `pattern`. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def piece(text: Column, separator: str, index: int) -> Column:
    """Split on a single-character separator and return the field at zero-based `index`, or null if out of range."""
    return get(split(text, separator, index + 2), index)


def split_literal(text: Column, separator: str = ", ") -> Column:
    """Split `text` on a literal separator, keeping empty fields."""
    return split(text, rf"\Q{separator}\E")


def is_present(text: Column) -> Column:
    """Check that `text` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def tokens(text: Column) -> Column:
    """Lowercase `text` and split it on each ASCII whitespace character, as MLlib's Tokenizer does.

    Leading and interior empty tokens are kept; trailing ones are dropped. Null and '' yield a single empty token.
    """
    trimmed = rtrim(text, lit(ASCII_WHITESPACE))
    return (
        when(~is_present(text), array(lit("")))
        .when(trimmed == "", array().cast("array<string>"))
        .otherwise(split(lower(trimmed), r"\s"))
    )
