"""Parse numbers from strings. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, substring_index, when

from martkit.functions.text import ASCII_WHITESPACE, matches

INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?\d+)?"


def cast_if_matches(text: Column, pattern: str, data_type: str = "double") -> Column:
    """Cast `text` to `data_type` if it fully matches `pattern` and fits the type; otherwise return null."""
    return when(matches(text, pattern), text.try_cast(data_type))


def truncated_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal and truncate it toward zero: '12.99' becomes 12, while '1e3' and '$5' become null.

    Surrounding whitespace is allowed. The fraction is removed before casting to avoid floating-point precision loss.
    """
    int_part = substring_index(btrim(text, lit(ASCII_WHITESPACE)), ".", 1)
    value = when(int_part.isin("", "+", "-"), lit(0).cast(data_type)).otherwise(
        int_part.try_cast(data_type)
    )
    return when(matches(text, rf"\s*{DECIMAL_PATTERN}\s*"), value)


def is_finite(number: Column) -> Column:
    """Check that `number` is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))
