"""Null imputation, value cleaning and lenient casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import NumericType

from martkit.functions.numeric import truncated_integer
from martkit.functions.text import (
    DIGITS_PATTERN,
    NUMBER_PATTERN,
    RATIO_PATTERN,
    URL,
    column,
    matches,
)

# Default fill value for each column type. Other types, such as bigint ids and dates, stay null.
TYPE_DEFAULTS = {"int": 0, "double": 0.0, "float": 0.0, "string": ""}

_RULE_PREDICATES = {
    "text": lambda value: ~matches(value, f"{DIGITS_PATTERN}|{URL}"),
    "url": lambda value: matches(value, URL),
    "number": lambda value: matches(value, NUMBER_PATTERN),
    "ratio": lambda value: matches(value, RATIO_PATTERN),
}


def impute_by_type(
    df: DataFrame, defaults: Mapping[str, object] = TYPE_DEFAULTS
) -> DataFrame:
    """Replace nulls with the default for their column's type. NaN is preserved, and float columns widen to double."""
    fill_exprs = {
        name: coalesce(column(name), lit(defaults[dtype]))
        for name, dtype in df.dtypes
        if dtype in defaults
    }
    return df.withColumns(fill_exprs)


def passes_rule(rule: str, text: Column) -> Column:
    """Return whether the value passes a cleaning rule.

    'text' accepts anything except all-digit values and URLs, 'url' only URLs, 'number' only unsigned numbers,
    and 'ratio' only a number or two numbers separated by a slash.
    """
    if rule not in _RULE_PREDICATES:
        raise ValueError(
            f"unknown cleaning rule {rule!r}; choose from {', '.join(_RULE_PREDICATES)}"
        )
    return _RULE_PREDICATES[rule](text)


def clean_columns(df: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace nulls and values that fail their rule with ''. `rules` maps each rule to its columns.

    Cleaned columns are cast to string. Valid values are not trimmed or changed.
    """
    cleaned = {}
    for rule, columns in rules.items():
        for name in columns:
            text = column(name).cast("string")
            cleaned[name] = when(passes_rule(rule, text), text).otherwise("")
    return df.withColumns(cleaned)


def truncate_to_integer(df: DataFrame, name: str, data_type: str = "int") -> Column:
    """Truncate a string or numeric column toward zero. Values that are invalid or overflow `data_type` become null."""
    if isinstance(df.select(column(name)).schema[0].dataType, NumericType):
        return column(name).try_cast(data_type)
    return truncated_integer(column(name).cast("string"), data_type)


def cast_int(df: DataFrame, name: str) -> DataFrame:
    """Cast the column to int with `truncate_to_integer`: '12.99' becomes 12 and 'free' becomes null."""
    return df.withColumn(name, truncate_to_integer(df, name))


def with_reject_reason(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add `reject_reason`, the name of the first check that is true for the row; null for an accepted row."""
    return df.withColumn(
        "reject_reason",
        coalesce(*(when(failed, reason) for reason, failed in checks.items())),
    )
