"""Grouped totals and counts. All use map-side partial aggregation, so large groups shuffle few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from martkit.functions.text import column
from martkit.operators.relational import explode_tokens, sort_desc


def sum_by_feature(
    df: DataFrame,
    feature: str,
    value_col: str = "price",
    output_col: str = "total_price",
) -> DataFrame:
    """Sum `value_col` per `feature`, sorted by descending total."""
    return sort_desc(
        df.groupBy(column(feature)).agg(F.sum(column(value_col)).alias(output_col)),
        output_col,
        [feature],
    )


def count_by_feature(
    df: DataFrame,
    feature: str,
    value_col: str = "price",
    output_col: str = "total_quantity",
) -> DataFrame:
    """Count the non-null values of `value_col` per `feature`, sorted by descending count."""
    return sort_desc(
        df.groupBy(column(feature)).agg(F.count(column(value_col)).alias(output_col)),
        output_col,
        [feature],
    )


def token_frequency(
    df: DataFrame, name: str, separator: str = ", ", weight: str | None = None
) -> DataFrame:
    """Count the tokens in a delimited string column, returning `word` and `word_count`, most frequent first.

    If `weight` is given, each row is weighted by that column.
    """
    words = explode_tokens(df, name, separator, keep=[weight] if weight else [])
    counts = words.groupBy("word").agg(
        F.sum(column(weight) if weight else lit(1)).alias("word_count")
    )
    return sort_desc(counts, "word_count", ["word"])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name` and `distinct_value`, as strings, for all `columns` in one pass. Null counts as a value."""
    string_df = df.select(
        *(column(name).cast("string").alias(name) for name in columns)
    )
    return string_df.unpivot([], None, "column_name", "distinct_value").distinct()


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with `row_count`."""
    return df.agg(F.count("*").alias("row_count"))


def most_frequent(
    value: Column, count: Column, window: WindowSpec | None = None
) -> Column:
    """Build an aggregate for the non-null `value` with the highest `count`, breaking ties by smallest value."""
    mode = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value.alias("value")))
    )
    return (mode.over(window) if window else mode)["value"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordered by `version_cols`; null sorts lowest and NaN highest.

    The remaining columns break ties, so the result never depends on row order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_row = F.max(struct(*map(column, [*version_cols, *other_cols]))).alias(
        "__winner"
    )
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row)
    return latest_df.select(*map(column, keys), "__winner.*").select(
        *map(column, df.columns)
    )
