"""Exact data-quality profiles. Each scans its table once and shuffles one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType, StringType

from martkit.functions.text import column, is_present
from martkit.operators.cleaning import TYPE_DEFAULTS, passes_rule

_FLOAT_TYPES = ("float", "double")


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Run all aggregates in one pass and return one row per column: `column_name` and its named metrics."""
    rows = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in aggregates.items()),
        )
        for name, aggregates in metrics.items()
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric or string column with its count, mean, sample standard deviation, min and max."""
    null_num = lit(None).cast("double")
    null_str = lit(None).cast("string")
    metrics = {}
    for field in (df if columns is None else df.select(*map(column, columns))).schema:
        value = column(field.name)
        if isinstance(field.dataType, NumericType):
            number = value.cast("double")
            statistics = (
                avg(number),
                stddev_samp(number),
                F.min(number),
                F.max(number),
                null_str,
                null_str,
            )
        elif isinstance(field.dataType, StringType):
            statistics = (
                null_num,
                null_num,
                null_num,
                null_num,
                F.min(value),
                F.max(value),
            )
        else:
            continue
        metric_names = (
            "mean",
            "stddev",
            "min_number",
            "max_number",
            "min_text",
            "max_text",
        )
        metrics[field.name] = {
            "value_count": count(value),
            **dict(zip(metric_names, statistics)),
        }
    return aggregate_per_column(df, metrics)


def missing_cells(df: DataFrame) -> Column:
    """Count each row's values that are null, or NaN in a floating-point column. Empty strings are not missing."""
    flags = (
        (
            column(name).isNull() | isnan(column(name))
            if dtype in _FLOAT_TYPES
            else column(name).isNull()
        )
        for name, dtype in df.dtypes
    )
    return reduce(add, (flag.cast("int") for flag in flags))


def with_missing_stats(df: DataFrame) -> DataFrame:
    """Add `missing_count` and `percent_missing`, its percentage of the input columns rounded to a whole number."""
    percent = F.round(col("missing_count") * 100 / len(df.columns))
    return df.withColumn("missing_count", missing_cells(df)).withColumn(
        "percent_missing", percent
    )


def missing_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count`, `incomplete_rows`, `missing_cells` and `missing_fraction` (incomplete row rate) per group."""
    missing_count = col("__missing")
    row_count = count("*")
    incomplete_count = count_if(missing_count > 0)
    return (
        df.withColumn("__missing", missing_cells(df))
        .groupBy(*map(column, by))
        .agg(
            row_count.alias("row_count"),
            incomplete_count.alias("incomplete_rows"),
            coalesce(F.sum(missing_count), lit(0)).alias("missing_cells"),
            try_divide(incomplete_count, row_count).alias("missing_fraction"),
        )
    )


def imputation_audit(
    df: DataFrame, defaults: Mapping[str, object] = TYPE_DEFAULTS
) -> DataFrame:
    """Count, per column, the nulls that type defaults would and would not fill, NaNs, and existing default values."""
    zero = lit(0).cast("bigint")
    metrics = {}
    for name, dtype in df.dtypes:
        value = column(name)
        has_default = dtype in defaults
        null_count = count_if(value.isNull())
        metrics[name] = {
            "filled_count": null_count if has_default else zero,
            "unfilled_count": zero if has_default else null_count,
            "nan_count": count_if(isnan(value)) if dtype in _FLOAT_TYPES else zero,
            "default_count": (
                count_if(value == defaults[dtype]) if has_default else zero
            ),
        }
    return aggregate_per_column(df, metrics)


def profile_cleaning_losses(
    df: DataFrame, rules: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count, per cleaned column, the values that are already missing, pass its rule, or would be blanked by it."""
    metrics = {}
    for rule, columns in rules.items():
        for name in columns:
            text = column(name).cast("string")
            n_present = count_if(is_present(text))
            n_valid = count_if(is_present(text) & passes_rule(rule, text))
            metrics[name] = {
                "rule_name": lit(rule),
                "missing_count": count("*") - n_present,
                "kept_count": n_valid,
                "blanked_count": n_present - n_valid,
            }
    return aggregate_per_column(df, metrics)


def text_lengths(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, and total and maximum length in code points.

    These metrics match between a source table and a correct copy.
    """
    metrics = {}
    for name in df.columns:
        length = F.length(column(name).cast("string"))
        metrics[name] = {
            "row_count": count("*"),
            "null_count": count_if(column(name).isNull()),
            "total_chars": coalesce(F.sum(length), lit(0)),
            "max_chars": coalesce(F.max(length), lit(0)),
        }
    return aggregate_per_column(df, metrics)
