"""Projections, filters, unions, ordering and limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import posexplode, row_number, spark_partition_id
from pyspark.sql.types import StringType

from martkit.functions.text import column, split_literal


def project(
    df: DataFrame,
    derived_cols: Mapping[str, Column] | None = None,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add `derived_cols`, replacing columns of the same name in place, then keep or drop columns."""
    derived_df = df.withColumns(dict(derived_cols or {}))
    return (derived_df if keep is None else derived_df.select(*map(column, keep))).drop(
        *drop
    )


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows where `condition` is true; null counts as false."""
    return df.filter(condition)


def split_on_null(df: DataFrame, col_name: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows where `col_name` is not null and those where it is null."""
    return df.filter(column(col_name).isNotNull()), df.filter(column(col_name).isNull())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the first input's column names.

    A column that is a string in any input is cast to string in all of them. Otherwise ANSI mode
    would try to cast the strings to the other type and fail.
    """
    if len({len(df.columns) for df in dfs}) != 1:
        raise ValueError(
            "union_all needs one or more tables with the same number of columns"
        )
    fields_by_position = zip(*(df.schema.fields for df in dfs))
    string_flags = [
        any(isinstance(field.dataType, StringType) for field in fields)
        for fields in fields_by_position
    ]

    def align_types(df: DataFrame) -> DataFrame:
        pairs = zip(df.columns, string_flags)
        return df.select(
            *(
                column(name).cast("string") if is_string else column(name)
                for name, is_string in pairs
            )
        )

    return reduce(DataFrame.union, map(align_types, dfs))


def descending_order(measure: str, tiebreakers: Sequence[str] = ()) -> list[Column]:
    """Return the sort order of all ranked reports: `measure` descending, then `tiebreakers` ascending, nulls last."""
    return [
        column(measure).desc_nulls_last(),
        *(column(name).asc_nulls_last() for name in tiebreakers),
    ]


def sort_desc(
    df: DataFrame,
    measure: str,
    tiebreakers: Sequence[str] = (),
    many_ties: bool = False,
) -> DataFrame:
    """Sort by `measure` descending. Followed by a limit, this runs as a top-k without a full sort.

    Tied rows are shuffled to a single task unless `many_ties` breaks ties by source partition ID.
    """
    sort_keys = descending_order(measure, tiebreakers)
    if many_ties:
        return (
            df.withColumn("__source", spark_partition_id())
            .orderBy(*sort_keys, "__source")
            .drop("__source")
        )
    return df.orderBy(*sort_keys)


def limit_rows(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return any `num_rows` rows, or the first ones by `order_by` if given, which makes the sample repeatable."""
    sorted_df = (
        df.orderBy(*(column(name).asc_nulls_last() for name in order_by))
        if order_by
        else df
    )
    return sorted_df.limit(num_rows)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group by `measure`, ranked from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a large group shuffles k rows per task.
    """
    window = Window.partitionBy(*map(column, group_cols)).orderBy(
        *descending_order(measure, tiebreakers)
    )
    return df.withColumn(rank_col, row_number().over(window)).filter(
        column(rank_col) <= k
    )


def explode_tokens(
    df: DataFrame, col_name: str, separator: str = ", ", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a delimited string into one row per token: the `keep` columns, zero-based `item_position`, and `word`.

    Null produces no rows and an empty string produces one. Brackets and quotes are not stripped from tokens.
    """
    tokens = posexplode(split_literal(column(col_name), separator))
    return df.select(*map(column, keep), tokens.alias("item_position", "word"))
