"""Repair rows where a misparsed quote split a text field and shifted the following fields to the right."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from martkit.functions.text import column, matches


def realign_rows(
    df: DataFrame,
    split_col: str,
    patterns: Mapping[str, str | None],
    max_shift: int = 2,
) -> DataFrame:
    """Move shifted fields back, append the fragments to `split_col`, and add `shifted_by`.

    `patterns` maps the columns after `split_col`, in file order, to the regex their values usually
    match, or None for free text. A row is realigned only if its fields then match more patterns than
    before and the fields merged into `split_col` look like fragments. Fields shifted past the last
    column were lost when the file was read, and are returned as null.
    """
    columns = list(patterns)
    shifts = range(1, min(max_shift, len(columns) - 1) + 1)

    def is_match(name: str, pattern: str) -> Column:
        return coalesce(matches(column(name), pattern), lit(False))

    def score(shift: int) -> Column:
        pairs = zip(columns[shift:], patterns.values())
        return reduce(
            add,
            (is_match(name, pattern).cast("int") for name, pattern in pairs if pattern),
            lit(0),
        )

    def has_closing_quote(shift: int) -> Column:
        # The split happened at a comma inside a quoted field, so the last fragment ends with its closing quote.
        return column(columns[shift - 1]).endswith('"')

    scores = [struct(score(0).alias("score"), lit(0).alias("restraint"))] + [
        when(
            has_closing_quote(shift),
            struct(score(shift).alias("score"), lit(-shift).alias("restraint")),
        )
        for shift in shifts
    ]
    is_suspect = reduce(or_, map(has_closing_quote, shifts), lit(False))
    scored = df.withColumn(
        "shifted_by",
        when(is_suspect, -array_max(array(*scores))["restraint"]).otherwise(0),
    )

    shifted_by = col("shifted_by")
    values = array(*map(column, columns))
    merged_text = array_join(
        array_prepend(F.slice(values, 1, shifted_by), column(split_col)), ","
    )
    realigned_cols = {
        name: get(values, shifted_by + index) for index, name in enumerate(columns)
    }
    repaired_cols = {split_col: merged_text, **realigned_cols}
    return scored.withColumns(
        {
            name: when(shifted_by > 0, value).otherwise(column(name))
            for name, value in repaired_cols.items()
        }
    )
