"""Consecutive row numbering for tables of any size, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from martkit.functions.text import column
from martkit.operators.joins import lookup
from martkit.operators.relational import descending_order
from martkit.workspace import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the bigint column `output_col`: the zero-based row index in `order_by` order, which must have no ties.

    Each range partition of a distributed sort numbers its own rows. Only one row count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright(column(output_col), _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    partition_offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return sorted_df.withColumn(
        output_col, partition_offset + column(output_col) % (1 << _ROW_BITS)
    )


def index_labels(df: DataFrame, input_col: str, output_col: str = "label") -> DataFrame:
    """Add `output_col`: 0.0 for the most frequent value of `input_col`, 1.0 for the next, ties in code point order.

    Null values get a null label. Unlike MLlib's StringIndexer, the values need not fit in one machine's memory.
    """
    counts = (
        df.filter(column(input_col).isNotNull())
        .groupBy(column(input_col))
        .agg(count("*").alias("__rows"))
    )
    labels = with_row_index(counts, descending_order("__rows", [input_col]), output_col)
    return lookup(
        df,
        labels.select(column(input_col), column(output_col).cast("double")),
        input_col,
    )
