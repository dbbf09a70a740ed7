"""Approximate profiles from fixed-size sketches. Each takes one pass and shuffles only the sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from martkit.functions.numeric import is_finite
from martkit.functions.text import column
from martkit.operators.profiling import aggregate_per_column

_MERGE_GROUPS = 256


def distinct_estimates(df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Return each column's exact `value_count` and HyperLogLog `distinct_estimate`, by default within about 1%."""
    metrics = {}
    for name in df.columns:
        value = column(name)
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), log2_registers
        )
        metrics[name] = {
            "value_count": count(value),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }
    return aggregate_per_column(df, metrics)


def quantiles_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Return an `estimate` per group and percentile over the finite values, with rank error at most 1/`accuracy`."""
    value = column(value_col)
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy
    )
    grouped = df.filter(is_finite(value)).groupBy(column(group_col))
    quantiles = grouped.agg(
        count("*").alias("value_count"), estimates.alias("estimates")
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), col("estimates").alias("estimate")
    )
    return quantiles.select(column(group_col), "value_count", inline(pairs)).select(
        column(group_col), "percentile", "value_count", "estimate"
    )


def heavy_hitters(df: DataFrame, col_name: str, share: float = 0.002) -> DataFrame:
    """Return the non-null values that occur in more than `share` of the rows, with `count_estimate` and `total_rows`.

    There are no false negatives, regardless of row order. No value with a frequency below `share` / 2
    is reported, and the error of each count is at most `share` / 4 times the row count.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
    num_counters = math.ceil(16 / share)
    values = df.select(column(col_name).alias("value")).filter(col("value").isNotNull())
    # Merge in two stages so that a single task does not receive every sketch of a large scan.
    partial = values.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Grouping by a constant yields no row for empty input, where merging sketches would fail.
    merged = partial.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters})"
        ).alias("items"),
        F.sum("rows").alias("total_rows"),
    )
    frequent = merged.select(inline("items"), "total_rows").filter(
        col("count") > col("total_rows") * share * 0.75
    )
    return frequent.select(
        col("item").alias(col_name), col("count").alias("count_estimate"), "total_rows"
    )
