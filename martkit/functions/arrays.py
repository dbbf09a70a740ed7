"""Arithmetic on arrays of doubles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    expr,
    lit,
    sqrt,
    transform,
    when,
)


def sum_elements(col_name: str, size: int) -> Column:
    """Sum an array column element-wise across rows, using scalar sums so Spark can apply partial aggregation."""
    return expr(
        "array({})".format(
            ", ".join(f"sum(`{col_name}`[{index}])" for index in range(size))
        )
    )


def all_finite(values: Column) -> Column:
    """Check that no element is NaN or infinite. May be null (false in a filter) if the array or an element is null."""
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(values, lit(text).cast("float"))
        for text in ("NaN", "Infinity", "-Infinity")
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def as_shares(values: Column) -> Column:
    """Normalize `values` to sum to 1, or return zeros if their sum is zero."""
    return _divide_by_aggregate(values, lambda x: x, lambda total: total)


def unit_length(values: Column) -> Column:
    """L2-normalize `values`. A zero vector is left unchanged."""
    return _divide_by_aggregate(values, lambda x: x * x, sqrt)


def _divide_by_aggregate(
    values: Column,
    term_fn: Callable[[Column], Column],
    divisor_fn: Callable[[Column], Column],
) -> Column:
    # Divide in the `finish` function of F.aggregate so the total is computed once, not once per element.
    def divide(total: Column) -> Column:
        return transform(
            values, lambda x: when(total != 0, x / divisor_fn(total)).otherwise(0.0)
        )

    return aggregate(values, lit(0.0), lambda acc, x: acc + term_fn(x), divide)
