"""Monetary totals that do not depend on row order, partitioning or batching.

An amount is a struct with two fields. Most values are stored in `exact`, a decimal with scale 9,
so that half a cent always rounds up. Values too large for it are stored in `huge`, a double, so
they are still included without overflowing the sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, when

from martkit.functions.numeric import is_finite

_EXACT_AMOUNT_LIMIT = 1e15


def amount(value: Column, times: Column | None = None) -> Column:
    """Build an amount struct from `value`, optionally multiplied by the quantity `times`.

    Sums ignore the amount if either input is null or `value` is not finite.
    """
    value = value.try_cast("double")
    exact = value.try_cast("decimal(24,9)")
    approx = value
    fits_decimal = F.abs(value) < _EXACT_AMOUNT_LIMIT
    if times is not None:
        exact = exact * times.try_cast("decimal(13,3)")
        approx = approx * times.try_cast("double")
        fits_decimal = fits_decimal & (F.abs(approx) < _EXACT_AMOUNT_LIMIT)
    return struct(
        when(fits_decimal, exact).alias("exact"),
        when(~fits_decimal & is_finite(value), approx).alias("huge"),
    )


def subtotal(amounts: Column) -> Column:
    """Sum amounts without rounding, returning an amount struct that can be re-aggregated."""
    return struct(
        F.sum(amounts["exact"]).alias("exact"), F.sum(amounts["huge"]).alias("huge")
    )


def total(amounts: Column, places: int = 2) -> Column:
    """Sum amounts and round half-up, returning a double, or null if there are no values to sum."""
    exact_sum = F.round(F.sum(amounts["exact"]), places).cast("double")
    approx_sum = F.sum(amounts["huge"])
    return coalesce(exact_sum + approx_sum, exact_sum, approx_sum)
