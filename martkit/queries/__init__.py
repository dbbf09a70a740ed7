"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each `<topic>_sql` module defines the equivalent DuckDB SQL for the queries in `<topic>`, over the same
tables and under the query's name in uppercase. The tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.queries import (
    books,
    columns,
    learning,
    liquor,
    loads,
    marts,
    quality,
    sales,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (marts, loads, sales, liquor, books, quality, learning, columns)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
