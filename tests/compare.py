"""Helpers that compare Spark results with expected rows and with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.workspace import create_small_df

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def evaluate(
    spark: SparkSession, expression: Callable, values: Iterable, dtype: str = "string"
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    # The shuffle stops the optimizer from evaluating the expression itself, so the test exercises generated code.
    df = create_small_df(
        spark, enumerate(values), f"place int, value {dtype}"
    ).repartition(1)
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, with a float tolerance to allow for summation order."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left!r:.600}\nexpected {right!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run in DuckDB over `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result, expected.fetchall(), ordered)
