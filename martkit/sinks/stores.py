"""The interface that jobs use to store named tables, and its Parquet implementation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import column
from martkit.workspace import new_folder


class TableExistsError(Exception):
    """Raised when creating a table that already exists. The existing table is unchanged."""


class TableStore(Protocol):
    """A set of named tables. A name is an identifier, optionally qualified as `schema.table`."""

    spark: SparkSession

    def replace(self, table: str, rows: DataFrame) -> None:
        """Drop the table if it exists, then create and populate it."""

    def create(self, table: str, rows: DataFrame) -> None:
        """Create and populate the table. Raise `TableExistsError` if it already exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def count(self, table: str, non_null_cols: Sequence[str] = ()) -> tuple[int, ...]:
        """Return the row count, followed by the non-null count of each column in `non_null_cols`."""


def validate_table_name(table: str) -> str:
    """Return `table` if it is safe to use in a path or SQL statement; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"{table!r} is not a valid table name")
    return table


@dataclass(frozen=True)
class ParquetStore:
    """Stores each table as a Parquet folder under `root`. Spark's commit protocol makes task retries safe."""

    spark: SparkSession
    root: str

    def replace(self, table: str, rows: DataFrame) -> None:
        rows.write.parquet(self._path(table), mode="overwrite")

    def create(self, table: str, rows: DataFrame) -> None:
        try:
            rows.write.parquet(self._path(table), mode="errorifexists")
        except AnalysisException as error:
            if error.getCondition() == "PATH_ALREADY_EXISTS":
                raise TableExistsError(table) from None
            raise

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def count(self, table: str, non_null_cols: Sequence[str] = ()) -> tuple[int, ...]:
        return tuple(
            self.read(table)
            .agg(F.count("*"), *(F.count(column(name)) for name in non_null_cols))
            .first()
        )

    def _path(self, table: str) -> str:
        return f"{self.root}/{validate_table_name(table)}"


def create_scratch_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in the shared folder for runs with no configured target."""
    return ParquetStore(spark, new_folder(spark, "tables"))


def replace_and_read(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Replace the table and read it back."""
    store.replace(table, rows)
    return store.read(table)
