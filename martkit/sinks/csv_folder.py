"""Read and write CSV folders with lossless round trips.

Nulls are written as unquoted empty fields and empty strings as quoted ones. Whitespace is preserved, quotes are
escaped by doubling, and backslashes are literal. Arrays, maps, structs and vectors are serialized as JSON.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from martkit.functions.text import column
from martkit.sinks.swapped_folder import SwappableFolder

_CSV_OPTIONS = {
    "escape": '"',
    # The default (NUL) makes the parser drop NUL characters from values that contain quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VectorUDT)


def create_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write CSV files with headers to a new folder. `single_file` uses one task, so reserve it for small reports."""
    _write(df, folder, "errorifexists", single_file)


def overwrite_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Stage CSV files with headers, then replace the folder once the write completes.

    A failed write leaves the previous export intact, and `df` may read from that export. See `SwappableFolder`.
    """
    SwappableFolder(df.sparkSession, folder).replace(
        lambda staging_path: create_csv(df, staging_path, single_file)
    )


def append_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Append CSV files with headers to the folder without modifying existing files."""
    _write(df, folder, "append", single_file)


def overwrite_csv_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` with `overwrite_csv` and read it back."""
    overwrite_csv(df, folder)
    return read_csv_folder(df.sparkSession, folder, df.schema)


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by this module, given the original DataFrame's `schema`."""
    nested_fields = [
        field for field in schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    csv_fields = [
        StructField(f.name, StringType() if f in nested_fields else f.dataType)
        for f in schema
    ]
    raw_df = scan_csv_folder(spark, folder, StructType(csv_fields), header=True)
    return raw_df.withColumns(
        {f.name: _deserialize_nested(column(f.name), f.dataType) for f in nested_fields}
    )


def scan_csv_folder(
    spark: SparkSession, folder: str, schema: StructType | str, header: bool
) -> DataFrame:
    """Read a CSV folder without deserializing nested columns. With `header=False`, headers are returned as rows."""
    # The reader treats both quoted and unquoted empty fields as null unless `nullValue` never occurs in the data.
    options = {
        **_CSV_OPTIONS,
        "header": header,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return (
        spark.read.options(**options)
        .schema(schema)
        .csv(SwappableFolder(spark, folder).current())
    )


def _write(df: DataFrame, folder: str, mode: str, single_file: bool) -> None:
    nested_fields = [
        field for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    csv_df = df.withColumns(
        {f.name: _serialize_nested(column(f.name), f.dataType) for f in nested_fields}
    )
    (csv_df.coalesce(1) if single_file else csv_df).write.options(
        **_CSV_OPTIONS, header=True
    ).csv(folder, mode=mode)


def _serialize_nested(col: Column, data_type: DataType) -> Column:
    return when(
        col.isNotNull(),
        to_json(vector_to_array(col) if isinstance(data_type, VectorUDT) else col),
    )


def _deserialize_nested(json_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VectorUDT):
        return when(
            json_col.isNotNull(), array_to_vector(from_json(json_col, "array<double>"))
        )
    return from_json(json_col, data_type)
