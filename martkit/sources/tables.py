"""Readers for the landed Parquet tables in a data directory. Explicit schemas avoid a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.sizes import estimated_bytes, setting_bytes
from martkit.sources.feeds import BOOKS, LIQUOR, ORDERS, RATINGS

TABLE_SCHEMAS = {
    BOOKS.table: f"book_id bigint, {BOOKS.schema}",
    RATINGS.table: RATINGS.schema,
    ORDERS.table: f"{ORDERS.schema}, source_file string",
    LIQUOR.table: f"{LIQUOR.schema}, export_date date",
    "landing_lines": "file_name string, line_no bigint, feed string, line_text string",
    "branch_order_lines": "file_name string, line_no bigint, line_text string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from its `table_path` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book catalogue, one row per entry."""
    return read_table(spark, data_dir, BOOKS.table)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read book ratings, one row per review."""
    return read_table(spark, data_dir, RATINGS.table)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read electronics orders, one row per order line."""
    return read_table(spark, data_dir, ORDERS.table)


def read_liquor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read liquor sales, one row per exported invoice line."""
    return read_table(spark, data_dir, LIQUOR.table)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the landed CSV files, one row per physical line."""
    return read_table(spark, data_dir, "landing_lines")


def read_branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the branch order files, one row per physical line. Layouts vary by file."""
    return read_table(spark, data_dir, "branch_order_lines")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files before expensive per-row work. Large tables are returned unchanged.

    Each Parquet row group is read by a single task, so such a table might otherwise use only one core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = setting_bytes(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    is_small = (
        estimated_bytes(df) <= parallelism * split_bytes
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df
