"""Input profiling, landing file validation and data repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.operators import profiling
from martkit.operators.sketches import distinct_estimates
from martkit.plans import quality
from martkit.sources import delivery, layouts
from martkit.sources.feeds import FEEDS, ORDERS
from martkit.sources.tables import (
    read_books,
    read_branch_lines,
    read_landing_lines,
    read_liquor,
    read_orders,
    read_ratings,
    read_table,
)


def _read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.table: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def _read_raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_lines(spark, data_dir).filter(col("feed") == ORDERS.name)


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table and in the join of books and ratings."""
    return quality.input_row_counts(*_read_input_tables(spark, data_dir).values())


def describe_liquor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric and string column of the liquor data."""
    return profiling.describe(read_liquor(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories of rated books and the distinct products and order dates."""
    return quality.distinct_value_report(
        *(reader(spark, data_dir) for reader in (read_books, read_ratings, read_orders))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each ratings column."""
    return distinct_estimates(read_ratings(spark, data_dir))


def row_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the count and percentage of missing values to each liquor row."""
    return profiling.with_missing_stats(read_liquor(spark, data_dir))


def missing_row_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rows with at least one missing value in each input table."""
    return quality.profile_tables(
        _read_input_tables(spark, data_dir), profiling.missing_summary
    ).drop("missing_cells")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per input column, nulls filled by the type default, unfilled nulls and values equal to the default."""
    return quality.profile_tables(
        _read_input_tables(spark, data_dir), profiling.imputation_audit
    )


def cleaner_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values kept and blanked by each cleaning rule of the books mart."""
    return quality.cleaner_loss_report(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all books and ratings, realigning fields shifted to the right by a misparsed quote."""
    books_df = quality.realign_books(read_books(spark, data_dir)).withColumn(
        "table_name", lit("books")
    )
    ratings_df = quality.realign_ratings(read_ratings(spark, data_dir)).withColumn(
        "table_name", lit("book_ratings")
    )
    combined_df = books_df.unionByName(ratings_df, allowMissingColumns=True)
    return combined_df.select(
        "table_name",
        "shifted_by",
        *combined_df.drop("table_name", "shifted_by").columns,
    )


def check_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file's header against its feed's most common header and count malformed lines."""
    return delivery.check_files(read_landing_lines(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's schema from its header and all of its values."""
    return delivery.infer_schemas(read_landing_lines(spark, data_dir))


def union_inferred_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema for each order landing file, then union the files by position, widening to common types."""
    return delivery.union_inferred(
        _read_raw_order_lines(spark, data_dir), ORDERS.columns
    )


def read_order_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order landing files, resolving columns by header name to handle reordered columns."""
    return delivery.read_by_header(_read_raw_order_lines(spark, data_dir), ORDERS)


def read_branch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch order files into one typed table, handling missing, extra, reordered and renamed columns."""
    return layouts.read_by_layout(
        read_branch_lines(spark, data_dir), ORDERS, layouts.ORDER_ALIASES
    )


def branch_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift for each branch order file: missing columns, unused headers and column reordering."""
    return layouts.detect_layout_drift(
        read_branch_lines(spark, data_dir), ORDERS, layouts.ORDER_ALIASES
    )
