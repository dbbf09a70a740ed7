"""Build a mart, overwrite its table in `store` (a new scratch store by default), and return the stored rows.

These queries read the landed tables. Use `refresh.replace_mart` with `refresh.from_files` to build from CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import marts, refresh
from martkit.sinks.stores import TableStore, create_scratch_store
from martkit.sources.tables import read_liquor, read_orders


def _refresh_and_read_mart(
    mart: refresh.Mart, spark: SparkSession, data_dir: str, store: TableStore | None
) -> DataFrame:
    store = store or create_scratch_store(spark)
    refresh.replace_mart(mart, refresh.from_tables(spark, data_dir), store)
    return store.read(mart.table)


def electronics_mart(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Enrich order lines with location, calendar and category columns, and fill nulls by data type."""
    return _refresh_and_read_mart(refresh.ELECTRONICS_MART, spark, data_dir, store)


def liquor_mart(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Enrich invoice lines with calendar columns and store coordinates, and fill nulls by data type."""
    return _refresh_and_read_mart(refresh.LIQUOR_MART, spark, data_dir, store)


def books_mart(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Join books to ratings, fill nulls and replace invalid values with empty strings."""
    return _refresh_and_read_mart(refresh.BOOKS_MART, spark, data_dir, store)


def books_mart_uncleaned(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Join books to ratings, drop the title and convert price and review time, without applying cleaning rules."""
    return _refresh_and_read_mart(refresh.UNCLEANED_BOOKS_MART, spark, data_dir, store)


def books_mart_typed(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Join books to ratings and parse numbers, years and timestamps."""
    return _refresh_and_read_mart(refresh.TYPED_BOOKS_MART, spark, data_dir, store)


def electronics_mart_validated(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Build the validated electronics mart, quarantining empty, header and invalid rows with a reject reason."""
    validated_df = marts.validate_orders(read_orders(spark, data_dir))
    return marts.store_validated(
        validated_df,
        store or create_scratch_store(spark),
        "electronicsDataMartValidated",
    )


def liquor_mart_validated(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Build the validated liquor mart, quarantining rows with a missing or invalid date or amount."""
    validated_df = marts.validate_liquor(read_liquor(spark, data_dir))
    return marts.store_validated(
        validated_df, store or create_scratch_store(spark), "liquorDataMartValidated"
    )
