"""Liquor sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.sketches import quantiles_by_group
from martkit.plans import liquor
from martkit.sinks.stores import TableStore, replace_and_read, create_scratch_store
from martkit.sources.tables import read_liquor


def liquor_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bottles, liters and revenue by month and category."""
    return liquor.sales_by_month(read_liquor(spark, data_dir))


def liquor_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by revenue for each year."""
    return liquor.top_stores(read_liquor(spark, data_dir))


def liquor_sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store counts and revenue by quarter-degree grid cell."""
    return liquor.sales_grid(read_liquor(spark, data_dir))


def liquor_export_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's late-arriving invoice lines (exported after month end) and maximum export delay."""
    return liquor.export_delays(read_liquor(spark, data_dir))


def liquor_resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue in the base mart with revenue after deduplicating resent and corrected lines."""
    return liquor.resend_impact(read_liquor(spark, data_dir))


def fill_store_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from the same store's other invoice lines."""
    invoice_lines_df = read_liquor(spark, data_dir).select(
        "invoice_line_id", "store_number", "store_location"
    )
    return liquor.fill_store_locations(invoice_lines_df)


def liquor_store_history(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 store dimension with each store's location and line count per validity period."""
    history_df = liquor.store_history(read_liquor(spark, data_dir))
    return replace_and_read(
        store or create_scratch_store(spark), liquor.STORE_HISTORY_TABLE, history_df
    )


def store_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into eight sales territories with ten iterations of k-means on their coordinates."""
    return liquor.store_territories(read_liquor(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and upper percentiles of invoice line amounts per category."""
    return quantiles_by_group(
        read_liquor(spark, data_dir),
        "category_name",
        "sale_dollars",
        (25, 50, 75, 90, 99),
    )
