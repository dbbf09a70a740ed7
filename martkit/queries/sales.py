"""Electronics revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.enrich import categorize_mapping
from martkit.plans import sales
from martkit.sources.tables import read_liquor, read_orders, read_ratings


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and product."""
    return sales.product_revenue(read_orders(spark, data_dir), "day")


def revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by ISO week number and product across all years."""
    return sales.product_revenue(read_orders(spark, data_dir), "week")


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month of year and product across all years."""
    return sales.product_revenue(read_orders(spark, data_dir), "month")


def revenue_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar year and product."""
    return sales.product_revenue(read_orders(spark, data_dir), "year")


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly, monthly and yearly product revenue in one table, with periods qualified by year."""
    return sales.revenue_by_period(read_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return sales.top_products(read_orders(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each state."""
    return sales.top_products_by_state(read_orders(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and revenue by the state and city of the purchase address."""
    return sales.revenue_by_city(read_orders(spark, data_dir))


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product category alongside the previous month's revenue."""
    return sales.category_revenue_by_month(read_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in which each pair of products co-occurs."""
    return sales.products_bought_together(read_orders(spark, data_dir))


def revenue_by_business_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from electronics, liquor and priced book ratings in one table."""
    input_dfs = (
        reader(spark, data_dir) for reader in (read_orders, read_liquor, read_ratings)
    )
    return sales.revenue_by_business_line(*input_dfs)


def fill_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or zero prices from the same product's other order lines."""
    return sales.fill_prices(
        read_orders(spark, data_dir).select("order_id", "product", "price_each")
    )


def categorize_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize order lines with the ID-to-name mapping, using each name as both keyword and label."""
    return categorize_mapping(
        read_orders(spark, data_dir).select("order_id", "product"), "product"
    )
