"""Individual mart transformations, each run in isolation over a full input to inspect its effect on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.operators import cleaning, enrich, profiling, relational
from martkit.operators.joins import inner_join
from martkit.plans.marts import BOOK_RULES, RATING_RULES
from martkit.sources.tables import read_books, read_liquor, read_orders, read_ratings


def order_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order ID, product and unrounded value of each order line."""
    derived_cols = {"line_value": col("quantity_ordered") * col("price_each")}
    return relational.project(
        read_orders(spark, data_dir),
        derived_cols,
        keep=["order_id", "product", "line_value"],
    )


def incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with at least one missing value."""
    return relational.filter_rows(
        profiling.with_missing_stats(read_orders(spark, data_dir)),
        col("missing_count") > 0,
    )


def whole_rating_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's raw price and the integer price used by the books mart."""
    ratings = read_ratings(spark, data_dir).select(
        "title", col("price").alias("written_price"), "price"
    )
    return cleaning.cast_int(ratings, "price")


def filled_liquor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the liquor sales by column type."""
    return cleaning.impute_by_type(read_liquor(spark, data_dir))


def _read_cleaned_books(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    col_names = BOOK_RULES[rule]
    return cleaning.clean_columns(
        read_books(spark, data_dir).select("book_id", *col_names), {rule: col_names}
    )


def cleaned_book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books' text columns with all-digit values and URLs blanked."""
    return _read_cleaned_books(spark, data_dir, "text")


def cleaned_book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books' link columns with non-URL values blanked."""
    return _read_cleaned_books(spark, data_dir, "url")


def cleaned_book_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books' publication date and ratings count with everything but plain numbers blanked."""
    return _read_cleaned_books(spark, data_dir, "number")


def cleaned_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's helpfulness, blanked unless it is a number or a ratio."""
    ratings = read_ratings(spark, data_dir).select(
        "title", "user_id", *RATING_RULES["ratio"]
    )
    return cleaning.clean_columns(ratings, {"ratio": RATING_RULES["ratio"]})


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each order line using the product keyword rules."""
    return enrich.categorize_keywords(
        read_orders(spark, data_dir).select("order_id", "product"), "product"
    )


def rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join books and ratings on the exact title, leaving all values unchanged."""
    return inner_join(
        read_books(spark, data_dir), read_ratings(spark, data_dir), "title"
    )


def liquor_lines_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all invoice lines by sale amount, descending."""
    lines = read_liquor(spark, data_dir).select(
        "invoice_line_id", "store_number", "sale_dollars"
    )
    return relational.sort_desc(
        lines, "sale_dollars", ["invoice_line_id", "store_number"], many_ties=True
    )


def sample_books(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return a deterministic sample for previews: the first `rows` books by `book_id` (ingestion order)."""
    return relational.limit_rows(
        read_books(spark, data_dir), rows, order_by=["book_id"]
    )


def all_sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order lines, invoice lines and book ratings by position. The price becomes a string, as in the ratings."""
    return relational.union_all(
        read_orders(spark, data_dir).select(
            lit("electronics").alias("business_line"), "product", "price_each"
        ),
        read_liquor(spark, data_dir).select(
            lit("liquor"), "item_description", "sale_dollars"
        ),
        read_ratings(spark, data_dir).select(lit("books"), "title", "price"),
    ).toDF("business_line", "item", "price")


def liquor_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's date and ISO week, with the year and month taken from the raw date string."""
    return enrich.date_parts_from_text(
        read_liquor(spark, data_dir).select("invoice_line_id", "sale_date"), "sale_date"
    )


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's raw and parsed date."""
    orders = read_orders(spark, data_dir).select(
        "order_id", col("order_date").alias("written_date"), "order_date"
    )
    return enrich.parse_date(orders, "order_date")


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's year, month, day and ISO week."""
    return enrich.date_parts(
        order_dates(spark, data_dir).drop("written_date"), "order_date", with_day=True
    )


def review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rating's review time as a UTC string."""
    return enrich.epoch_to_text(
        read_ratings(spark, data_dir).select("title", "user_id", "review_time"),
        "review_time",
    )


def store_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each invoice line's latitude and longitude, without validation."""
    lines = read_liquor(spark, data_dir).select("invoice_line_id", "store_location")
    return enrich.point_to_lat_lon(lines, "store_location")


def order_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and state from each order line's address."""
    return enrich.split_address(
        read_orders(spark, data_dir).select("order_id", "purchase_address"),
        "purchase_address",
    )
