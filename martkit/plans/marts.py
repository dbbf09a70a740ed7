"""The three marts, each in a standard variant that imputes and blanks values and a corrected variant that does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekofyear

from martkit.functions import dates, reviews
from martkit.functions.numeric import is_finite
from martkit.functions.text import is_present
from martkit.operators import enrich
from martkit.operators.cleaning import (
    cast_int,
    clean_columns,
    impute_by_type,
    with_reject_reason,
)
from martkit.operators.joins import inner_join
from martkit.operators.relational import split_on_null
from martkit.sinks.stores import TableStore

# The columns that each cleaning rule is applied to in the books mart.
BOOK_RULES = {
    "text": ("title", "description", "authors", "publisher", "categories"),
    "url": ("image", "preview_link", "info_link"),
    "number": ("published_date", "ratings_count"),
}
RATING_RULES = {
    "text": ("user_id",),
    "number": ("review_score", "review_time", "price"),
    "ratio": ("review_helpfulness",),
}

Rules = Mapping[str, Sequence[str]]


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Parse the order date and add location, calendar and category columns. Nulls are preserved."""
    return (
        orders.transform(enrich.parse_date, "order_date")
        .transform(enrich.split_address, "purchase_address")
        .transform(enrich.date_parts, "order_date")
        .transform(enrich.categorize_keywords, "product")
    )


def electronics_mart(orders: DataFrame) -> DataFrame:
    """Enrich order lines and impute nulls by type. Empty rows and repeated header rows are retained."""
    return impute_by_type(enrich_orders(orders))


def liquor_mart(sales: DataFrame) -> DataFrame:
    """Add calendar columns and coordinates to invoice lines, imputing nulls by type. Unknown locations get (0, 0)."""
    return (
        sales.transform(enrich.date_parts_from_text, "sale_date")
        .transform(enrich.point_to_lat_lon, "store_location")
        .transform(impute_by_type)
    )


def convert_ratings(ratings: DataFrame) -> DataFrame:
    """Cast `price` to an integer and format `review_time` as a UTC string."""
    return ratings.transform(cast_int, "price").transform(
        enrich.epoch_to_text, "review_time"
    )


def books_mart(
    books: DataFrame,
    ratings: DataFrame,
    book_rules: Rules = BOOK_RULES,
    rating_rules: Rules = RATING_RULES,
) -> DataFrame:
    """Inner-join books and ratings on title, with nulls imputed and invalid values blanked.

    The default rules blank every review time, every full publication date and every all-digit title;
    omit a column from the rules to preserve its values.
    """
    return _clean_and_join(books, book_rules, convert_ratings(ratings), rating_rules)


def books_mart_slim(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the books mart from only the core book, reviewer and score columns. Long text columns are not read."""
    slim_books = books.select("book_id", "title", "categories")
    slim_ratings = ratings.select(
        "title", "user_id", "review_score", "review_helpfulness"
    )
    book_rules = _applicable_rules(slim_books, BOOK_RULES)
    rating_rules = _applicable_rules(slim_ratings, RATING_RULES)
    return _clean_and_join(slim_books, book_rules, slim_ratings, rating_rules)


def _applicable_rules(df: DataFrame, rules: Rules) -> Rules:
    return {
        rule: [name for name in col_names if name in df.columns]
        for rule, col_names in rules.items()
    }


def _clean_and_join(
    books: DataFrame, book_rules: Rules, ratings: DataFrame, rating_rules: Rules
) -> DataFrame:
    """Clean both sides and join on the raw title. Cleaning first avoids rechecking a description for every rating."""

    def clean_side(df: DataFrame, rules: Rules) -> DataFrame:
        keyed_df = df.filter(col("title").isNotNull()).withColumn(
            "__title", col("title")
        )
        return clean_columns(impute_by_type(keyed_df), rules)

    cleaned_ratings = clean_side(ratings, rating_rules).drop("title")
    return inner_join(
        clean_side(books, book_rules), cleaned_ratings, "__title", keep_key=False
    )


def books_mart_uncleaned(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join books to converted ratings, drop the title and impute nulls, without applying cleaning rules."""
    return impute_by_type(
        inner_join(books, convert_ratings(ratings), "title", keep_key=False)
    )


def books_mart_typed(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a typed books mart that preserves times, cents, years and all-digit titles. Invalid values become null."""
    helpful_votes, total_votes = reviews.votes(col("review_helpfulness"))
    year = reviews.published_year(col("published_date"))
    typed_ratings = ratings.select(
        "title",
        "user_id",
        reviews.parse_unsigned_number(col("price")).alias("price"),
        reviews.parse_unsigned_number(col("review_score")).alias("review_score"),
        helpful_votes.alias("helpful_votes"),
        total_votes.alias("total_votes"),
        dates.epoch_text(reviews.parse_epoch_seconds(col("review_time"))).alias(
            "reviewed_at"
        ),
    )
    # `book_id` is assigned on landing, so books read directly from files do not have it.
    book_cols = ["book_id", "title"] if "book_id" in books.columns else ["title"]
    return inner_join(
        books.select(*book_cols, year.alias("published_year")), typed_ratings, "title"
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add `order_day`, trimmed city and state, a category (including monitors) and `reject_reason` to order lines."""
    product = col("product")
    enriched_df = (
        orders.withColumn(
            "order_day",
            dates.parse_date_strict(col("order_date"), dates.ORDER_DATE_FORMAT),
        )
        .transform(enrich.split_address, "purchase_address", trim=True)
        .transform(
            enrich.categorize_keywords,
            "product",
            (*enrich.PRODUCT_RULES, ("Monitor", "Monitor")),
        )
    )
    reject_conditions = {
        "product": ~is_present(product),
        "header": product == "Product",
        "date": col("order_day").isNull(),
        "amount": col("quantity_ordered").isNull() | ~is_finite(col("price_each")),
    }
    return with_reject_reason(enriched_df, reject_conditions)


def validate_liquor(sales: DataFrame) -> DataFrame:
    """Add calendar columns derived from the parsed date, validated coordinates and `reject_reason` to invoice lines."""
    day = col("sale_day")
    calendar_cols = {
        "year": dates.format_year(day),
        "month": dates.format_month(day),
        "week": weekofyear(day),
        "iso_year": dates.iso_year(day),
    }
    enriched_df = (
        sales.withColumn(
            "sale_day",
            dates.parse_date_strict(col("sale_date"), dates.SALE_DATE_FORMAT),
        )
        .withColumns(calendar_cols)
        .transform(enrich.with_valid_location, "store_location")
    )
    return with_reject_reason(
        enriched_df, {"date": day.isNull(), "amount": ~is_finite(col("sale_dollars"))}
    )


def store_validated(
    validated_df: DataFrame, store: TableStore, table: str
) -> DataFrame:
    """Overwrite `table` with valid rows and `<table>Quarantine` with rejected rows; return the union of both tables."""
    rejected_df, valid_df = split_on_null(validated_df, "reject_reason")
    quarantine_table = f"{table}Quarantine"
    store.replace(table, valid_df.drop("reject_reason"))
    store.replace(quarantine_table, rejected_df)
    return store.read(table).unionByName(
        store.read(quarantine_table), allowMissingColumns=True
    )
