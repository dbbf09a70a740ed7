"""Data-quality reports and repairs across the feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from martkit.functions.text import NUMBER_PATTERN, RATIO_PATTERN, URL
from martkit.operators import profiling
from martkit.operators.aggregates import distinct_values, row_count
from martkit.operators.enrich import parse_date
from martkit.operators.realign import realign_rows
from martkit.plans.books import rated_categories, title_join_coverage
from martkit.plans.marts import BOOK_RULES, RATING_RULES

# Expected patterns for the columns after `description` (books) and `profile_name` (ratings). `None` means free text.
_LIST_PATTERN = r"\[.*\]"
BOOK_COLUMN_PATTERNS = {
    "authors": _LIST_PATTERN,
    "image": URL,
    "preview_link": URL,
    "publisher": None,
    "published_date": r"\d{4}(-\d{2}){0,2}",
    "info_link": URL,
    "categories": _LIST_PATTERN,
    "ratings_count": r"\d{1,3}(\.0)?",
}
RATING_COLUMN_PATTERNS = {
    "review_helpfulness": rf"(?=.*/){RATIO_PATTERN}",
    "review_score": rf"(?=.{{1,4}}\z){NUMBER_PATTERN}",
    "review_time": r"-?\d{9,13}",
    "review_summary": None,
    "review_text": None,
}


def profile_tables(
    tables: Mapping[str, DataFrame],
    profile_fn: Callable[[DataFrame], DataFrame],
    label_col: str = "table_name",
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results, with the table name in the first column."""
    profiles = (
        profile_fn(df).select(lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def input_row_counts(
    books: DataFrame, ratings: DataFrame, orders: DataFrame, liquor: DataFrame
) -> DataFrame:
    """Return the `row_count` of each input `dataset` and of the books-ratings join ('books_joined')."""
    join_count = title_join_coverage(books, ratings).agg(
        lit("books_joined"), coalesce(F.sum("mart_rows"), lit(0))
    )
    tables = {
        "books": books,
        "book_ratings": ratings,
        "electronics_orders": orders,
        "liquor_sales": liquor,
    }
    return profile_tables(tables, row_count, "dataset").union(join_count)


def distinct_value_report(
    books: DataFrame, ratings: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the distinct products, order dates and categories of rated books."""
    categories = rated_categories(books, ratings).select(
        lit("categories"), "categories"
    )
    return distinct_values(
        parse_date(orders, "order_date"), ["product", "order_date"]
    ).union(categories)


def cleaner_loss_report(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report how the books mart's cleaning rules would affect the raw values of each column they apply to."""
    return profiling.profile_cleaning_losses(books, BOOK_RULES).union(
        profiling.profile_cleaning_losses(ratings, RATING_RULES)
    )


def realign_books(books: DataFrame) -> DataFrame:
    """Realign columns shifted by a split `description` and record the offset in `shifted_by`."""
    return realign_rows(books, "description", BOOK_COLUMN_PATTERNS)


def realign_ratings(ratings: DataFrame) -> DataFrame:
    """Realign columns shifted by a split `profile_name` and record the offset in `shifted_by`."""
    return realign_rows(ratings, "profile_name", RATING_COLUMN_PATTERNS)
