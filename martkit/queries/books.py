"""Reports on the book catalogue and its ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.aggregates import count_by_feature, sum_by_feature
from martkit.operators.cleaning import cast_int
from martkit.operators.relational import explode_tokens
from martkit.operators.sketches import heavy_hitters
from martkit.plans import books
from martkit.sources.tables import read_books, read_ratings


def price_total_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast rating prices to integers and sum them per title, sorted descending."""
    return sum_by_feature(cast_int(read_ratings(spark, data_dir), "price"), "title")


def price_count_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with a price per title, sorted descending."""
    return count_by_feature(cast_int(read_ratings(spark, data_dir), "price"), "title")


def explode_book_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each book's category list into one row per item."""
    return explode_tokens(read_books(spark, data_dir), "categories", keep=["book_id"])


def category_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each category item across all book-rating pairs, most frequent first."""
    return books.category_word_counts(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def book_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct reviewer count and mean score per book, including unrated books."""
    return books.book_score_summary(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def category_scores_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean score per book category and review year."""
    return books.category_scores_by_year(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors by rating count, with their mean score."""
    return books.top_authors(read_books(spark, data_dir), read_ratings(spark, data_dir))


def helpfulness_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness votes by review score."""
    return books.helpfulness_by_score(read_ratings(spark, data_dir))


def title_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each title matches, fans out or is dropped in the books-ratings join."""
    return books.title_join_coverage(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def recover_unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched rating titles, each with a catalogue match ignoring case and whitespace, if any."""
    return books.recover_unmatched_titles(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )


def edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles linked by shared reviews as editions of the same work."""
    return books.edition_groups(read_ratings(spark, data_dir))


def approx_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for titles with over 0.2% of all ratings, the hot keys that skew the books join."""
    return heavy_hitters(read_ratings(spark, data_dir), "title", share=0.002)
