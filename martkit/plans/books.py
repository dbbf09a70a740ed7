"""Reports over the book catalogue and its ratings.

Ratings are pre-aggregated by title before joining to books, so a bestseller contributes only one row to a join.
Titles are compared exactly, and null titles never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    struct,
    trim,
    try_divide,
    unhex,
    when,
)

from martkit.functions import dates, reviews
from martkit.functions.text import is_present
from martkit.operators.aggregates import token_frequency
from martkit.operators.cleaning import clean_columns
from martkit.operators.components import connected_components
from martkit.operators.joins import lookup
from martkit.operators.relational import sort_desc, top_per_group
from martkit.workspace import materialize


def _drop_null_titles(df: DataFrame) -> DataFrame:
    return df.filter(col("title").isNotNull())


def _with_score(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("score", reviews.valid_score(col("review_score")))


def _score_aggregates() -> list[Column]:
    return [
        count("*").alias("rating_count"),
        count("score").alias("scored_count"),
        F.sum("score").alias("score_sum"),
    ]


def book_score_summary(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each book's rating count, distinct reviewer count and mean valid score. Unrated books get zero counts."""
    reviewer_count = count_distinct(nullif("user_id", lit(""))).alias("reviewer_count")
    title_stats = (
        _with_score(_drop_null_titles(ratings))
        .groupBy("title")
        .agg(*_score_aggregates(), reviewer_count)
    )
    counts = (
        coalesce(name, lit(0)).alias(name)
        for name in ("rating_count", "reviewer_count", "scored_count")
    )
    mean = try_divide("score_sum", "scored_count").alias("mean_score")
    return lookup(books.select("book_id", "title"), title_stats, "title").select(
        "book_id", "title", *counts, mean
    )


def category_scores_by_year(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the book-rating pair count and mean valid score per cleaned `categories` value and UTC `review_year`."""
    year = F.year(
        dates.epoch_seconds_to_date(reviews.parse_epoch_seconds(col("review_time")))
    ).alias("review_year")
    title_years = (
        _with_score(_drop_null_titles(ratings))
        .groupBy("title", year)
        .agg(*_score_aggregates())
    )
    # Ten-digit epoch seconds end in the year 2286, which bounds the size of each title's array.
    yearly_stats = collect_list(
        struct("review_year", "rating_count", "scored_count", "score_sum")
    ).alias("years")
    book_categories = clean_columns(
        books.select("title", "categories"), {"text": ["categories"]}
    )
    joined = lookup(
        book_categories,
        title_years.groupBy("title").agg(yearly_stats),
        "title",
        "inner",
    )
    grouped = joined.select("categories", inline("years")).groupBy(
        "categories", "review_year"
    )
    mean = try_divide(F.sum("score_sum"), F.sum("scored_count"))
    return grouped.agg(
        F.sum("rating_count").alias("rating_count"), mean.alias("mean_score")
    )


def rated_categories(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count book-rating `pairs` per `categories` value of rated books, treating null as an empty string."""
    book_categories = books.select(
        "title", coalesce("categories", lit("")).alias("categories")
    )
    rated_books = lookup(
        book_categories,
        _drop_null_titles(ratings).groupBy("title").count(),
        "title",
        "inner",
    )
    return rated_books.groupBy("categories").agg(F.sum("count").alias("pairs"))


def category_word_counts(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each category token across all book-rating pairs, most frequent first."""
    return token_frequency(
        rated_categories(books, ratings), "categories", weight="pairs"
    )


def top_authors(books: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` authors whose titles have the most ratings, with their `title_count` and `mean_score`."""
    authors = _drop_null_titles(books).select(
        "title", explode(reviews.author_names(col("authors"))).alias("author")
    )
    title_stats = (
        _with_score(_drop_null_titles(ratings))
        .groupBy("title")
        .agg(*_score_aggregates())
    )
    by_author = lookup(authors, title_stats, "title").distinct().groupBy("author")
    totals = by_author.agg(
        count("*").alias("title_count"),
        F.sum("rating_count").alias("rating_count"),
        try_divide(F.sum("score_sum"), F.sum("scored_count")).alias("mean_score"),
    )
    top_k = sort_desc(
        totals.filter(col("rating_count") > 0), "rating_count", ["author"]
    ).limit(k)
    return top_per_group(
        top_k, [], "rating_count", ["author"], k, "author_rank"
    ).select("author_rank", *totals.columns)


def helpfulness_by_score(ratings: DataFrame) -> DataFrame:
    """Return the review count, count of reviews with valid votes, and helpful vote share per integer `stars` value."""
    helpful, total = reviews.votes(col("review_helpfulness"))
    stars = floor("score").cast("int")
    parsed = _with_score(ratings).select(
        stars.alias("stars"), helpful.alias("yes"), total.alias("all")
    )
    has_valid_votes = (col("all") > 0) & (col("yes") <= col("all"))
    helpful_votes, total_votes = (
        F.sum(when(has_valid_votes, col(name)).otherwise(0)) for name in ("yes", "all")
    )
    return parsed.groupBy("stars").agg(
        count("*").alias("review_count"),
        count_if(has_valid_votes).alias("voted_count"),
        helpful_votes.alias("helpful_votes"),
        total_votes.alias("total_votes"),
        try_divide(helpful_votes, total_votes).alias("helpful_share"),
    )


def title_join_coverage(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Derive each title's match status and output size in the books join from row counts, without running the join."""
    combined = books.select("title", lit(True).alias("is_book")).union(
        ratings.select("title", lit(False))
    )
    counts = combined.groupBy("title").agg(
        count_if("is_book").alias("book_rows"),
        count_if(~col("is_book")).alias("rating_rows"),
    )
    untitled = col("title").isNull()
    book_rows = col("book_rows")
    rating_rows = col("rating_rows")
    status = (
        when(untitled, "untitled")
        .when(book_rows == 0, "unknown")
        .when(rating_rows == 0, "unrated")
        .when(book_rows > 1, "multiplied")
        .otherwise("matched")
    )
    return counts.withColumns(
        {
            "mart_rows": when(untitled, 0).otherwise(book_rows * rating_rows),
            "status": status,
        }
    )


def recover_unmatched_titles(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Match each rated `title` dropped by the books join to catalogue titles that differ only in case or whitespace.

    `catalogue_title` is the first of these `candidates` in code point order, or null if there are none.
    """
    normalized_title = lower(trim(regexp_replace("title", r"\s+", " "))).alias(
        "loose_title"
    )
    book_titles = _drop_null_titles(books).select("title").distinct()
    variants = book_titles.groupBy(normalized_title)
    variants = variants.agg(
        F.min("title").alias("catalogue_title"), count("*").alias("candidates")
    )
    counts = (
        _drop_null_titles(ratings)
        .groupBy("title")
        .agg(count("*").alias("rating_count"))
    )
    unmatched = materialize(
        counts.join(book_titles, "title", "left_anti").select("*", normalized_title),
        "unmatched",
    )
    return (
        lookup(unmatched, variants, "loose_title")
        .drop("loose_title")
        .fillna({"candidates": 0})
    )


def edition_groups(ratings: DataFrame) -> DataFrame:
    """Group titles that share a review, directly or transitively, returning `title`, `group_title` and `group_size`."""
    members = connected_components(_edition_links(_drop_null_titles(ratings))).toDF(
        "title", "group_title"
    )
    sizes = members.groupBy("group_title").agg((count("*") + 1).alias("group_size"))
    grouped = lookup(members, sizes, "group_title").union(
        sizes.select("group_title", "group_title", "group_size")
    )
    titles = (
        _drop_null_titles(ratings)
        .select("title")
        .distinct()
        .join(grouped, "title", "left")
    )
    return titles.withColumn("group_title", coalesce("group_title", "title")).fillna(
        {"group_size": 1}
    )


def _edition_links(ratings: DataFrame) -> DataFrame:
    """Build edges from each review's titles to its first title, rather than pairwise, so edge count grows linearly.

    A review is identified by its user, time and full text, shuffled as a SHA-256 digest.
    """
    user, time, text = (col(name) for name in ("user_id", "review_time", "review_text"))
    review_key = concat_ws(":", length(user), length(time), user, time, text)
    valid_ratings = ratings.filter(
        is_present(user) & is_present(time) & is_present(text)
    )
    hashed = materialize(
        valid_ratings.select(unhex(sha2(review_key, 256)).alias("review"), "title"),
        "reviews",
    )
    bounds = hashed.groupBy("review").agg(
        F.min("title").alias("first_title"), F.max("title").alias("last_title")
    )
    shared_reviews = bounds.filter(col("first_title") != col("last_title")).drop(
        "last_title"
    )
    return lookup(hashed, shared_reviews, "review", "inner").select(
        "title", "first_title"
    )
