"""Keyword rules learned from labelled texts: an interpretable model to edit and apply like handwritten rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, regexp_extract_all

from martkit.functions.text import column, is_present
from martkit.operators.aggregates import most_frequent
from martkit.operators.keyword_rules import with_first_matching_rule
from martkit.operators.numbering import with_row_index

# Any character except ASCII control characters, whitespace, digits and punctuation.
_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"


def learn_rules(
    df: DataFrame,
    text_col: str,
    label_col: str,
    min_support: int = 3,
    min_letters: int = 4,
) -> DataFrame:
    """Learn a rule for each word found in at least `min_support` texts of one label and fewer of all others combined.

    Returns zero-based `priority`, `keyword`, `category`, `agreeing` (the support count) and `examples` (the number of
    labelled texts containing the word). Rules are ordered by descending confidence, smoothed by adding one negative
    example, with ties broken by keyword.
    """
    words = array_distinct(
        regexp_extract_all(column(text_col), lit(f"{_LETTER}{{{min_letters},}}"), 0)
    )
    pairs = (
        df.filter(is_present(column(label_col)))
        .select(explode(words), column(label_col))
        .toDF("keyword", "category")
    )
    label_count = col("count")
    support = col("agreeing")
    example_count = col("examples")
    keywords = pairs.groupBy("keyword", "category").count().groupBy("keyword")
    keywords = keywords.agg(
        most_frequent(col("category"), label_count).alias("category"),
        F.max(label_count).alias("agreeing"),
        F.sum(label_count).alias("examples"),
    )
    predictive_keywords = keywords.filter(
        (support >= min_support) & (2 * support > example_count)
    )
    rules = with_row_index(
        predictive_keywords,
        [(support / (example_count + 1)).desc(), col("keyword")],
        "priority",
    )
    return rules.select("priority", *predictive_keywords.columns)


def categorize_books(books: DataFrame) -> DataFrame:
    """Return each book's `categories` and its first matching learned rule's `priority`, `keyword` and `category`."""
    rules = learn_rules(books, "description", "categories").select(
        "priority", "keyword", "category"
    )
    matched = with_first_matching_rule(
        books.select("book_id", "categories", "description"), "description", rules
    )
    return matched.select("book_id", "categories", "rule.*")
