"""DuckDB reference SQL for the exact (non-approximate) book reports."""

from martkit.queries.sql_terms import (
    REVIEW_SECONDS,
    SCORE,
    SPACE,
    VOTES,
    blank_if_invalid,
    truncate_and_cast,
    utc_timestamp,
)

_SCORED_RATINGS_SUBQUERY = f"(SELECT *, {SCORE} AS score FROM book_ratings)"


def _normalize_title(title: str) -> str:
    return f"lower(trim(regexp_replace({title}, '[{SPACE}]+', ' ', 'g'), ' '))"


PRICE_TOTAL_BY_TITLE = f"""
SELECT title, sum({truncate_and_cast("price")})::BIGINT AS total_price FROM book_ratings GROUP BY title
ORDER BY total_price DESC NULLS LAST, title NULLS LAST
"""

PRICE_COUNT_BY_TITLE = f"""
SELECT title, count({truncate_and_cast("price")}) AS total_quantity FROM book_ratings GROUP BY title
ORDER BY total_quantity DESC, title NULLS LAST
"""

EXPLODE_BOOK_CATEGORIES = """
SELECT book_id, (generate_subscripts(items, 1) - 1)::INT AS item_position, unnest(items) AS word
FROM (SELECT book_id, string_split(categories, ', ') AS items FROM books)
"""

CATEGORY_WORD_COUNTS = """
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(coalesce(categories, ''), ', ')) AS word FROM books JOIN book_ratings USING (title))
GROUP BY word ORDER BY word_count DESC, word
"""

BOOK_SCORE_SUMMARY = f"""
SELECT book_id, books.title, count(ratings.title) AS rating_count,
    count(DISTINCT nullif(user_id, '')) AS reviewer_count,
    count(score) AS scored_count, avg(score) AS mean_score
FROM books LEFT JOIN {_SCORED_RATINGS_SUBQUERY} AS ratings ON books.title = ratings.title GROUP BY 1, 2
"""

CATEGORY_SCORES_BY_YEAR = f"""
SELECT {blank_if_invalid("text", "categories")} AS categories, year({utc_timestamp("seconds")})::INT AS review_year,
    count(*) AS rating_count, avg(score) AS mean_score
FROM books JOIN (SELECT *, {REVIEW_SECONDS} AS seconds FROM {_SCORED_RATINGS_SUBQUERY}) USING (title) GROUP BY 1, 2
"""

TOP_AUTHORS = f"""
WITH written AS (
    SELECT DISTINCT title, trim(item, ' ''') AS author
    FROM (SELECT title, unnest(string_split(authors[2:-2], ', ')) AS item FROM books WHERE authors LIKE '[%]')
    WHERE title IS NOT NULL AND author <> ''),
authors AS (
    SELECT author, count(DISTINCT written.title) AS title_count, count(ratings.title) AS rating_count,
        avg(score) AS mean_score
    FROM written LEFT JOIN {_SCORED_RATINGS_SUBQUERY} AS ratings ON written.title = ratings.title GROUP BY author)
SELECT (row_number() OVER (ORDER BY rating_count DESC, author))::INT AS author_rank, *
FROM authors WHERE rating_count > 0 QUALIFY author_rank <= 100 ORDER BY author_rank
"""

HELPFULNESS_BY_SCORE = f"""
SELECT floor(score)::INT AS stars, count(*) AS review_count, count(*) FILTER (voted) AS voted_count,
    coalesce(sum(votes[1]) FILTER (voted), 0)::BIGINT AS helpful_votes,
    coalesce(sum(votes[2]) FILTER (voted), 0)::BIGINT AS total_votes,
    helpful_votes / nullif(total_votes, 0) AS helpful_share
FROM (SELECT score, {VOTES} AS votes, votes[2] > 0 AND votes[1] <= votes[2] AS voted FROM {_SCORED_RATINGS_SUBQUERY}) GROUP BY 1
"""

TITLE_JOIN_COVERAGE = """
SELECT *, CASE WHEN title IS NULL THEN 0 ELSE book_rows * rating_rows END AS mart_rows,
    CASE WHEN title IS NULL THEN 'untitled' WHEN book_rows = 0 THEN 'unknown' WHEN rating_rows = 0 THEN 'unrated'
        WHEN book_rows > 1 THEN 'multiplied' ELSE 'matched' END AS status
FROM (
    SELECT coalesce(b.title, r.title) AS title, coalesce(b.n, 0) AS book_rows, coalesce(r.n, 0) AS rating_rows
    FROM (SELECT title, count(*) AS n FROM books GROUP BY 1) AS b
    FULL JOIN (SELECT title, count(*) AS n FROM book_ratings GROUP BY 1) AS r ON b.title IS NOT DISTINCT FROM r.title)
"""

RECOVER_UNMATCHED_TITLES = f"""
WITH unmatched AS (
    SELECT title, count(*) AS rating_count FROM book_ratings ANTI JOIN books USING (title)
    WHERE title IS NOT NULL GROUP BY title)
SELECT u.title, rating_count, min(b.title) AS catalogue_title, count(DISTINCT b.title) AS candidates
FROM unmatched AS u LEFT JOIN books AS b ON {_normalize_title("u.title")} = {_normalize_title("b.title")} GROUP BY 1, 2
"""

EDITION_GROUPS = """
WITH RECURSIVE shown AS (
    SELECT DISTINCT title, user_id, review_time, review_text FROM book_ratings
    WHERE title IS NOT NULL AND user_id <> '' AND review_time <> '' AND review_text <> ''),
links AS (
    SELECT DISTINCT a.title AS here, b.title AS there
    FROM shown AS a JOIN shown AS b USING (user_id, review_time, review_text)),
reached AS (
    SELECT DISTINCT title, title AS other FROM book_ratings WHERE title IS NOT NULL
    UNION
    SELECT title, there FROM reached JOIN links ON other = here)
SELECT title, min(other) AS group_title, count(*) AS group_size FROM reached GROUP BY title
"""
