"""DuckDB SQL that computes the expected load results from the source tables."""

from martkit.queries.sql_terms import truncate_and_cast
from martkit.sources.feeds import RATINGS

TRIAL_LOADS = """
SELECT table_name, row_cap, least(row_cap, source_rows) AS row_count
FROM (VALUES
    ('books_rating', 10, (SELECT count(*) FROM book_ratings)),
    ('liquor_sales', 10, (SELECT count(*) FROM liquor_sales)),
    ('sales_data', 10, (SELECT count(*) FROM electronics_orders)),
    ('books_data', 100, (SELECT count(*) FROM books)),
    ('electronicsDataMart', 1000, (SELECT count(*) FROM electronics_orders)),
    ('liquorDataMart', 30, (SELECT count(*) FROM liquor_sales)),
    ('books_data_mart', 100, (SELECT count(*) FROM books JOIN book_ratings USING (title)))
) AS loads(table_name, row_cap, source_rows)
"""

BULK_LOAD_RATINGS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        coalesce(sum(length({name})), 0)::BIGINT AS total_chars, coalesce(max(length({name})), 0)::INT AS max_chars
    FROM book_ratings""" for name in RATINGS.columns)

CREATE_BOOKS_TABLE_ONCE = """
SELECT attempt, outcome, (SELECT count(*) FROM books) AS row_count, (SELECT count(title) FROM books) AS title_count
FROM (VALUES (1, 'created'), (2, 'refused')) AS attempts(attempt, outcome)
"""

SPLIT_BOOKS_BY_CATEGORY = """
SELECT book_id, title, categories, CASE WHEN categories IS NULL THEN 'missing' ELSE 'known' END AS subset FROM books
"""

APPEND_TITLE_REPORTS = f"""
SELECT title, 'Total_Price' AS measure, sum({truncate_and_cast("price")})::BIGINT AS amount FROM book_ratings GROUP BY title
UNION ALL
SELECT title, 'Total_Quantity', count({truncate_and_cast("price")}) FROM book_ratings GROUP BY title
"""
