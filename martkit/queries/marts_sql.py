"""DuckDB SQL for the data marts."""

from martkit.queries.sql_terms import (
    CITY,
    LOCATED_SALES,
    ORDER_DAY,
    PLAIN_NUMBER,
    REVIEW_SECONDS,
    SALE_DAY,
    STATE,
    VOTES,
    cast_if_matches,
    category,
    blank_if_invalid,
    regex_matches,
    raw_coordinate,
    truncate_and_cast,
    format_utc_timestamp,
)


def _fill_nulls_sql(*columns: str, default: str = "''") -> str:
    return ", ".join(f"coalesce({name}, {default}) AS {name}" for name in columns)


def _clean_columns_sql(rule: str, *columns: str) -> str:
    return ", ".join(f"{blank_if_invalid(rule, name)} AS {name}" for name in columns)


ELECTRONICS_MART = f"""
SELECT order_id, {_fill_nulls_sql("product")}, {_fill_nulls_sql("quantity_ordered", "price_each", default="0")},
    day AS order_date, {_fill_nulls_sql("purchase_address", "source_file")},
    coalesce({CITY}, '') AS city, coalesce({STATE}, '') AS state,
    coalesce(strftime(day, '%Y'), '') AS year, coalesce(strftime(day, '%m'), '') AS month,
    day AS order_date_only, coalesce(week(day), 0)::INT AS week, {category()} AS category
FROM (SELECT *, {ORDER_DAY} AS day FROM electronics_orders)
"""

LIQUOR_MART = f"""
SELECT invoice_line_id, day AS sale_date, store_number,
    {_fill_nulls_sql("store_name", "store_location", "county", "category_name")}, item_number, {_fill_nulls_sql("item_description")},
    {_fill_nulls_sql("bottle_volume_ml", "bottles_sold", "sale_dollars", "volume_liters", default="0")}, export_date,
    coalesce(parts[3], '') AS year, coalesce(parts[1], '') AS month, coalesce(week(day), 0)::INT AS week,
    coalesce({raw_coordinate(2)}::DOUBLE, 0) AS lat, coalesce({raw_coordinate(1)}::DOUBLE, 0) AS lon
FROM (SELECT *, {SALE_DAY} AS day, string_split(sale_date, '/') AS parts FROM liquor_sales)
"""

BOOKS_MART = f"""
SELECT book_id, {_clean_columns_sql("text", "title", "description", "authors")}, {_clean_columns_sql("url", "image", "preview_link")},
    {_clean_columns_sql("text", "publisher")}, {_clean_columns_sql("number", "published_date")}, {_clean_columns_sql("url", "info_link")},
    {_clean_columns_sql("text", "categories")}, {_clean_columns_sql("number", "ratings_count")},
    {blank_if_invalid("number", f"coalesce({truncate_and_cast('price')}, 0)::VARCHAR")} AS price,
    {_clean_columns_sql("text", "user_id")}, {_fill_nulls_sql("profile_name")}, {_clean_columns_sql("ratio", "review_helpfulness")},
    {_clean_columns_sql("number", "review_score")}, '' AS review_time, {_fill_nulls_sql("review_summary", "review_text")}
FROM books JOIN book_ratings USING (title)
"""

BOOKS_MART_UNCLEANED = f"""
SELECT book_id,
    {_fill_nulls_sql("description", "authors", "image", "preview_link", "publisher", "published_date", "info_link")},
    {_fill_nulls_sql("categories", "ratings_count")}, coalesce({truncate_and_cast("price")}, 0) AS price,
    {_fill_nulls_sql("user_id", "profile_name", "review_helpfulness", "review_score")},
    coalesce({format_utc_timestamp("seconds")}, '') AS review_time, {_fill_nulls_sql("review_summary", "review_text")}
FROM books JOIN (SELECT *, {truncate_and_cast("review_time", "BIGINT")} AS seconds FROM book_ratings) USING (title)
"""

_IS_DATED = regex_matches("published_date", r"\d{4}(-\d{2}){0,2}")
BOOKS_MART_TYPED = f"""
SELECT book_id, title, CASE WHEN {_IS_DATED} THEN published_date[1:4]::INT END AS published_year, user_id,
    {cast_if_matches("price", PLAIN_NUMBER, "DOUBLE")} AS price,
    {cast_if_matches("review_score", PLAIN_NUMBER, "DOUBLE")} AS review_score,
    votes[1] AS helpful_votes, votes[2] AS total_votes, {format_utc_timestamp("seconds")} AS reviewed_at
FROM books JOIN (SELECT *, {VOTES} AS votes, {REVIEW_SECONDS} AS seconds FROM book_ratings) USING (title)
"""

ELECTRONICS_MART_VALIDATED = f"""
SELECT * EXCLUDE (parts),
    CASE WHEN len(parts) >= 3 THEN nullif(trim(parts[2], ' '), '') END AS city,
    nullif(regexp_extract(parts[3], '[^ ]+'), '') AS state,
    {category("Monitor")} AS category,
    CASE WHEN coalesce(product, '') = '' THEN 'product'
        WHEN product = 'Product' THEN 'header'
        WHEN order_day IS NULL THEN 'date'
        WHEN quantity_ordered IS NULL OR price_each IS NULL OR NOT isfinite(price_each) THEN 'amount'
    END AS reject_reason
FROM (SELECT *, {ORDER_DAY} AS order_day, string_split(purchase_address, ',') AS parts FROM electronics_orders)
"""

LIQUOR_MART_VALIDATED = f"""
SELECT * EXCLUDE (lat, lon), strftime(sale_day, '%Y') AS year, strftime(sale_day, '%m') AS month,
    week(sale_day)::INT AS week, isoyear(sale_day)::INT AS iso_year, lat, lon,
    CASE WHEN sale_day IS NULL THEN 'date'
        WHEN sale_dollars IS NULL OR NOT isfinite(sale_dollars) THEN 'amount'
    END AS reject_reason
FROM (SELECT *, {SALE_DAY} AS sale_day FROM {LOCATED_SALES})
"""
