"""DuckDB SQL for the individual mart transformations."""

from martkit.queries.quality_sql import missing_cells
from martkit.queries.sql_terms import (
    CITY,
    ORDER_DAY,
    SALE_DAY,
    STATE,
    category,
    blank_if_invalid,
    raw_coordinate,
    truncate_and_cast,
    format_utc_timestamp,
)


def _cleaned_books_sql(rule: str, *columns: str) -> str:
    return f"SELECT book_id, {', '.join(f'{blank_if_invalid(rule, name)} AS {name}' for name in columns)} FROM books"


ORDER_LINE_VALUES = "SELECT order_id, product, quantity_ordered * price_each AS line_value FROM electronics_orders"

INCOMPLETE_ORDERS = f"""
SELECT *, {missing_cells("electronics_orders")} AS missing_count, round(missing_count / 7 * 100) AS percent_missing
FROM electronics_orders WHERE missing_count > 0
"""

WHOLE_RATING_PRICES = f"SELECT title, price AS written_price, {truncate_and_cast('price')} AS price FROM book_ratings"

FILLED_LIQUOR_SALES = """
SELECT * REPLACE (
    coalesce(sale_date, '') AS sale_date, coalesce(store_name, '') AS store_name,
    coalesce(store_location, '') AS store_location, coalesce(county, '') AS county,
    coalesce(category_name, '') AS category_name, coalesce(item_description, '') AS item_description,
    coalesce(bottle_volume_ml, 0) AS bottle_volume_ml, coalesce(bottles_sold, 0) AS bottles_sold,
    coalesce(sale_dollars, 0) AS sale_dollars, coalesce(volume_liters, 0) AS volume_liters)
FROM liquor_sales
"""

CLEANED_BOOK_TEXTS = _cleaned_books_sql(
    "text", "title", "description", "authors", "publisher", "categories"
)
CLEANED_BOOK_LINKS = _cleaned_books_sql("url", "image", "preview_link", "info_link")
CLEANED_BOOK_NUMBERS = _cleaned_books_sql("number", "published_date", "ratings_count")

CLEANED_HELPFULNESS = f"""
SELECT title, user_id, {blank_if_invalid("ratio", "review_helpfulness")} AS review_helpfulness FROM book_ratings
"""

ORDER_CATEGORIES = (
    f"SELECT order_id, product, {category()} AS category FROM electronics_orders"
)

RATED_BOOKS = "SELECT * FROM books JOIN book_ratings USING (title)"

LIQUOR_LINES_BY_AMOUNT = """
SELECT invoice_line_id, store_number, sale_dollars FROM liquor_sales
ORDER BY sale_dollars DESC NULLS LAST, invoice_line_id NULLS LAST, store_number NULLS LAST
"""

SAMPLE_BOOKS = "SELECT * FROM books ORDER BY book_id LIMIT 100"

LIQUOR_CALENDAR = f"""
SELECT invoice_line_id, day AS sale_date, parts[3] AS year, parts[1] AS month, week(day)::INT AS week
FROM (SELECT *, {SALE_DAY} AS day, string_split(sale_date, '/') AS parts FROM liquor_sales)
"""

ORDER_DATES = f"SELECT order_id, order_date AS written_date, {ORDER_DAY} AS order_date FROM electronics_orders"

ORDER_CALENDAR = f"""
SELECT order_id, order_date, strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
    strftime(order_date, '%d') AS day, order_date AS order_date_only, week(order_date)::INT AS week
FROM ({ORDER_DATES})
"""

REVIEW_TIMES = f"""
SELECT title, user_id, {format_utc_timestamp("seconds")} AS review_time
FROM (SELECT *, {truncate_and_cast("review_time", "BIGINT")} AS seconds FROM book_ratings)
"""

STORE_COORDINATES = f"""
SELECT invoice_line_id, store_location, {raw_coordinate(2)} AS lat, {raw_coordinate(1)} AS lon FROM liquor_sales
"""

ORDER_PLACES = f"SELECT order_id, purchase_address, {CITY} AS city, {STATE} AS state FROM electronics_orders"
