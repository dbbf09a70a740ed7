"""DuckDB SQL queries for the electronics revenue reports."""

from martkit.queries.sql_terms import (
    CITY,
    ORDER_DAY,
    PLAIN_NUMBER,
    REVENUE,
    REVIEW_SECONDS,
    SALE_AMOUNT,
    SALE_DAY,
    STATE,
    cast_if_matches,
    category,
    rounded_sum,
    utc_timestamp,
)

_DATED_ORDERS = f"(SELECT *, {ORDER_DAY} AS day FROM electronics_orders)"


def _period_revenue_sql(period_expr: str) -> str:
    return f"SELECT {period_expr}, product, {REVENUE} AS sales_amount FROM {_DATED_ORDERS} GROUP BY 1, 2"


REVENUE_DAILY = _period_revenue_sql("day AS order_date_only")
REVENUE_WEEKLY = _period_revenue_sql("week(day)::INT AS week")
REVENUE_MONTHLY = _period_revenue_sql("strftime(day, '%m') AS month")
REVENUE_YEARLY = _period_revenue_sql("strftime(day, '%Y') AS year")

REVENUE_BY_PERIOD = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', day)::DATE AS period_start, product,
        count(*) AS line_count, {REVENUE} AS sales_amount
    FROM {_DATED_ORDERS} GROUP BY 2, 3""" for grain in ("day", "week", "month", "year"))

TOP_PRODUCTS = f"""
SELECT product, {REVENUE} AS total_sales FROM electronics_orders GROUP BY product
ORDER BY total_sales DESC NULLS LAST, product NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_STATE = f"""
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY total_sales DESC NULLS LAST, product NULLS LAST)::INT AS sales_rank,
    product, total_sales
FROM (SELECT {STATE} AS state, product, {REVENUE} AS total_sales FROM electronics_orders GROUP BY 1, 2)
QUALIFY sales_rank <= 10
"""

REVENUE_BY_CITY = f"""
SELECT {STATE} AS state, {CITY} AS city, count(DISTINCT order_id) AS order_count, {REVENUE} AS sales_amount
FROM electronics_orders GROUP BY 1, 2
"""

CATEGORY_REVENUE_BY_MONTH = f"""
WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, {category()} AS category, {REVENUE} AS sales_amount
    FROM {_DATED_ORDERS} WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT months.*, earlier.sales_amount AS previous_amount
FROM months LEFT JOIN months AS earlier
    ON earlier.category = months.category AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT order_id, product FROM electronics_orders)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2
"""

REVENUE_BY_BUSINESS_LINE = f"""
SELECT 'electronics' AS business_line, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
    {REVENUE} AS amount
FROM {_DATED_ORDERS} GROUP BY 2
UNION ALL
SELECT 'liquor', date_trunc('month', {SALE_DAY})::DATE, count(*), {SALE_AMOUNT} FROM liquor_sales GROUP BY 2
UNION ALL
SELECT 'books', date_trunc('month', {utc_timestamp("seconds")})::DATE, count(*), {rounded_sum("paid")}
FROM (SELECT {REVIEW_SECONDS} AS seconds, {cast_if_matches("price", PLAIN_NUMBER, "DOUBLE")} AS paid FROM book_ratings)
GROUP BY 2
"""

CATEGORIZE_BY_MAPPING = """
SELECT order_id, product, list_position(names, found) AS category_id, coalesce(found, 'Others') AS category
FROM (
    SELECT *, [name FOR name IN names IF contains(product, name)][1] AS found
    FROM (
        SELECT *, ['Smartphone', 'Charging Cable', 'Headphones', 'Monitor', 'Batteries', 'Laptop', 'TV', 'Dryer',
            'Washing Machine', 'others'] AS names
        FROM electronics_orders))
"""

FILL_ORDER_PRICES = """
WITH lines AS (
    SELECT *, CASE WHEN isfinite(price_each) AND price_each > 0 THEN price_each END AS own FROM electronics_orders),
usual AS (
    SELECT product, own AS usual FROM lines WHERE own IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, own) = 1)
SELECT order_id, product, price_each, coalesce(own, usual) AS filled_price,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN usual IS NOT NULL THEN 'product' ELSE 'none' END AS origin
FROM lines LEFT JOIN usual USING (product)
"""
