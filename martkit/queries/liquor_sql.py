"""DuckDB SQL for the liquor reports that have exact results."""

from martkit.queries.sql_terms import (
    IS_CURRENT_VERSION,
    LOCATED_SALES,
    SALE_AMOUNT,
    SALE_DAY,
    rounded_sum,
)

LIQUOR_SALES_BY_MONTH = f"""
SELECT date_trunc('month', {SALE_DAY})::DATE AS month_start, category_name, count(*) AS line_count,
    sum(bottles_sold)::BIGINT AS bottles, {rounded_sum("volume_liters", places=3)} AS liters,
    {SALE_AMOUNT} AS sale_amount
FROM liquor_sales GROUP BY 1, 2
"""

LIQUOR_TOP_STORES = f"""
WITH lines AS (
    SELECT *, year({SALE_DAY})::INT AS sale_year FROM liquor_sales
    WHERE sale_year IS NOT NULL AND store_number IS NOT NULL),
names AS (
    SELECT sale_year, store_number, store_name FROM lines WHERE store_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY sale_year, store_number ORDER BY count(*) DESC, store_name) = 1),
stores AS (SELECT sale_year, store_number, {SALE_AMOUNT} AS sale_amount FROM lines GROUP BY 1, 2)
SELECT sale_year,
    (row_number() OVER (PARTITION BY sale_year ORDER BY sale_amount DESC NULLS LAST, store_number))::INT AS sales_rank,
    store_number, store_name, sale_amount
FROM stores LEFT JOIN names USING (sale_year, store_number)
QUALIFY sales_rank <= 10
"""

LIQUOR_SALES_GRID = f"""
SELECT floor(lon * 4)::INT AS cell_x, floor(lat * 4)::INT AS cell_y, count(*) AS line_count,
    count(DISTINCT store_number) AS store_count, {SALE_AMOUNT} AS sale_amount
FROM {LOCATED_SALES} GROUP BY 1, 2
"""

LIQUOR_EXPORT_DELAYS = f"""
SELECT month_start, count(*) AS line_count, count(*) FILTER (late) AS late_lines,
    {rounded_sum("(CASE WHEN late THEN sale_dollars END)")} AS late_amount,
    max(export_date - day)::INT AS max_delay_days
FROM (
    SELECT *, {SALE_DAY} AS day, date_trunc('month', day)::DATE AS month_start,
        date_trunc('month', export_date) > month_start AS late
    FROM liquor_sales)
WHERE day IS NOT NULL GROUP BY 1
"""

LIQUOR_RESEND_IMPACT = f"""
SELECT date_trunc('month', {SALE_DAY})::DATE AS month_start,
    count(*) AS mart_lines, count(*) FILTER (is_current) AS current_lines, {SALE_AMOUNT} AS mart_amount,
    {rounded_sum("(CASE WHEN is_current THEN sale_dollars END)")} AS current_amount
FROM (SELECT *, invoice_line_id IS NULL OR {IS_CURRENT_VERSION} AS is_current FROM liquor_sales) GROUP BY 1
"""

FILL_STORE_LOCATIONS = f"""
WITH lines AS {LOCATED_SALES},
usual AS (
    SELECT store_number, lon, lat FROM lines WHERE lon IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY count(*) DESC, lon, lat) = 1)
SELECT invoice_line_id, lines.store_number, store_location,
    coalesce(lines.lat, usual.lat) AS lat, coalesce(lines.lon, usual.lon) AS lon,
    CASE WHEN lines.lon IS NOT NULL THEN 'own' WHEN usual.lon IS NOT NULL THEN 'store' ELSE 'none' END AS origin
FROM lines LEFT JOIN usual ON lines.store_number = usual.store_number
"""

LIQUOR_STORE_HISTORY = f"""
WITH lines AS (SELECT *, {SALE_DAY} AS day FROM {LOCATED_SALES} WHERE store_number IS NOT NULL AND day IS NOT NULL),
days AS (
    SELECT store_number, day, lon, lat FROM lines WHERE lon IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY store_number, day ORDER BY count(*) DESC, lon, lat) = 1),
moves AS (
    SELECT * FROM days
    QUALIFY [lon, lat] IS DISTINCT FROM lag([lon, lat]) OVER (PARTITION BY store_number ORDER BY day)),
periods AS (
    SELECT store_number, day AS valid_from, lead(day) OVER (PARTITION BY store_number ORDER BY day) AS valid_to,
        lat, lon
    FROM moves)
SELECT *, (
    SELECT count(*) FROM lines
    WHERE store_number = periods.store_number AND day >= valid_from AND (day < valid_to OR valid_to IS NULL)
) AS line_count
FROM periods
"""
