"""DuckDB SQL for the data profiles and file checks that have exact results."""

from martkit.queries.sql_terms import (
    INTEGER,
    ORDER_DAY,
    SCIENTIFIC,
    csv_fields,
    regex_matches,
    matches_rule,
    order_columns,
    is_well_formed_csv,
)
from martkit.sources.feeds import FEEDS, LIQUOR, ORDERS
from martkit.sources.tables import TABLE_SCHEMAS

_COLUMN_TYPES = {
    feed.table: dict(map(str.split, TABLE_SCHEMAS[feed.table].split(", ")))
    for feed in FEEDS
}
_CLEANING_RULES = {
    ("books", "text"): "title description authors publisher categories",
    ("books", "url"): "image preview_link info_link",
    ("books", "number"): "published_date ratings_count",
    ("book_ratings", "text"): "user_id",
    ("book_ratings", "number"): "review_score review_time price",
    ("book_ratings", "ratio"): "review_helpfulness",
}


def missing_cells(table: str) -> str:
    predicates = (
        (
            f"{name} IS NULL OR isnan({name})"
            if data_type == "double"
            else f"{name} IS NULL"
        )
        for name, data_type in _COLUMN_TYPES[table].items()
    )
    return "(" + " + ".join(f"({predicate})::INT" for predicate in predicates) + ")"


def _describe_column_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        stats = f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min({name}), max({name})"
    else:
        value = f"{name}::DOUBLE"
        finite_stddev = f"stddev_samp({value}) FILTER (isfinite({value}))"
        is_undefined = f"count({name}) > 1 AND NOT bool_and(isfinite({value}))"
        stddev = f"CASE WHEN {is_undefined} THEN 'NaN'::DOUBLE ELSE {finite_stddev} END"
        stats = f"avg({value}), {stddev}, min({value}), max({value}), NULL::VARCHAR, NULL::VARCHAR"
    return f"SELECT '{name}', count({name}), {stats} FROM liquor_sales"


def _imputation_audit_sql(table: str, name: str, data_type: str) -> str:
    default = {"string": "''", "int": "0", "double": "0"}.get(data_type)
    null_count = f"count(*) - count({name})"
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        ({null_count if default else 0})::BIGINT AS filled_count, ({0 if default else null_count})::BIGINT AS unfilled_count,
        count(*) FILTER ({f"isnan({name})" if data_type == "double" else "false"}) AS nan_count,
        count(*) FILTER ({f"{name} = {default}" if default else "false"}) AS default_count
    FROM {table}"""


INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, count(*) AS row_count FROM {source}"
    for dataset, source in [
        *zip(_COLUMN_TYPES, _COLUMN_TYPES),
        ("books_joined", "books JOIN book_ratings USING (title)"),
    ]
)

DESCRIBE_LIQUOR_SALES = f"""
SELECT * FROM ({" UNION ALL ".join(_describe_column_sql(field.name, field.data_type) for field in LIQUOR.fields)})
    AS figures(column_name, value_count, mean, stddev, min_number, max_number, min_text, max_text)
"""

DISTINCT_VALUES = f"""
SELECT 'categories' AS column_name, coalesce(categories, '') AS distinct_value
FROM books JOIN book_ratings USING (title)
UNION SELECT 'product', product FROM electronics_orders
UNION SELECT 'order_date', ({ORDER_DAY})::VARCHAR FROM electronics_orders
"""

ROW_MISSING_PROFILE = f"""
SELECT *, {missing_cells("liquor_sales")} AS missing_count, round(missing_count / 14 * 100) AS percent_missing
FROM liquor_sales
"""

MISSING_ROW_FRACTION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER ({missing_cells(table)} > 0) AS incomplete_rows,
        incomplete_rows / nullif(row_count, 0) AS missing_fraction
    FROM {table}""" for table in _COLUMN_TYPES)

IMPUTATION_AUDIT = " UNION ALL ".join(
    _imputation_audit_sql(table, name, data_type)
    for table, columns in _COLUMN_TYPES.items()
    for name, data_type in columns.items()
)

CLEANER_LOSS_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{rule}' AS rule_name, count(*) FILTER (coalesce({name}, '') = '') AS missing_count,
        count(*) FILTER ({name} <> '' AND {matches_rule(rule, name)}) AS kept_count,
        count(*) FILTER ({name} <> '' AND NOT ({matches_rule(rule, name)})) AS blanked_count
    FROM {table}"""
    for (table, rule), columns in _CLEANING_RULES.items()
    for name in columns.split()
)

CHECK_LANDING_FILES = f"""
WITH widths(feed, width) AS (VALUES ('books', 10), ('ratings', 9), ('orders', 6), ('liquor', 13)),
headers AS (SELECT feed, file_name, line_text AS header FROM landing_lines WHERE line_no = 1),
usual AS (
    SELECT feed, header AS usual_header FROM headers GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, header) = 1),
judged AS (
    SELECT feed, file_name, coalesce(header = usual_header, false) AS header_ok,
        CASE WHEN line_no = 1 THEN NULL
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = header THEN 'header'
            WHEN NOT {is_well_formed_csv("line_text")} THEN 'quoting'
            WHEN len({csv_fields("line_text")}) < width THEN 'short'
            WHEN len({csv_fields("line_text")}) > width THEN 'long'
            ELSE 'good' END AS kind
    FROM landing_lines JOIN widths USING (feed) LEFT JOIN headers USING (feed, file_name) LEFT JOIN usual USING (feed))
SELECT feed, file_name, header_ok,
    count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'quoting') AS bad_quoting, count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines, count(*) FILTER (kind = 'good') AS good_lines
FROM judged GROUP BY 1, 2, 3
"""

_IS_INTEGER = regex_matches("value", INTEGER)
_IS_DOUBLE = regex_matches("value", f"NaN|{SCIENTIFIC}")
INFER_FILE_SCHEMAS = f"""
WITH headers AS (
    SELECT file_name, line_text AS header, {csv_fields("line_text")} AS names FROM landing_lines
    WHERE line_no = 1 AND {is_well_formed_csv("line_text")}),
lines AS (
    SELECT file_name, {csv_fields("line_text")} AS fields FROM landing_lines JOIN headers USING (file_name)
    WHERE line_text <> header AND trim(line_text, ' ') <> '' AND {is_well_formed_csv("line_text")}),
types AS (
    SELECT file_name, column_position,
        CASE WHEN bool_and({_IS_INTEGER} AND TRY_CAST(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and({_IS_INTEGER} AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({_IS_DOUBLE}) THEN 'double' END AS column_type
    FROM (SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS value FROM lines)
    WHERE value <> '' GROUP BY 1, 2)
SELECT file_name, column_position::INT AS column_position, column_name, coalesce(column_type, 'string') AS column_type
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name FROM headers)
LEFT JOIN types USING (file_name, column_position)
"""

READ_ORDER_FILES_BY_HEADER = f"""
WITH headers AS (
    SELECT file_name, line_text AS header, [lower(trim(name, ' ')) FOR name IN {csv_fields("line_text")}] AS names,
        ['order id', 'product', 'quantity ordered', 'price each', 'order date', 'purchase address'] AS wanted,
        CASE WHEN {is_well_formed_csv("line_text")} AND list_has_all(names, wanted)
            THEN [list_position(names, name) FOR name IN wanted] END AS named_places
    FROM landing_lines WHERE feed = 'orders' AND line_no = 1),
records AS (
    SELECT file_name, coalesce(named_places, [1, 2, 3, 4, 5, 6]) AS places, {csv_fields("line_text")} AS cells,
        [cells[place] FOR place IN places] AS fields
    FROM landing_lines LEFT JOIN headers USING (file_name)
    WHERE feed = 'orders' AND line_text IS DISTINCT FROM header AND trim(line_text, ' ') <> ''
        AND {is_well_formed_csv("line_text")})
SELECT {order_columns("fields")}, file_name AS source_file, places <> [1, 2, 3, 4, 5, 6] AS reordered FROM records
"""

_BRANCH_LAYOUTS = f"""(
    SELECT file_name, line_text AS header, {csv_fields("line_text")} AS names,
        [lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) FOR name IN names] AS plain,
        [list_min([list_position(plain, spelling) FOR spelling IN spellings]) FOR spellings IN [
            ['orderid', 'orderno'], ['product', 'item'], ['quantityordered', 'qty', 'quantity'],
            ['priceeach', 'price', 'unitprice'], ['orderdate', 'date'], ['purchaseaddress', 'address']]] AS places
    FROM branch_order_lines WHERE line_no = 1 AND {is_well_formed_csv("line_text")} AND list_count(places) >= 2)"""

READ_BRANCH_ORDERS = f"""
SELECT {order_columns("fields")}, file_name AS source_file
FROM (
    SELECT file_name, {csv_fields("line_text")} AS cells,
        [cells[place] FOR place IN coalesce(places, [1, 2, 3, 4, 5, 6])] AS fields
    FROM branch_order_lines LEFT JOIN {_BRANCH_LAYOUTS} USING (file_name)
    WHERE line_text IS DISTINCT FROM header AND trim(line_text, ' ') <> '' AND {is_well_formed_csv("line_text")})
"""

BRANCH_LAYOUT_DRIFT = f"""
SELECT file_name, header IS NOT NULL AS has_header,
    CASE WHEN has_header THEN list_filter({ORDERS.columns}, lambda name, place: places[place] IS NULL)
        END AS missing_columns,
    list_filter(names, lambda name, place: NOT list_contains(found, place)) AS unused_headers,
    found <> list_sort(found) AS reordered
FROM (SELECT DISTINCT file_name FROM branch_order_lines)
LEFT JOIN (SELECT *, [place FOR place IN places IF place > 0] AS found FROM {_BRANCH_LAYOUTS}) USING (file_name)
"""
