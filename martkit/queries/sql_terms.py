"""DuckDB expressions shared across the SQL queries."""

from __future__ import annotations

SPACE = r" \t\n\x0B\f\r"
URL = rf"(https?|ftp)://[^{SPACE}/$.?#].[^{SPACE}]*"
NUMBER = r"\d+(\.\d+)?"
RATIO = f"{NUMBER}(/{NUMBER})?"
PADDED_DECIMAL = rf"[{SPACE}]*[+-]?(\d+\.?\d*|\.\d+)[{SPACE}]*"
INTEGER = r"[+-]?\d+"
SCIENTIFIC = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
CSV_FIELD = '("([^"]|"")*"|[^",]*)'


def regex_matches(expr: str, pattern: str) -> str:
    return f"regexp_full_match({expr}, '{pattern}')"


def cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN {regex_matches(expr, pattern)} THEN TRY_CAST({expr} AS {data_type}) END"


def truncate_and_cast(expr: str, data_type: str = "INTEGER") -> str:
    number = f"TRY_CAST(regexp_replace({expr}, '[{SPACE}]', '', 'g') AS DOUBLE)"
    return f"CASE WHEN {regex_matches(expr, PADDED_DECIMAL)} THEN TRY_CAST(trunc({number}) AS {data_type}) END"


def matches_rule(rule: str, expr: str) -> str:
    if rule == "text":
        return "NOT " + regex_matches(expr, rf"\d+|{URL}")
    return regex_matches(expr, {"url": URL, "number": NUMBER, "ratio": RATIO}[rule])


def blank_if_invalid(rule: str, expr: str) -> str:
    return f"CASE WHEN {matches_rule(rule, expr)} THEN {expr} ELSE '' END"


def rounded_sum(expr: str, multiplier: str = "1", places: int = 2) -> str:
    """Build a rounded decimal sum, falling back to an unrounded floating-point sum if any value is too large."""
    exact_sum = f"sum(CASE WHEN abs({expr}) < 1e15 THEN TRY_CAST({expr}::VARCHAR AS DECIMAL(25, 9)) * {multiplier} END)"
    approx_sum = f"sum(CASE WHEN isfinite({expr}) THEN {expr} * {multiplier} END)"
    exceeds_decimal_limit = f"bool_or(isfinite({expr}) AND abs({expr}) >= 1e15)"
    return f"CASE WHEN {exceeds_decimal_limit} THEN {approx_sum} ELSE round({exact_sum}, {places})::DOUBLE END"


def order_day(expr: str = "order_date") -> str:
    parsed = f"try_strptime({expr}[1:6] || '20' || {expr}[7:], '%m/%d/%Y %H:%M')::DATE"
    return (
        "CASE WHEN "
        + regex_matches(expr, r"\d\d/\d\d/\d\d \d\d:\d\d")
        + f" THEN {parsed} END"
    )


def sale_day(expr: str = "sale_date") -> str:
    is_padded = regex_matches(expr, r"\d\d/\d\d/\d{4}")
    return f"CASE WHEN {is_padded} AND {expr}[7:] <> '0000' THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"


def utc_timestamp(seconds: str) -> str:
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END"


def format_utc_timestamp(seconds: str) -> str:
    return f"strftime({utc_timestamp(seconds)}, '%Y-%m-%d %H:%M:%S')"


def is_well_formed_csv(line: str) -> str:
    return regex_matches(line, f"{CSV_FIELD}(,{CSV_FIELD})*")


def csv_fields(line: str) -> str:
    unquoted = """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"[{unquoted} FOR f IN regexp_extract_all(',' || {line}, ',{CSV_FIELD}', 1)]"


def order_columns(fields: str) -> str:
    """Build the order feed's typed SELECT list from a list of its six raw fields."""
    return f"""
    {cast_if_matches(f"{fields}[1]", INTEGER, "BIGINT")} AS order_id, nullif({fields}[2], '') AS product,
    {cast_if_matches(f"{fields}[3]", INTEGER, "INT")} AS quantity_ordered,
    {cast_if_matches(f"{fields}[4]", SCIENTIFIC, "DOUBLE")} AS price_each,
    nullif({fields}[5], '') AS order_date, nullif({fields}[6], '') AS purchase_address"""


def category(*extra_keywords: str) -> str:
    keywords = (
        "Batteries",
        "Charging Cable",
        "Phone",
        "Headphones",
        "Laptop",
        "TV",
        "Dryer",
        "Washing Machine",
    )
    labels = {
        keyword: "Smartphone" if keyword == "Phone" else keyword
        for keyword in (*keywords, *extra_keywords)
    }
    cases = " ".join(
        f"WHEN contains(product, '{keyword}') THEN '{label}'"
        for keyword, label in labels.items()
    )
    return f"CASE {cases} ELSE 'Others' END"


def raw_coordinate(position: int) -> str:
    coordinates = "replace(replace(store_location, 'POINT (', ''), ')', '')"
    return f"TRY_CAST(string_split({coordinates}, ' ')[{position}] AS FLOAT)"


ORDER_DAY = order_day()
SALE_DAY = sale_day()
REVENUE = rounded_sum("price_each", "quantity_ordered")
SALE_AMOUNT = rounded_sum("sale_dollars")
CITY = "string_split(purchase_address, ',')[2]"
STATE = "string_split(string_split(purchase_address, ',')[3], ' ')[2]"
REVIEW_SECONDS = cast_if_matches("review_time", r"\d{1,10}", "BIGINT")
SCORE = f"CASE WHEN {cast_if_matches('review_score', NUMBER, 'DOUBLE')} BETWEEN 1 AND 5 THEN review_score::DOUBLE END"
PLAIN_NUMBER = r"\d{1,9}(\.\d+)?"
_HAS_VOTES = regex_matches("review_helpfulness", r"\d{1,9}/\d{1,9}")
VOTES = f"CASE WHEN {_HAS_VOTES} THEN string_split(review_helpfulness, '/')::INT[] END"

_POINT = r"'^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$'"
# Liquor sales with `lat` and `lon` columns, which are null if the location is invalid.
LOCATED_SALES = f"""(
    SELECT * EXCLUDE (x, y, ok), CASE WHEN ok THEN y END AS lat, CASE WHEN ok THEN x END AS lon
    FROM (
        SELECT *,
            TRY_CAST(regexp_extract(store_location, {_POINT}, 1) AS DOUBLE) AS x,
            TRY_CAST(regexp_extract(store_location, {_POINT}, 2) AS DOUBLE) AS y,
            abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0) AS ok
        FROM liquor_sales))"""

IS_CURRENT_VERSION = """row_number() OVER (
    PARTITION BY invoice_line_id
    ORDER BY export_date DESC, sale_dollars DESC NULLS LAST, bottles_sold DESC NULLS LAST,
        store_number DESC NULLS LAST, item_number DESC NULLS LAST, sale_date DESC NULLS LAST) = 1"""
