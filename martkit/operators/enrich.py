"""Date, location and category columns derived from raw text. Other columns pass through."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, weekofyear, when

from martkit.functions import dates, places
from martkit.functions.text import column, piece
from martkit.operators.cleaning import truncate_to_integer
from martkit.operators.keyword_rules import with_first_matching_rule
from martkit.workspace import create_small_df

# (keyword, category) rules in priority order. The first matching rule applies.
PRODUCT_RULES = (
    ("Batteries", "Batteries"),
    ("Charging Cable", "Charging Cable"),
    ("Phone", "Smartphone"),
    ("Headphones", "Headphones"),
    ("Laptop", "Laptop"),
    ("TV", "TV"),
    ("Dryer", "Dryer"),
    ("Washing Machine", "Washing Machine"),
)
# Category names by id. Each name is also its own keyword.
CATEGORY_NAMES = {
    1: "Smartphone",
    2: "Charging Cable",
    3: "Headphones",
    4: "Monitor",
    5: "Batteries",
    6: "Laptop",
    7: "TV",
    8: "Dryer",
    9: "Washing Machine",
    10: "others",
}
UNMATCHED_CATEGORY = "Others"
# Lists of up to this many rules are inlined as one expression, which avoids a shuffle and supports streaming.
MAX_INLINE_RULES = 64

_RULE = "__rule"


def parse_date(
    df: DataFrame, name: str, layout: str = dates.ORDER_DATE_FORMAT
) -> DataFrame:
    """Parse a string column to date in place. Values that are invalid or do not match `layout` exactly become null."""
    return df.withColumn(name, dates.parse_date_strict(column(name), layout))


def date_parts(
    df: DataFrame, name: str, copy_as: str = "order_date_only", with_day: bool = False
) -> DataFrame:
    """Add `year` and `month` as zero-padded strings, a copy of the date column, and the ISO `week`."""
    date = column(name)
    day = {"day": dates.format_day(date)} if with_day else {}
    parts = {"year": dates.format_year(date), "month": dates.format_month(date), **day}
    return df.withColumns({**parts, copy_as: date, "week": weekofyear(date)})


def date_parts_from_text(df: DataFrame, name: str) -> DataFrame:
    """Extract the raw `year` and `month` from an MM/dd/yyyy column, parse it in place, and add the ISO `week`.

    Year and month are not validated: '13/45/2015' gives '2015', '13' and a null date.
    """
    with_raw_parts = df.withColumns(
        {"year": piece(column(name), "/", 2), "month": piece(column(name), "/", 0)}
    )
    return parse_date(with_raw_parts, name, dates.SALE_DATE_FORMAT).withColumn(
        "week", weekofyear(column(name))
    )


def epoch_to_text(df: DataFrame, name: str, zone: str = "UTC") -> DataFrame:
    """Format string or numeric epoch seconds as `yyyy-MM-dd HH:mm:ss` in place. Invalid values become null."""
    with_seconds = df.withColumn(name, truncate_to_integer(df, name, "bigint"))
    return with_seconds.withColumn(name, dates.epoch_text(column(name), zone))


def split_address(df: DataFrame, name: str, trim: bool = False) -> DataFrame:
    """Add `city` and `state`. By default they are extracted verbatim; `trim=True` tolerates irregular whitespace."""
    parse_city, parse_state = (
        (places.trimmed_city, places.trimmed_state)
        if trim
        else (places.raw_city, places.raw_state)
    )
    return df.withColumns(
        {"city": parse_city(column(name)), "state": parse_state(column(name))}
    )


def point_to_lat_lon(df: DataFrame, name: str) -> DataFrame:
    """Add `lat` and `lon` as 32-bit floats. Each is independently null if unparseable, and neither is range-checked."""
    return df.withColumns(
        {
            "lat": places.parse_raw_lat(column(name)),
            "lon": places.parse_raw_lon(column(name)),
        }
    )


def with_valid_location(df: DataFrame, name: str) -> DataFrame:
    """Add `lat` and `lon` at full precision; both are null unless the point is well-formed and in range."""
    point = column(name)
    is_valid = places.is_valid_point(point)
    lat = when(is_valid, places.parse_precise_lat(point))
    lon = when(is_valid, places.parse_precise_lon(point))
    return df.withColumns({"lat": lat, "lon": lon})


def categorize_keywords(
    df: DataFrame,
    name: str,
    rules: Sequence[tuple[str, str]] | DataFrame = PRODUCT_RULES,
    default: str = UNMATCHED_CATEGORY,
) -> DataFrame:
    """Add `category` from the first rule whose keyword is a case-sensitive substring of the text.

    `rules` is a list of (keyword, category), or a DataFrame of `priority`, `keyword` and `category`, of any size.
    """
    if not isinstance(rules, DataFrame):
        if len(rules) <= MAX_INLINE_RULES:
            return df.withColumn(
                "category", _first_match(column(name), rules, lit(default))
            )
        rule_rows = [(priority, *rule) for priority, rule in enumerate(rules)]
        rules = create_small_df(
            df.sparkSession, rule_rows, "priority int, keyword string, category string"
        )
    matched = with_first_matching_rule(
        df, name, rules.select("priority", "keyword", "category").dropna(), _RULE
    )
    return matched.withColumn(
        "category", coalesce(col(_RULE)["category"], lit(default))
    ).drop(_RULE)


def categorize_mapping(
    df: DataFrame,
    name: str,
    mapping: Mapping[int | str, str] | DataFrame = CATEGORY_NAMES,
    default: str = UNMATCHED_CATEGORY,
) -> DataFrame:
    """Add `category_id` and `category` from the entry with the smallest numeric id whose name occurs in the text.

    `mapping` maps ids to names, or is a DataFrame of `category_id` and `category`, of any size.
    """
    if not isinstance(mapping, DataFrame):
        entries = sorted(
            (int(category_id), label) for category_id, label in mapping.items()
        )
        if len(entries) <= MAX_INLINE_RULES:
            id_rules = [(label, category_id) for category_id, label in entries]
            with_id = df.withColumn(
                "category_id",
                _first_match(column(name), id_rules, lit(None).cast("int")),
            )
            return categorize_keywords(
                with_id, name, [(label, label) for _, label in entries], default
            )
        mapping = create_small_df(
            df.sparkSession, entries, "category_id int, category string"
        )
    rules = mapping.select(col("category_id").cast("int"), "category").toDF(
        "priority", "keyword"
    )
    category_cols = {
        "category_id": col(_RULE)["priority"],
        "category": coalesce(col(_RULE)["keyword"], lit(default)),
    }
    return (
        with_first_matching_rule(df, name, rules, _RULE)
        .withColumns(category_cols)
        .drop(_RULE)
    )


def _first_match(
    text: Column, rules: Sequence[tuple[str, object]], default: Column
) -> Column:
    return coalesce(
        *(when(text.contains(keyword), value) for keyword, value in rules), default
    )
