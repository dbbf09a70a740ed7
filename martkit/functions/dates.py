"""Strict date parsing and date part extraction, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    lit,
    lpad,
    month,
    substring,
    timestamp_add,
    when,
)

# Date formats used by the order and liquor feeds.
ORDER_DATE_FORMAT = "MM/dd/yy HH:mm"
SALE_DATE_FORMAT = "MM/dd/yyyy"

_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse `text` as a date, or return null if it is invalid or does not match `date_format` exactly, zero-padded.

    A format combines yyyy or yy, MM and dd, and optionally HH, mm and ss. Two-digit years map to 2000-2099.
    """
    if not all(field in date_format for field in ("yy", "MM", "dd")):
        raise ValueError(f"date layout {date_format!r} needs a year, MM and dd")
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match.group()],
        re.escape(date_format),
    )

    def extract_field(name: str) -> Column:
        return substring(text, date_format.index(name) + 1, len(name))

    year = (
        extract_field("yyyy")
        if "yyyy" in date_format
        else concat(lit("20"), extract_field("yy"))
    )
    iso_text = concat_ws("-", year, extract_field("MM"), extract_field("dd"))
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def format_year(date: Column) -> Column:
    """Format the year as a four-digit string."""
    return lpad(F.year(date).cast("string"), 4, "0")


def format_month(date: Column) -> Column:
    """Format the month as a two-digit string."""
    return lpad(month(date).cast("string"), 2, "0")


def format_day(date: Column) -> Column:
    """Format the day of the month as a two-digit string."""
    return lpad(dayofmonth(date).cast("string"), 2, "0")


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year, e.g. 2015 for 1 January 2016."""
    return extract(lit("YEAROFWEEK"), date)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert integer epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).try_cast("int"))


def epoch_text(seconds: Column, zone: str = "UTC") -> Column:
    """Format integer epoch seconds as `yyyy-MM-dd HH:mm:ss` in `zone`, or return null outside years 1 to 9999."""
    timestamp = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    if zone != "UTC":
        timestamp = convert_timezone(lit("UTC"), lit(zone), timestamp)
    return when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp.cast("string"),
    )
