"""Parse single-line addresses (`street, city, ST zip`) and WKT points (`POINT (lon lat)`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, replace, substring_index, trim, when

from martkit.functions.text import matches, piece

_COORDINATE_PATTERN = r"-?\d+(\.\d+)?"


def raw_city(address: Column) -> Column:
    """Return the second comma-separated field, including its leading space."""
    return piece(address, ",", 1)


def raw_state(address: Column) -> Column:
    """Return the second space-separated token of the third comma-separated field.

    If no space follows the comma, this is the ZIP code rather than the state.
    """
    return piece(piece(address, ",", 2), " ", 1)


def trimmed_city(address: Column) -> Column:
    """Return the trimmed second comma-separated field, or null if it is empty or there are fewer than three fields."""
    return when(
        piece(address, ",", 2).isNotNull(), nullif(trim(raw_city(address)), lit(""))
    )


def trimmed_state(address: Column) -> Column:
    """Return the first word of the third comma-separated field, or null if there is none."""
    return nullif(substring_index(trim(piece(address, ",", 2)), " ", 1), lit(""))


def _extract_coordinate(point: Column, index: int) -> Column:
    return piece(replace(replace(point, lit("POINT (")), lit(")")), " ", index)


def parse_raw_lon(point: Column) -> Column:
    """Parse the longitude as a 32-bit float, without range validation."""
    return _extract_coordinate(point, 0).try_cast("float")


def parse_raw_lat(point: Column) -> Column:
    """Parse the latitude as a 32-bit float, without range validation."""
    return _extract_coordinate(point, 1).try_cast("float")


def is_valid_point(point: Column) -> Column:
    """Check that `point` is exactly `POINT (lon lat)`, in range, and not the (0, 0) placeholder. Never returns null."""
    lon = parse_precise_lon(point)
    lat = parse_precise_lat(point)
    has_valid_coords = (
        (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))
    )
    return when(
        matches(point, rf"POINT \({_COORDINATE_PATTERN} {_COORDINATE_PATTERN}\)"),
        has_valid_coords,
    ).otherwise(False)


def parse_precise_lon(point: Column) -> Column:
    """Parse the longitude of a valid point as a double."""
    return substring_index(substring_index(point, " ", 2), "(", -1).try_cast("double")


def parse_precise_lat(point: Column) -> Column:
    """Parse the latitude of a valid point as a double."""
    return substring_index(substring_index(point, " ", -1), ")", 1).try_cast("double")
