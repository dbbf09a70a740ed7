"""Liquor reports over raw invoice lines. Duplicates, returns and re-sent lines are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    floor,
    last,
    last_day,
    lead,
    lit,
    struct,
    trunc,
    when,
    year,
)

from martkit.functions import dates, money, places
from martkit.operators.aggregates import latest_per_key, most_frequent
from martkit.operators.clustering import cluster_points
from martkit.operators.enrich import with_valid_location
from martkit.operators.joins import lookup
from martkit.operators.relational import split_on_null, top_per_group

STORE_HISTORY_TABLE = "liquor_store_history"
# Ordering that selects an invoice line's current version: latest export, then greatest values of the other columns.
LINE_VERSION_COLUMNS = (
    "export_date",
    "sale_dollars",
    "bottles_sold",
    "store_number",
    "item_number",
    "sale_date",
)


def sale_amount() -> Column:
    """Return the revenue amount of an invoice line."""
    return money.amount(col("sale_dollars"))


def _sale_day() -> Column:
    return dates.parse_date_strict(col("sale_date"), dates.SALE_DATE_FORMAT)


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate line count, bottles, litres and revenue by `month_start` and category."""
    return sales.groupBy(
        trunc(_sale_day(), "month").alias("month_start"), "category_name"
    ).agg(
        count("*").alias("line_count"),
        F.sum("bottles_sold").alias("bottles"),
        money.total(money.amount(col("volume_liters")), places=3).alias("liters"),
        money.total(sale_amount()).alias("sale_amount"),
    )


def top_stores(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` stores by revenue per year, each with its most frequent name in that year."""
    store_sales = sales.filter(col("store_number").isNotNull())
    by_name = store_sales.groupBy(
        year(_sale_day()).alias("sale_year"), "store_number", "store_name"
    )
    by_name = by_name.agg(
        count("*").alias("lines"), money.subtotal(sale_amount()).alias("amount")
    )
    stores = by_name.filter(col("sale_year").isNotNull()).groupBy(
        "sale_year", "store_number"
    )
    stores = stores.agg(
        most_frequent(col("store_name"), col("lines")).alias("store_name"),
        money.total(col("amount")).alias("sale_amount"),
    )
    ranked = top_per_group(
        stores, ["sale_year"], "sale_amount", ["store_number"], k, "sales_rank"
    )
    return ranked.select(
        "sale_year", "sales_rank", "store_number", "store_name", "sale_amount"
    )


def sales_grid(sales: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Aggregate lines, distinct stores and revenue by grid cell. Rows without a valid location share one null cell."""
    cell_x, cell_y = (
        floor(col(axis) * cells_per_degree).cast("int") for axis in ("lon", "lat")
    )
    # Stores rarely move, so pre-aggregating leaves few locations to parse.
    by_location = sales.groupBy("store_number", "store_location")
    by_location = by_location.agg(
        count("*").alias("lines"), money.subtotal(sale_amount()).alias("amount")
    )
    return (
        with_valid_location(by_location, "store_location")
        .groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y"))
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("store_number").alias("store_count"),
            money.total(col("amount")).alias("sale_amount"),
        )
    )


def export_delays(sales: DataFrame) -> DataFrame:
    """Return each sale month's line count, the count and revenue of late-arriving lines, and the maximum delay in days.

    A line is late if it was exported in a later month. This shows how long a month's totals keep changing.
    Lines without a sale date are excluded.
    """
    day = col("sale_day")
    daily = sales.groupBy(_sale_day().alias("sale_day"), "export_date")
    daily = daily.agg(
        count("*").alias("lines"), money.subtotal(sale_amount()).alias("amount")
    ).filter(day.isNotNull())
    is_late = col("export_date") > last_day(day)
    return daily.groupBy(trunc(day, "month").alias("month_start")).agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(is_late, col("lines")).otherwise(0)).alias("late_lines"),
        money.total(when(is_late, col("amount"))).alias("late_amount"),
        F.max(date_diff("export_date", day)).alias("max_delay_days"),
    )


def resend_impact(sales: DataFrame) -> DataFrame:
    """Compare line count and revenue per sale month before and after deduplicating lines to their current version.

    The difference is what duplicate and corrected lines add to the raw mart. Rows without an ID count in both.
    """
    versions = sales.select("invoice_line_id", *LINE_VERSION_COLUMNS)
    with_id, without_id = split_on_null(versions, "invoice_line_id")
    current = latest_per_key(with_id, ["invoice_line_id"], LINE_VERSION_COLUMNS).union(
        without_id
    )
    combined = versions.withColumn("in_mart", lit(True)).union(
        current.withColumn("in_mart", lit(False))
    )
    in_mart = col("in_mart")
    return combined.groupBy(trunc(_sale_day(), "month").alias("month_start")).agg(
        count_if(in_mart).alias("mart_lines"),
        count_if(~in_mart).alias("current_lines"),
        money.total(when(in_mart, sale_amount())).alias("mart_amount"),
        money.total(when(~in_mart, sale_amount())).alias("current_amount"),
    )


def fill_store_locations(sales: DataFrame) -> DataFrame:
    """Add `lat` and `lon`, imputing missing or invalid locations with the store's most frequent valid one.

    `origin` is 'own' for the row's own valid location, 'store' for an imputed one, and 'none' otherwise.
    """
    points = _count_by_location(
        sales.filter(col("store_number").isNotNull()), "store_number"
    )
    store_modes = points.groupBy("store_number").agg(
        most_frequent(col("point"), col("rows")).alias("point")
    )
    loc = col("store_location")
    has_valid_location = places.is_valid_point(loc)
    parsed_cols = {
        "lat": places.parse_precise_lat(loc),
        "lon": places.parse_precise_lon(loc),
        "origin": lit("own"),
    }
    imputed = lookup(
        sales.filter(~has_valid_location),
        store_modes.select("store_number", "point.*"),
        "store_number",
    )
    origin = when(col("lon").isNotNull(), "store").otherwise("none")
    return (
        sales.filter(has_valid_location)
        .withColumns(parsed_cols)
        .unionByName(imputed.withColumn("origin", origin))
    )


def store_history(sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 store dimension: location and line count from `valid_from` to `valid_to` (exclusive).

    A store's location on a sale date is its most frequent valid one, with ties broken by smaller `lon`, then `lat`.
    A new period starts whenever that differs from the last known location, and the current one has a null `valid_to`.
    `line_count` includes lines without a location, except those before the first period. Lines without a store or
    date are excluded.
    """
    valid_sales = sales.withColumn("day", _sale_day()).dropna(
        subset=["store_number", "day"]
    )
    daily = _count_by_location(valid_sales, "store_number", "day").groupBy(
        "store_number", "day"
    )
    daily = daily.agg(
        most_frequent(col("point"), col("rows")).alias("point"),
        F.sum("rows").alias("rows"),
    )
    # Each store now has at most one row per day, which bounds window partition size regardless of sales volume.
    window = Window.partitionBy("store_number").orderBy("day")
    point = col("point")
    prev_point = last(point, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumn(
        "moved_on", when(point.isNotNull() & ~point.eqNullSafe(prev_point), col("day"))
    )
    daily = daily.withColumn("valid_from", F.max("moved_on").over(window)).dropna(
        subset="valid_from"
    )
    periods = daily.groupBy("store_number", "valid_from").agg(
        F.min(point).alias("point"), F.sum("rows").alias("lines")
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("store_number").orderBy("valid_from"))
        .alias("valid_to")
    )
    line_count = col("lines").alias("line_count")
    return periods.select(
        "store_number", "valid_from", valid_to, "point.lat", "point.lon", line_count
    )


def _count_by_location(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count `rows` per `point` (`lon`, `lat`), which is null for invalid locations. Each string is parsed once."""
    location_counts = with_valid_location(
        sales.groupBy(*group_cols, "store_location").count(), "store_location"
    )
    point = when(col("lon").isNotNull(), struct("lon", "lat")).alias("point")
    return location_counts.groupBy(*group_cols, point).agg(F.sum("count").alias("rows"))


def store_territories(
    sales: DataFrame, num_clusters: int = 8, iterations: int = 10
) -> DataFrame:
    """Cluster invoice lines with valid locations by k-means, returning `territory`, its centroid and `row_count`."""
    points = _count_by_location(sales).select("point.*", "rows")
    return cluster_points(
        points, num_clusters, iterations, weight="rows"
    ).withColumnRenamed("cluster", "territory")
