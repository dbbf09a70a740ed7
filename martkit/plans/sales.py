"""Electronics revenue reports over raw order lines.

Revenue is quantity times price, summed exactly and rounded half-up to cents. All lines are counted,
including duplicates and returns. Null keys form their own group, and a group with no amounts has a null total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    month,
    pmod,
    size,
    sort_array,
    struct,
    trunc,
    weekofyear,
    when,
    xxhash64,
    year,
)

from martkit.functions import dates, money, reviews
from martkit.functions.numeric import is_finite
from martkit.operators import enrich
from martkit.operators.aggregates import most_frequent
from martkit.operators.joins import lookup
from martkit.operators.relational import sort_desc, top_per_group
from martkit.plans.marts import enrich_orders
from martkit.workspace import materialize

PERIOD_COLUMNS = {
    "day": "order_date_only",
    "week": "week",
    "month": "month",
    "year": "year",
}
GRAINS = ("day", "week", "month", "year")

_BASKET_SHARDS = 64


def line_amount() -> Column:
    """Return the revenue expression for an order line: unit price times quantity."""
    return money.amount(col("price_each"), times=col("quantity_ordered"))


def product_revenue(orders: DataFrame, period: str, by_year: bool = False) -> DataFrame:
    """Aggregate `sales_amount` by product and `period`: 'day', ISO 'week', 'month' or 'year'.

    Weeks and months are combined across years unless `by_year` adds a `year` key (the ISO week-year for weeks).
    """
    lines = enrich_orders(orders)
    group_keys = [PERIOD_COLUMNS[period], "product"]
    if by_year and period == "week":
        lines = lines.withColumn(
            "year", dates.iso_year(col("order_date")).cast("string")
        )
    if by_year and period != "year":
        group_keys.insert(0, "year")
    return lines.groupBy(*group_keys).agg(
        money.total(line_amount()).alias("sales_amount")
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate `line_count` and `sales_amount` by `order_date_only` and product, for batch or streaming input."""
    grouped = enrich_orders(orders).groupBy("order_date_only", "product")
    return grouped.agg(
        count("*").alias("line_count"), money.total(line_amount()).alias("sales_amount")
    )


def revenue_by_period(orders: DataFrame) -> DataFrame:
    """Return line count and revenue per `grain`, `period_start` and product, rolled up from daily totals."""
    day = col("order_date")
    daily = enrich.parse_date(orders, "order_date").groupBy(day, "product")
    daily = daily.agg(
        count("*").alias("lines"), money.subtotal(line_amount()).alias("amount")
    )
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            (day if grain == "day" else trunc(day, grain)).alias("period_start"),
        )
        for grain in GRAINS
    )
    exploded_df = daily.select(
        inline(array(*period_structs)), "product", "lines", "amount"
    )
    return exploded_df.groupBy("grain", "period_start", "product").agg(
        F.sum("lines").alias("line_count"),
        money.total(col("amount")).alias("sales_amount"),
    )


def top_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by `total_sales`."""
    totals = orders.groupBy("product").agg(
        money.total(line_amount()).alias("total_sales")
    )
    return sort_desc(totals, "total_sales", ["product"]).limit(k)


def sales_reports(orders: DataFrame, k: int = 10) -> DataFrame:
    """Compute the four `product_revenue` reports and `top_products` as one DataFrame, scanning the orders once.

    The columns are `report` ('day', 'week', 'month', 'year' or 'top'), `period` (string), `product`, `sales_amount`.
    """
    day = col("order_date")
    daily = enrich.parse_date(orders, "order_date").groupBy(day, "product")
    daily = materialize(
        daily.agg(money.subtotal(line_amount()).alias("amount")), "days"
    )
    periods = {
        "day": day,
        "week": weekofyear(day),
        "month": dates.format_month(day),
        "year": dates.format_year(day),
    }
    report_structs = (
        struct(lit(report).alias("report"), period.cast("string").alias("period"))
        for report, period in {**periods, "top": lit(None)}.items()
    )
    totals = daily.select(inline(array(*report_structs)), "product", "amount").groupBy(
        "report", "period", "product"
    )
    totals = totals.agg(money.total(col("amount")).alias("sales_amount"))
    is_top = col("report") == "top"
    return totals.filter(~is_top).union(
        sort_desc(totals.filter(is_top), "sales_amount", ["product"]).limit(k)
    )


def top_products_by_state(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by `total_sales` in each state, with their `sales_rank`."""
    totals = (
        enrich_orders(orders)
        .groupBy("state", "product")
        .agg(money.total(line_amount()).alias("total_sales"))
    )
    ranked_df = top_per_group(
        totals, ["state"], "total_sales", ["product"], k, "sales_rank"
    )
    return ranked_df.select("state", "sales_rank", "product", "total_sales")


def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Return the distinct order count and revenue per state and city."""
    grouped = enrich_orders(orders).groupBy("state", "city")
    order_count = count_distinct("order_id").alias("order_count")
    return grouped.agg(order_count, money.total(line_amount()).alias("sales_amount"))


def category_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Return revenue of dated lines per month and category, with the prior calendar month's as `previous_amount`."""
    grouped = enrich_orders(orders).groupBy(
        trunc("order_date", "month").alias("month_start"), "category"
    )
    totals = grouped.agg(money.total(line_amount()).alias("sales_amount")).filter(
        col("month_start").isNotNull()
    )
    # Dates have two-digit years, so each window partition holds at most 1,200 months.
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return totals.withColumn(
        "previous_amount", first("sales_amount").over(previous_month_window)
    )


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Count the orders containing each pair of distinct products as `order_count`, with `product_a` < `product_b`.

    Each order's distinct products are hashed into shards. Identical shard pairs are aggregated and
    shuffled across the cluster before being exploded, so a common basket is exploded only once and
    a very large basket is spread across many tasks.
    """
    items = orders.filter(col("order_id").isNotNull() & col("product").isNotNull())
    shard = pmod(xxhash64("product"), lit(_BASKET_SHARDS)).alias("shard")
    shards = items.groupBy("order_id", shard).agg(
        sort_array(collect_set("product")).alias("products")
    )
    left_df = shards.toDF("order_id", "shard_a", "firsts")
    right_df = shards.toDF("order_id", "shard_b", "seconds")
    is_same_shard = col("shard_a") == col("shard_b")
    can_pair = (col("shard_a") < col("shard_b")) | (
        is_same_shard & (size("firsts") > 1)
    )
    shard_pairs = left_df.join(right_df, "order_id").filter(can_pair)
    shard_pairs = shard_pairs.groupBy(
        "firsts", "seconds", is_same_shard.alias("same_shard")
    ).count()
    product_pairs = shard_pairs.withColumn("a", explode("firsts")).withColumn(
        "b", explode("seconds")
    )
    product_pairs = product_pairs.filter(~col("same_shard") | (col("a") < col("b")))
    product_a = least("a", "b").alias("product_a")
    product_b = greatest("a", "b").alias("product_b")
    return product_pairs.groupBy(product_a, product_b).agg(
        F.sum("count").alias("order_count")
    )


def fill_prices(orders: DataFrame) -> DataFrame:
    """Add `filled_price` and its `origin`: 'own' (the line's price), 'product' (imputed) or 'none'.

    A price is valid if it is finite and positive. Other prices are imputed with the mode of the product's
    valid prices, breaking ties by the lowest price.
    """
    price = col("price_each")
    is_valid = is_finite(price) & (price > 0)
    valid_df = orders.filter(is_valid)
    invalid_df = orders.filter(~is_valid)
    price_counts = valid_df.groupBy("product", "price_each").count()
    modal_prices = price_counts.groupBy("product").agg(
        most_frequent(price, col("count")).alias("filled_price")
    )
    origin = when(col("filled_price").isNotNull(), "product").otherwise("none")
    imputed_df = lookup(invalid_df, modal_prices, "product").withColumn(
        "origin", origin
    )
    return valid_df.withColumns(
        {"filled_price": price, "origin": lit("own")}
    ).unionByName(imputed_df)


def revenue_by_business_line(
    orders: DataFrame, liquor: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return monthly row counts and revenue for electronics, liquor and book ratings. Undated rows get a null month."""

    def aggregate_monthly(
        business_line: str, df: DataFrame, day: Column, amount: Column
    ) -> DataFrame:
        grouped = df.groupBy(trunc(day, "month").alias("month_start"))
        totals = grouped.agg(
            count("*").alias("row_count"), money.total(amount).alias("amount")
        )
        return totals.select(lit(business_line).alias("business_line"), "*")

    order_day = dates.parse_date_strict(col("order_date"), dates.ORDER_DATE_FORMAT)
    sale_day = dates.parse_date_strict(col("sale_date"), dates.SALE_DATE_FORMAT)
    review_day = dates.epoch_seconds_to_date(
        reviews.parse_epoch_seconds(col("review_time"))
    )
    parsed_ratings = ratings.withColumn(
        "price", reviews.parse_unsigned_number(col("price"))
    )
    return (
        aggregate_monthly("electronics", orders, order_day, line_amount())
        .union(
            aggregate_monthly(
                "liquor", liquor, sale_day, money.amount(col("sale_dollars"))
            )
        )
        .union(
            aggregate_monthly(
                "books", parsed_ratings, review_day, money.amount(col("price"))
            )
        )
    )
