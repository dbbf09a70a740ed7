"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from martkit.plans import marts
from martkit.queries import catalogue
from martkit.sources.tables import (
    repartition_if_small,
    read_books,
    read_liquor,
    read_orders,
    read_ratings,
)
from tests.compare import get_physical_plan

QUERIES = catalogue()


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "build, read",
    [(marts.electronics_mart, read_orders), (marts.liquor_mart, read_liquor)],
)
def test_row_level_marts_avoid_shuffles_and_python_udfs(spark, sample_dir, build, read):
    plan = get_physical_plan(build(read(spark, sample_dir)))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_books_mart_shuffles_each_side_once(spark, sample_dir, as_if_large):
    plan = get_physical_plan(
        marts.books_mart(read_books(spark, sample_dir), read_ratings(spark, sample_dir))
    )
    assert count_shuffles(plan) == 2 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name, expected",
    [
        ("top_products", {"product", "quantity_ordered", "price_each"}),
        ("revenue_daily", {"product", "quantity_ordered", "price_each", "order_date"}),
        ("price_total_by_title", {"title", "price"}),
        ("category_word_counts", {"title", "categories", "count"}),
        ("input_row_counts", {"title"}),
    ],
)
def test_reports_prune_unused_columns(spark, sample_dir, name, expected):
    assert columns_read(get_physical_plan(QUERIES[name](spark, sample_dir))) == expected


def test_only_small_tables_are_repartitioned(spark, sample_dir, configure):
    assert (
        count_shuffles(
            get_physical_plan(repartition_if_small(read_ratings(spark, sample_dir)))
        )
        == 1
    )
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert (
        count_shuffles(
            get_physical_plan(repartition_if_small(read_ratings(spark, sample_dir)))
        )
        == 0
    )


def test_slim_books_mart_prunes_long_text_columns(spark, sample_dir):
    plan = get_physical_plan(
        marts.books_mart_slim(
            read_books(spark, sample_dir), read_ratings(spark, sample_dir)
        )
    )
    assert not columns_read(plan) & {"description", "review_text"}


@pytest.mark.parametrize(
    "name",
    ["revenue_daily", "top_products", "liquor_sales_by_month", "title_join_coverage"],
)
def test_totals_use_partial_aggregation_and_single_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert count_shuffles(plan) == 1 and "partial_" in plan


@pytest.mark.parametrize(
    "name, operator",
    [
        ("top_products", "TakeOrderedAndProject"),
        ("top_authors", "TakeOrderedAndProject"),
        ("top_products_by_state", "WindowGroupLimit"),
        ("liquor_top_stores", "WindowGroupLimit"),
    ],
)
def test_rankings_use_per_partition_top_k_without_global_sort(
    spark, sample_dir, name, operator
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert operator in plan and "rangepartitioning" not in plan
