"""Test each built-in query against its reference SQL on sample and edge-case data."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from martkit.queries import catalogue
from tests.compare import assert_matches_sql

QUERIES = catalogue()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
ORDERED_QUERIES = {
    "category_word_counts",
    "liquor_lines_by_amount",
    "price_count_by_title",
    "price_total_by_title",
    "sample_books",
    "top_authors",
    "top_products",
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir),
        SQL[name],
        sample_dir,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir),
        SQL[name],
        odd_dir,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result, SQL[name], empty_dir)
    else:
        assert result.count() == (9 if name == "approx_distinct_profile" else 0)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
