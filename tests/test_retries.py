"""Tests for jobs whose tasks fail partway through and are retried, as happens after executor loss."""

from __future__ import annotations

from pyspark.sql.functions import count

from martkit.operators.joins import inner_join
from martkit.plans import marts
from martkit.plans.incremental import InvoiceLineStore
from martkit.sinks.jdbc import scratch_database
from martkit.sinks.stores import ParquetStore, replace_and_read
from martkit.sources.tables import read_books, read_liquor, read_orders, read_ratings
from martkit.workspace import materialize_with_metrics
from tests.compare import assert_rows, collect_rows


def test_metrics_count_each_row_once(spark, unreliable):
    materialized_df, metrics = materialize_with_metrics(
        unreliable(spark.range(500)), "numbers", rows=count("*")
    )
    assert materialized_df.count() == metrics["rows"] == 500


def test_salted_join_does_not_drop_or_duplicate_rows(
    spark, odd_dir, as_if_large, unreliable, tmp_path
):
    books = read_books(spark, odd_dir)
    ratings = read_ratings(spark, odd_dir)
    joined_df = inner_join(
        unreliable(books), unreliable(ratings), "title", rows_per_salt=5
    )
    stored_df = replace_and_read(ParquetStore(spark, str(tmp_path)), "pairs", joined_df)
    assert_rows(
        stored_df, collect_rows(books.join(ratings, "title").select(stored_df.columns))
    )


def test_jdbc_load_writes_each_row_exactly_once(spark, odd_dir, unreliable):
    orders = read_orders(spark, odd_dir).drop("price_each")
    with scratch_database(spark) as database:
        stored_df = replace_and_read(
            database, "mart", marts.electronics_mart(unreliable(orders))
        )
        assert_rows(stored_df, collect_rows(marts.electronics_mart(orders)))


def test_merge_with_task_retries_matches_clean_run(
    spark, odd_dir, unreliable, tmp_path
):
    sales = read_liquor(spark, odd_dir)
    baseline = InvoiceLineStore(spark, f"{tmp_path}/steady")
    retried = InvoiceLineStore(spark, f"{tmp_path}/shaky")
    baseline.merge(sales, "all")
    retried.merge(sales.filter("bottles_sold > 1"), "some")
    retried.merge(unreliable(sales), "all")
    assert_rows(retried.table.read(), collect_rows(baseline.table.read()))
