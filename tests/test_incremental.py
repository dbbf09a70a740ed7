"""Test that incremental and streaming results do not depend on batching, arrival order, replays or restarts."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from martkit.operators.profiling import missing_summary
from martkit.plans import marts
from martkit.plans.incremental import InvoiceLineStore, overwrite_order_partitions
from martkit.plans.liquor import LINE_VERSION_COLUMNS
from martkit.plans.sales import daily_totals
from martkit.queries.sql_terms import IS_CURRENT_VERSION, SALE_AMOUNT
from martkit.sinks import keyed
from martkit.sinks.keyed import KeyedTable
from martkit.sinks.partitioned import PartitionedTable
from martkit.sources.feeds import ORDERS
from martkit.sources.tables import read_books, read_liquor, read_orders, read_table
from martkit.streaming.arrivals import read_feed_stream
from martkit.streaming.jobs import STREAM_JOBS, start_job
from martkit.streaming.marts import stream_electronics_mart
from martkit.streaming.totals import DailyRevenue, MissingRows, StoreTotals
from martkit.workspace import create_small_df
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)

CURRENT_LINES = f"SELECT * FROM liquor_sales WHERE invoice_line_id IS NOT NULL QUALIFY {IS_CURRENT_VERSION}"
VERSION_SCHEMA = "invoice_line_id bigint, export_date date, sale_dollars double, bottles_sold int, store_number bigint"


def split_into_thirds(df):
    return [
        df.filter(pmod(xxhash64(*df.columns), lit(3)) == bucket) for bucket in range(3)
    ]


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_batch_overwrites_only_its_source_file_partitions(spark, odd_dir, tmp_path):
    orders = read_orders(spark, odd_dir)
    mart = PartitionedTable(spark, str(tmp_path))
    january_orders = orders.filter("source_file = 'jan.csv'")
    other_orders = orders.filter("source_file <> 'jan.csv'")
    overwrite_order_partitions(other_orders, mart)
    initial_files = data_files(tmp_path)
    for batch_df in (
        january_orders.withColumn("product", lit("wrong")),
        january_orders,
        january_orders,
    ):
        overwrite_order_partitions(batch_df, mart)
    assert initial_files < data_files(tmp_path)
    assert_rows(mart.read(), collect_rows(marts.electronics_mart(orders)))


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 1, 0)])
def test_merge_keeps_latest_versions_regardless_of_batch_order(
    spark, odd_dir, tmp_path, order
):
    sales = read_liquor(spark, odd_dir)
    line_store = InvoiceLineStore(spark, str(tmp_path))
    for batch_index in order:
        line_store.merge(split_into_thirds(sales)[batch_index], f"export {batch_index}")
    stored_df = line_store.table.read().select("invoice_line_id", *LINE_VERSION_COLUMNS)
    assert_matches_sql(
        stored_df,
        f"SELECT {', '.join(stored_df.columns)} FROM ({CURRENT_LINES})",
        odd_dir,
    )
    quarantined_df = PartitionedTable(spark, f"{tmp_path}/without_id").read()
    assert_rows(quarantined_df, collect_rows(sales.filter("invoice_line_id IS NULL")))


def versions(spark, start_id: int, end_id: int, month: int):
    exprs = (
        f"make_date(2019, {month}, 1) AS export_date",
        f"{month}D AS sale_dollars",
        "1 AS bottles_sold",
    )
    return spark.range(start_id, end_id).selectExpr(
        "id AS invoice_line_id", *exprs, "id % 3 AS store_number"
    )


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_small_merges_limit_write_amplification_and_are_compacted(spark, tmp_path):
    line_store = InvoiceLineStore(spark, str(tmp_path))
    line_store.merge(versions(spark, 0, 50_000, 1), "history")
    initial_files = data_files(tmp_path)
    for month in range(2, 9):
        line_store.table.merge(versions(spark, 49_990, 50_010, month))
    assert (
        initial_files < data_files(tmp_path)
        and count_parquet_rows(data_files(tmp_path) - initial_files) <= 8 * 20
    )
    assert [row_count for _, row_count in line_store.table.last_commit().parts] == [
        50_000,
        20,
        20,
    ]
    assert len(line_store.table.superseded_folders()) == 6
    line_store.table.compact()
    assert "Exchange" not in get_physical_plan(line_store.table.read())
    assert_rows(
        line_store.table.read().groupBy("sale_dollars").count(),
        [(1.0, 49_990), (8.0, 20)],
    )


def test_interrupted_commit_causes_no_data_loss(spark, tmp_path):
    totals = StoreTotals(spark, str(tmp_path))
    totals.apply(versions(spark, 0, 30, 1))
    committed_rows = collect_rows(totals.read())
    totals.apply(versions(spark, 15, 45, 2))
    # Simulate a crash: the second batch's data is written, but its commit file is truncated and was never renamed.
    commit_file = max((tmp_path / "lines" / "_commits").glob("*.json"))
    commit_file.rename(commit_file.with_suffix(".draft")).write_text("{")
    assert_rows(totals.read(), committed_rows)
    assert InvoiceLineStore(spark, str(tmp_path)).table.read().count() == 30
    for _ in range(2):
        totals.apply(versions(spark, 15, 45, 2))
        assert_rows(totals.read(), [(store, 15, 15, 25.0) for store in range(3)])


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InvoiceLineStore(spark, str(tmp_path)).table.read()


def test_last_commit_finds_highest_commit_number(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    for number in range(1, 18):
        (tmp_path / f"_commits/{number:012}.json").write_text(
            json.dumps({"number": number})
        )
        assert (
            KeyedTable(spark, str(tmp_path), ["id"], []).last_commit().number == number
        )


def test_outlier_key_does_not_widen_key_range_filter(spark):
    batch_df = create_small_df(
        spark, [(7,), (None,), *zip(range(9990, 10_000))], "id bigint"
    )
    assert (
        spark.range(10_000).filter(keyed._key_range_filter(batch_df, "id")).count()
        == 11
    )


def test_sparse_ids_do_not_create_many_small_files(spark, as_if_large, tmp_path):
    sparse_rows = [(i << 22, date(2019, 1, 1), 1.0, 1, i) for i in range(3000)]
    StoreTotals(spark, str(tmp_path)).apply(
        create_small_df(spark, sparse_rows, VERSION_SCHEMA)
    )
    assert len(data_files(tmp_path)) < 100


def test_retracted_amounts_are_fully_removed_from_totals(spark, tmp_path):
    totals = StoreTotals(spark, str(tmp_path))
    january = date(2019, 1, 1)
    march = date(2019, 3, 1)
    initial_batch = [
        (1, january, 1e300, 1, 5),
        (2, january, 2e15, None, 5),
        (3, january, 0.1, 2, None),
    ]
    for batch in (
        initial_batch,
        [(1, march, None, None, 5), (3, march, None, None, None)],
    ):
        totals.apply(create_small_df(spark, batch, VERSION_SCHEMA))
    assert_rows(totals.read(), [(5, 2, None, 2e15), (None, 1, None, None)])


def test_correction_retracts_line_from_previous_store(spark, tmp_path):
    totals = StoreTotals(spark, str(tmp_path))
    original = (7, date(2019, 1, 1), 10.0, 1, 100)
    corrected = (7, date(2019, 3, 1), 4.5, 2, 200)
    snapshots = []
    for row in (original, corrected, original):
        totals.apply(create_small_df(spark, [row], VERSION_SCHEMA))
        snapshots.append(collect_rows(totals.read()))
    assert snapshots == [[(100, 1, 1, 10.0)], [(200, 1, 2, 4.5)], [(200, 1, 2, 4.5)]]


def assert_stream_result(spark, job: str, data_dir: str, target: str) -> None:
    source_df = read_table(spark, data_dir, STREAM_JOBS[job].table)
    table = PartitionedTable(spark, target)
    if job == "electronics-mart":
        assert_rows(
            spark.read.parquet(target), collect_rows(marts.electronics_mart(source_df))
        )
    elif job == "books-mart":
        assert_rows(
            table.read(),
            collect_rows(marts.books_mart_slim(read_books(spark, data_dir), source_df)),
        )
    elif job == "daily-revenue":
        assert_rows(
            DailyRevenue(spark, target).read(), collect_rows(daily_totals(source_df))
        )
    elif job == "missing-rows":
        assert_rows(
            MissingRows(spark, target).read(),
            collect_rows(missing_summary(source_df, ["export_date"])),
        )
    else:
        aggregates = f"count(*) AS line_count, sum(bottles_sold)::BIGINT AS bottles, {SALE_AMOUNT} AS sale_amount"
        sql = f"SELECT store_number, {aggregates} FROM ({CURRENT_LINES}) GROUP BY 1"
        assert_matches_sql(StoreTotals(spark, target).read(), sql, data_dir)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_matches_batch_load_after_restart_and_replay(
    spark, odd_dir, tmp_path, job
):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "target", "checkpoint")
    )
    for batch_id, batch_df in enumerate(
        split_into_thirds(read_table(spark, odd_dir, STREAM_JOBS[job].table))
    ):
        batch_df.write.parquet(source, mode="append")
        query = start_job(spark, job, source, target, checkpoint, data_dir=odd_dir)
        query.awaitTermination()
        if batch_id == 1:
            # Delete the checkpoint commit file to simulate a crash just after the batch wrote its output.
            for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
    assert [
        json.loads(progress.json)["batchId"] for progress in query.recentProgress
    ] == [1, 2]
    assert_stream_result(spark, job, odd_dir, target)


def test_failed_batch_is_retried_on_restart(spark, odd_dir, tmp_path, monkeypatch):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "target", "checkpoint")
    )
    read_orders(spark, odd_dir).write.parquet(source)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_commit", lambda *_: 1 / 0)
        start_job(spark, "daily-revenue", source, target, checkpoint).awaitTermination()
    start_job(spark, "daily-revenue", source, target, checkpoint).awaitTermination()
    assert_stream_result(spark, "daily-revenue", odd_dir, target)


def test_csv_files_can_be_streamed(spark, tmp_path):
    source = tmp_path / "inbox"
    source.mkdir()
    for name, lines in {
        "jan.csv": '1,TV,1,9.5\n2,"broken\n',
        "feb.csv": "3,Laptop\n\t\n",
    }.items():
        (source / name).write_text(f"{'header' if name == 'jan.csv' else ''}\n{lines}")
        orders = read_feed_stream(spark, str(source), ORDERS).records
        stream_electronics_mart(
            orders, f"{tmp_path}/mart", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    mart = spark.read.parquet(f"{tmp_path}/mart").select("order_id", "category")
    assert_rows(mart, [(1, "TV"), (3, "Laptop"), (None, "Others")])
