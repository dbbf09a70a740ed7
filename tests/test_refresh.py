"""Tests for the daily refresh, restart recovery, and the CLI. All file contents are synthetic."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

import pytest

from martkit import cli
from martkit.plans import refresh
from martkit.plans.landing import ingest_feeds
from martkit.sinks.jdbc import scratch_database
from martkit.sinks.stores import ParquetStore
from martkit.sources.tables import read_books, read_liquor, read_orders
from tests.compare import assert_rows, collect_rows

TABLES = [mart.table for mart in refresh.MARTS]
ORDER_HEADER = (
    "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
)
FILES = {
    "books.csv": 'Title,description\nTides,"Two\nlines"\n1984,x\n',
    "ratings.csv": 'Title,Price\nTides,12.99\nTides,\nUnlisted,3\n"broken,1\n',
    "orders_01.csv": f"{ORDER_HEADER}\n1,TV,1,9.5,01/02/19 10:00,\n",
    "orders_02.csv": f"{ORDER_HEADER}\n,,,,,\n",
    "liquor.csv": "Invoice Line,Date,Store Number,Store Name,Store Location\n7,11/20/2015,1,Shop,POINT (1 2)\n",
}


@dataclass(frozen=True)
class SpyStore(ParquetStore):
    """A store that records replaced marts and raises after a partial write to the `breaks_at` table."""

    breaks_at: str | None = None
    replaced: list[str] = field(default_factory=list)

    def replace(self, table, df):
        super().replace(table, df.limit(1) if table == self.breaks_at else df)
        if table == self.breaks_at:
            raise ConnectionError("outage")
        if table in TABLES:
            self.replaced.append(table)


@pytest.fixture
def locations(tmp_path) -> dict[str, str]:
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    return {
        feed: f"{tmp_path}/{feed}*.csv"
        for feed in ("books", "ratings", "orders", "liquor")
    }


@pytest.fixture(scope="module")
def unbroken_run(spark, odd_dir) -> dict[str, list[tuple]]:
    source = refresh.from_tables(spark, odd_dir)
    return {
        mart.table: collect_rows(mart.build(*map(source, mart.feeds)))
        for mart in refresh.MARTS
    }


def run(spark, data_dir, root, run_id=None, breaks_at=None) -> list[str]:
    store = SpyStore(spark, str(root), breaks_at)
    refresh.refresh_marts(refresh.from_tables(spark, data_dir), store, run_id)
    return store.replaced


def test_refresh_from_files_to_database_is_idempotent(spark, locations):
    with scratch_database(spark) as database:
        source = refresh.from_files(
            spark, locations, quarantine=database, multi_line=["books"]
        )
        for _ in range(2):
            assert collect_rows(refresh.refresh_marts(source, database)) == list(
                zip(TABLES, [2, 1, 2], [1, 1, None])
            )
        books = database.read("booksDataMart").select("title", "description", "price")
        assert_rows(
            books, [("Tides", "Two\nlines", "12"), ("Tides", "Two\nlines", "0")]
        )
        assert_rows(
            database.read("ratings_rejected").select("rejected_text"), [('"broken,1',)]
        )


def test_schema_inference_preserves_source_columns_and_headers(
    spark, locations, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "marts"))
    source = refresh.from_inferred_files(spark, locations)
    refresh.refresh_marts(
        source,
        store,
        only=[refresh.ELECTRONICS_MART, refresh.LIQUOR_MART],
        header_names=True,
    )
    assert {"Order Date", "orderDateOnly", "category"} < set(
        store.read("electronicsDataMart").columns
    )
    mart = store.read("liquorDataMart")
    assert mart.columns[:2] == ["Invoice Line", "Date"]
    assert collect_rows(mart) == [
        (7, date(2015, 11, 20), 1, "Shop", "POINT (1 2)", "2015", "11", 47, 2.0, 1.0)
    ]


@pytest.mark.parametrize("stop", range(3))
def test_restart_matches_clean_run_and_skips_completed_marts(
    spark, odd_dir, tmp_path, unbroken_run, stop
):
    for table in TABLES:
        ParquetStore(spark, str(tmp_path)).replace(table, spark.range(2))
    with pytest.raises(refresh.RefreshError, match=TABLES[stop]):
        run(spark, odd_dir, tmp_path, "today", breaks_at=TABLES[stop])
    assert run(spark, odd_dir, tmp_path, "today") == TABLES[stop:]
    for table, expected in unbroken_run.items():
        assert_rows(ParquetStore(spark, str(tmp_path)).read(table), expected)


def test_audit_counts_rows_and_ids(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.replace(
        "liquorDataMart",
        spark.range(5).selectExpr("nullif(id % 3, 0) AS invoice_line_id"),
    )
    assert collect_rows(refresh.audit_marts(store, [refresh.LIQUOR_MART])) == [
        ("liquorDataMart", 5, 2)
    ]


@pytest.mark.parametrize("other_run", [None, "tomorrow"])
def test_new_run_invalidates_saved_progress(spark, empty_dir, tmp_path, other_run):
    with pytest.raises(refresh.RefreshError):
        run(spark, empty_dir, tmp_path, "today", breaks_at=TABLES[2])
    with pytest.raises(refresh.RefreshError):
        run(spark, empty_dir, tmp_path, other_run, breaks_at=TABLES[0])
    assert run(spark, empty_dir, tmp_path, "today") == TABLES


def test_reusing_completed_run_id_reloads_all_marts(spark, locations, tmp_path):
    store = SpyStore(spark, str(tmp_path / "marts"))
    source = refresh.from_files(spark, locations, quarantine=store)
    refresh.refresh_marts(source, store, "today")
    (tmp_path / "orders_03.csv").write_text(f"{ORDER_HEADER}\n2,Laptop\n")
    assert refresh.refresh_marts(source, store, "today").first().row_count == 3
    assert store.replaced == TABLES * 2 and store.count(refresh.PROGRESS_TABLE) == (0,)


def test_restart_reloads_completed_mart_when_source_files_change(
    spark, locations, tmp_path
):
    failing_store, store = (
        SpyStore(spark, str(tmp_path / "marts"), table) for table in (TABLES[2], None)
    )
    source = refresh.from_files(spark, locations, quarantine=store)
    with pytest.raises(refresh.RefreshError):
        refresh.refresh_marts(source, failing_store, "today")
    (tmp_path / "orders_02.csv").write_text(f"{ORDER_HEADER}\n2,Laptop\n3,Dryer\n")
    assert refresh.refresh_marts(source, store, "today").first().row_count == 3
    assert store.replaced == [TABLES[0], TABLES[2]]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv("MARTKIT_JDBC_URL", raising=False)
    return lambda line: cli.main(line.split())


def test_cli_lists_and_runs_queries(spark, command, sample_dir, tmp_path, capsys):
    command("list")
    assert "top_products" in capsys.readouterr().out
    command(
        f"query top_products --data {sample_dir} --output {tmp_path}/top --format csv"
    )
    assert spark.read.csv(f"{tmp_path}/top", header=True).count() == 10


@pytest.mark.parametrize(
    "name, kept",
    [
        ("liquor_mart", "liquorDataMart/*.parquet"),
        ("impute_book_categories", "impute_book_categories/*.csv"),
        ("train_category_classifier", "train_category_classifier/stages"),
    ],
)
def test_cli_persists_query_artifacts_in_target(command, odd_dir, tmp_path, name, kept):
    (tmp_path / "other table").mkdir()
    command(f"query {name} --data {odd_dir} --target {tmp_path}")
    assert list(tmp_path.glob(kept)) and (tmp_path / "other table").exists()


def test_cli_refreshes_single_mart_from_files(spark, command, locations, tmp_path):
    command(
        f"refresh --only electronicsDataMart --orders {locations['orders']} --warehouse {tmp_path}/marts"
    )
    assert {path.name for path in (tmp_path / "marts").iterdir()} == {
        "electronicsDataMart",
        "orders_rejected",
    }
    assert spark.read.parquet(f"{tmp_path}/marts/electronicsDataMart").count() == 2


def test_cli_builds_typed_books_mart_from_files(spark, command, locations, tmp_path):
    feed_args = f"--books {locations['books']} --ratings {locations['ratings']} --multi-line books"
    command(
        f"refresh --only booksDataMartTyped {feed_args} --warehouse {tmp_path}/marts"
    )
    mart = spark.read.parquet(f"{tmp_path}/marts/booksDataMartTyped")
    assert_rows(mart.select("title", "price"), [("Tides", 12.99), ("Tides", None)])


def test_cli_builds_uncleaned_books_mart_from_files(
    spark, command, locations, tmp_path
):
    feed_args = f"--books {locations['books']} --ratings {locations['ratings']} --multi-line books"
    command(
        f"refresh --only booksDataMart --uncleaned-books {feed_args} --warehouse {tmp_path}/marts"
    )
    mart = spark.read.parquet(f"{tmp_path}/marts/booksDataMart")
    assert "title" not in mart.columns
    assert_rows(
        mart.select("description", "price"), [("Two\nlines", 12), ("Two\nlines", 0)]
    )


def test_cli_ingests_csv_files_into_queryable_tables(
    spark, command, locations, tmp_path
):
    feed_args = " ".join(f"--{feed} {path}" for feed, path in locations.items())
    data_dir = f"{tmp_path}/landed"
    for _ in range(2):
        command(f"land {feed_args} --data {data_dir} --export-date 2019-05-06")
    command(f"query top_products --data {data_dir} --output {tmp_path}/top")
    assert_rows(spark.read.parquet(f"{tmp_path}/top"), [("TV", 9.5), (None, None)])
    assert read_books(spark, data_dir).select("book_id").distinct().count() == 2
    assert collect_rows(
        read_liquor(spark, data_dir).select("invoice_line_id", "export_date")
    ) == [(7, date(2019, 5, 6))]
    assert (
        read_orders(spark, data_dir)
        .filter("order_id = 1")
        .first()
        .source_file.endswith("orders_01.csv")
    )
    assert (
        spark.read.parquet(f"{data_dir}/ratings_rejected")
        .first()
        .source_file.endswith("ratings.csv")
    )


def test_ingestion_counts_malformed_multiline_record_once(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        'Title,description\nTides,"é\nb"\nstray"quote\n\nsecond"line\n1984,\n'
    )
    metrics = ingest_feeds(
        spark,
        {"books": f"{tmp_path}/books.csv"},
        f"{tmp_path}/landed",
        date(2019, 1, 1),
    )
    assert collect_rows(metrics)[:2] == [
        ("books", "title", 2, 1, 0, 9.0),
        ("books", "description", 2, 1, 1, 3.0),
    ]


def test_cli_computes_all_sales_reports_from_files(spark, command, locations, tmp_path):
    command(f"reports --orders {locations['orders']} --output {tmp_path}/reports")
    periods = {
        "day": "2019-01-02",
        "week": "1",
        "month": "01",
        "year": "2019",
        "top": None,
    }
    expected = [
        row
        for name, period in periods.items()
        for row in [(name, period, "TV", 9.5), (name, None, None, None)]
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/reports"), expected)


def test_cli_categorizes_using_rules_file(spark, command, odd_dir, tmp_path):
    (tmp_path / "rules.csv").write_text(
        'priority,keyword,category\n2,Yacht,Ships\n1,acht,"Boats, ""large"""\n'
    )
    command(
        f"categorize --data {odd_dir} --rules {tmp_path}/rules.csv --output {tmp_path}/orders"
    )
    counts = dict(
        spark.read.parquet(f"{tmp_path}/orders").groupBy("category").count().collect()
    )
    assert counts == {
        'Boats, "large"': 1,
        "Others": read_orders(spark, odd_dir).count() - 1,
    }


@pytest.mark.parametrize("table", ["electronics-mart", "invoice-lines"])
def test_cli_applies_incremental_batch(command, odd_dir, tmp_path, table):
    command(f"update {table} --data {odd_dir} --target {tmp_path}")
    assert list(tmp_path.rglob("*.parquet"))


def test_cli_stream_processes_all_available_data(spark, command, odd_dir, tmp_path):
    orders = read_orders(spark, odd_dir)
    orders.write.parquet(f"{tmp_path}/inbox")
    command(
        f"stream electronics-mart --inbox {tmp_path}/inbox --target {tmp_path}/mart --checkpoint {tmp_path}/saved"
    )
    assert spark.read.parquet(f"{tmp_path}/mart").count() == orders.count()


@pytest.mark.parametrize(
    "line",
    [
        "refresh --warehouse w",
        "refresh --data d",
        "land --data d",
        "query unknown --data d",
    ],
)
def test_cli_rejects_missing_or_invalid_arguments(command, line):
    with pytest.raises(SystemExit):
        command(line)
