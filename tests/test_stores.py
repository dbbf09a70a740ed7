"""Tests for table stores backed by Parquet and Spark's embedded database. Hosts and credentials are fake."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, expr, lit, raise_error

from martkit.plans import loads, marts
from martkit.sinks import jdbc
from martkit.sinks.jdbc import (
    BULK_LOAD,
    Connection,
    JdbcStore,
    LoadMismatchError,
    LoadSettings,
    scratch_database,
)
from martkit.sinks.statements import renames
from martkit.sinks.stores import ParquetStore, TableExistsError, TableStore
from martkit.sources.tables import read_books, read_liquor, read_orders, read_ratings
from martkit.workspace import shared_folder, create_small_df
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import INF, NAN, TEXTS


@pytest.fixture
def database(spark) -> Iterator[JdbcStore]:
    with scratch_database(spark) as store:
        yield store


@pytest.fixture(params=["database", "parquet"])
def store(spark, request, tmp_path) -> TableStore:
    return (
        request.getfixturevalue("database")
        if request.param == "database"
        else ParquetStore(spark, str(tmp_path))
    )


def test_replace_overwrites_table_without_affecting_other_schemas(spark, store):
    for table in ("sales.notes", "archive.notes"):
        store.create(table, create_small_df(spark, [(1.5,)], "stale double"))
    rows = list(enumerate(TEXTS))
    for _ in range(2):
        store.replace(
            "sales.notes",
            create_small_df(spark, rows, "id bigint, `review/text` string"),
        )
        assert_rows(store.read("sales.notes"), rows)
    assert store.count("sales.notes", ["review/text"]) == (len(rows), len(rows) - 1)
    assert_rows(store.read("archive.notes"), [(1.5,)])


def test_create_raises_if_table_exists(spark, store):
    store.create("numbers", spark.range(3))
    with pytest.raises(TableExistsError):
        store.create("numbers", spark.range(5))
    assert store.count("numbers") == (3,)


def test_concurrently_created_table_is_not_overwritten(spark, database, monkeypatch):
    database.create("numbers", spark.range(3))
    monkeypatch.setattr(JdbcStore, "exists", lambda store, table: False)
    with pytest.raises(TableExistsError):
        database.create("numbers", spark.range(5))
    assert database.count("numbers") == (3,)


def test_create_table_if_absent_propagates_unrelated_errors(spark, store):
    with pytest.raises(PySparkException):
        loads.create_table_if_absent(
            store,
            "numbers",
            spark.range(3).select(raise_error(lit("no")).cast("int").alias("id")),
        )


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "../up", "a.b.c", ""])
def test_unsafe_table_names_are_rejected(spark, store, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        store.replace(name, spark.range(1))


@pytest.mark.parametrize(
    "settings", [BULK_LOAD, LoadSettings(max_connections=3, rows_per_round_trip=7)]
)
def test_load_settings_do_not_affect_stored_rows(spark, odd_dir, database, settings):
    ratings = read_ratings(spark, odd_dir).withColumn("id", lit(-(2**63)))
    tuned_store = replace(database, settings=settings)
    tuned_store.replace("ratings", ratings.repartition(16))
    stored_df = tuned_store.read("ratings")
    assert stored_df.rdd.getNumPartitions() <= settings.max_connections
    assert_rows(stored_df, collect_rows(ratings))


def test_bulk_load_settings_map_to_jdbc_options():
    expected = {
        "numPartitions": 10,
        "batchsize": 50_000,
        "isolationLevel": "NONE",
        "queryTimeout": 600,
    }
    assert expected.items() <= BULK_LOAD.options.items()


def test_jdbc_store_writes_nan_and_infinity_as_null(spark, database):
    database.replace(
        "amounts", create_small_df(spark, [(NAN,), (INF,), (1.5,)], "amount double")
    )
    assert_rows(database.read("amounts"), [(None,), (None,), (1.5,)])


def test_replace_preserves_existing_table_when_source_query_fails(spark, database):
    database.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        database.replace(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert database.count("numbers") == (3,)


def table_names(database: JdbcStore) -> list[str]:
    tables = database.spark.read.jdbc(
        database.connection.url, "SYS.SYSTABLES"
    ).collect()
    return sorted(row.TABLENAME for row in tables if row.TABLETYPE == "T")


def inject_insert_faults(
    monkeypatch, *faults: Callable[[DataFrame], DataFrame]
) -> list[list[int]]:
    """Apply one fault per insert until none remain. Return a list that records every insert's input IDs."""
    original_insert = JdbcStore._insert
    remaining_faults = iter(faults)
    ids_per_insert = []

    def insert_with_fault(store: JdbcStore, staging_table: str, df: DataFrame) -> None:
        ids_per_insert.append(sorted(row.id for row in df.collect()))
        original_insert(store, staging_table, next(remaining_faults, lambda x: x)(df))

    monkeypatch.setattr(JdbcStore, "_insert", insert_with_fault)
    return ids_per_insert


def make_duplicate_fault(condition: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.union(df.filter(condition))


def make_task_failure(failing_id: int) -> Callable[[DataFrame], DataFrame]:
    """Return a fault where one task inserts the rows before `failing_id` and fails. Retries fail immediately."""

    def fail_on_retry(batches):
        assert TaskContext.get().attemptNumber() == 0
        yield from batches

    def inject_fault(df: DataFrame) -> DataFrame:
        sorted_df = (
            df.repartition(1)
            .sortWithinPartitions("id")
            .mapInArrow(fail_on_retry, df.schema)
        )
        return sorted_df.withColumn(
            "id", expr(f"if(id = {failing_id}, raise_error('connection lost'), id)")
        )

    return inject_fault


@pytest.fixture
def row_by_row(database) -> JdbcStore:
    """A store that loads ten-row chunks and commits each row immediately, so a failed task leaves a partial write."""
    return replace(
        database,
        settings=LoadSettings(
            rows_per_round_trip=1, isolation_level="NONE", rows_per_part=10
        ),
    )


def test_load_removes_duplicates_from_task_retry(spark, row_by_row, monkeypatch):
    def simulate_executor_loss(batches):
        for batch in batches:
            yield batch
            if 30 in batch["id"].to_pylist() and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    def fail_one_of_four_tasks(df: DataFrame) -> DataFrame:
        return df.repartitionById(4, (col("id") / 20).cast("int")).mapInArrow(
            simulate_executor_loss, df.schema
        )

    ids_per_insert = inject_insert_faults(monkeypatch, fail_one_of_four_tasks)
    row_by_row.create("numbers", spark.range(0, 80, numPartitions=1))
    assert_rows(row_by_row.read("numbers"), zip(range(80)))
    assert ids_per_insert[1:] == [list(range(20, 40))]


def test_failed_job_resumes_from_first_incomplete_chunk(spark, row_by_row, monkeypatch):
    ids_per_insert = inject_insert_faults(
        monkeypatch, make_task_failure(25), make_task_failure(47)
    )
    row_by_row.replace("numbers", spark.range(0, 60, numPartitions=1))
    assert_rows(row_by_row.read("numbers"), zip(range(60)))
    assert ids_per_insert == [list(range(start_id, 60)) for start_id in (0, 20, 40)]


def test_duplicates_do_not_mask_equal_number_of_missing_rows(
    spark, row_by_row, monkeypatch
):
    inject_insert_faults(
        monkeypatch, lambda df: make_task_failure(5)(make_duplicate_fault("id < 5")(df))
    )
    row_by_row.replace("numbers", spark.range(0, 10, numPartitions=1))
    assert_rows(row_by_row.read("numbers"), zip(range(10)))


@pytest.mark.parametrize(
    "disturbance, stored",
    [(make_duplicate_fault("id = 0"), 4), (make_task_failure(0), 0)],
    ids=["more", "fewer"],
)
def test_persistent_count_mismatch_raises_and_preserves_old_table(
    spark, row_by_row, monkeypatch, disturbance, stored
):
    row_by_row.replace("sales.numbers", spark.range(7, 9))
    inject_insert_faults(monkeypatch, *[disturbance] * 9)
    with pytest.raises(LoadMismatchError, match=f"{stored} rows instead of 3"):
        row_by_row.replace("sales.numbers", spark.range(0, 3, numPartitions=1))
    assert_rows(row_by_row.read("sales.numbers"), [(7,), (8,)])
    assert table_names(row_by_row) == ["NUMBERS"]


def test_readers_see_old_table_until_swap(spark, database, monkeypatch):
    database.replace("numbers", spark.range(2))
    fill, counts = JdbcStore._fill, []
    monkeypatch.setattr(
        JdbcStore,
        "_fill",
        lambda *args: (fill(*args), counts.extend(database.count("numbers"))),
    )
    database.replace("numbers", spark.range(5))
    assert counts == [2] and database.count("numbers") == (5,)
    assert database.read("numbers").columns == ["id"] and table_names(database) == [
        "NUMBERS"
    ]


def test_partial_table_swap_is_rolled_back(spark, database, monkeypatch):
    database.replace("numbers", spark.range(2))
    monkeypatch.setattr(
        jdbc,
        "renames",
        lambda vendor, *pairs: [renames(vendor, *pairs)[0], "RENAME TABLE lost TO x"],
    )
    with pytest.raises(Py4JJavaError):
        database.replace("numbers", spark.range(5))
    assert database.count("numbers") == (2,) and table_names(database) == ["NUMBERS"]


@pytest.mark.parametrize(
    "vendor, expected",
    [
        ("mysql", ["RENAME TABLE s.t TO s.old, s.new TO s.t"]),
        ("sqlserver", ["EXEC sp_rename 's.t', 'old'", "EXEC sp_rename 's.new', 't'"]),
        (
            "postgresql",
            ["ALTER TABLE s.t RENAME TO old", "ALTER TABLE s.new RENAME TO t"],
        ),
    ],
)
def test_rename_statements_use_vendor_sql_dialect(vendor, expected):
    assert renames(vendor, ("s.t", "s.old"), ("s.new", "s.t")) == expected


def test_dry_run_on_cluster_uses_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "runs_in_one_process", lambda spark: False)
    with scratch_database(spark) as store:
        assert isinstance(store, ParquetStore) and store.root.startswith(
            shared_folder(spark)
        )


def test_connections_are_built_without_exposing_credentials(spark):
    mysql = Connection.mysql("db.example", "shop", "loader", "made-up-secret")
    sql_server = Connection.sql_server("db.example", "shop", "loader", "made-up-secret")
    assert (
        mysql.url == "jdbc:mysql://db.example:3306/shop?rewriteBatchedStatements=true"
    )
    assert sql_server.url == "jdbc:sqlserver://db.example:1433;databaseName=shop"
    assert mysql.options["password"] == "made-up-secret"
    assert "made-up-secret" not in f"{mysql} {JdbcStore(spark, sql_server)!r}"


def test_connection_from_environment():
    environment = {
        "MARTKIT_JDBC_URL": "jdbc:mysql://db.example/shop",
        "MARTKIT_JDBC_USER": "loader",
    }
    assert Connection.from_environment(environment).options == {
        "url": "jdbc:mysql://db.example/shop",
        "user": "loader",
    }
    assert Connection.from_environment({}) is None


def test_trial_loads_write_subset_of_source_rows(spark, sample_dir, database):
    books, ratings, orders, liquor = (
        read(spark, sample_dir)
        for read in (read_books, read_ratings, read_orders, read_liquor)
    )
    loads.run_trial_loads(books, ratings, orders, liquor, database)
    sources = {
        "books_rating": ratings,
        "liquor_sales": liquor,
        "electronicsDataMart": marts.electronics_mart(orders),
        "liquorDataMart": marts.liquor_mart(liquor),
        "books_data_mart": marts.books_mart(books, ratings),
    }
    for table, source_df in sources.items():
        stored_df = database.read(table)
        assert (
            stored_df.count() == loads.TRIAL_ROW_LIMITS[table]
            and stored_df.exceptAll(source_df).isEmpty()
        )
