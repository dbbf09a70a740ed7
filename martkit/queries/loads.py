"""Loads and exports. Without a connection, a store or a folder, they are dry runs against a scratch target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import loads
from martkit.sinks.jdbc import BULK_LOAD, Connection, LoadSettings, open_database
from martkit.sinks.stores import TableStore, create_scratch_store
from martkit.sources.tables import read_books, read_liquor, read_orders, read_ratings
from martkit.workspace import new_folder, create_small_df


def trial_loads(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Load small samples of the four inputs and three marts to smoke-test a database before the full load."""
    input_dfs = (
        reader(spark, data_dir)
        for reader in (read_books, read_ratings, read_orders, read_liquor)
    )
    with open_database(spark, connection) as database:
        return loads.run_trial_loads(*input_dfs, database)


def bulk_load_ratings(
    spark: SparkSession,
    data_dir: str,
    connection: Connection | None = None,
    settings: LoadSettings = BULK_LOAD,
) -> DataFrame:
    """Overwrite the books_rating table using a limited number of connections, then profile each loaded column."""
    with open_database(spark, connection, settings) as database:
        return loads.load_and_profile(
            database, "books_rating", read_ratings(spark, data_dir)
        )


def create_books_table_once(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Create the books_data table, then confirm that a second load is rejected and leaves it unchanged."""
    books_df = read_books(spark, data_dir)
    with open_database(spark, connection) as database:
        attempts = [
            (
                attempt,
                loads.create_table_if_absent(database, "books_data", books_df),
                *database.count("books_data", ["title"]),
            )
            for attempt in (1, 2)
        ]
    return create_small_df(
        spark,
        attempts,
        "attempt int, outcome string, row_count bigint, title_count bigint",
    )


def split_books_by_category(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Write books with null and non-null categories to separate tables."""
    books_df = read_books(spark, data_dir)
    stored_df = loads.store_split_on_null(
        books_df, "categories", store or create_scratch_store(spark), "books"
    )
    return stored_df.select("book_id", "title", "categories", "subset")


def append_title_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Append the price total and price count per title to one CSV folder and return its full contents."""
    folder = folder or new_folder(spark, "reports")
    loads.append_title_reports(read_ratings(spark, data_dir), folder, single_file)
    return loads.read_title_reports(spark, folder)
