"""One-off loads and exports: trial samples, verified bulk loads, null splits and CSV reports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from martkit.functions.numeric import INTEGER, is_finite
from martkit.functions.text import column, split_literal, matches
from martkit.operators.cleaning import cast_int
from martkit.operators.joins import lookup
from martkit.operators.profiling import text_lengths
from martkit.operators.relational import sort_desc, split_on_null
from martkit.plans import marts
from martkit.sinks.csv_folder import append_csv, overwrite_csv_and_read, scan_csv_folder
from martkit.sinks.stores import TableExistsError, TableStore, replace_and_read
from martkit.workspace import materialize, create_small_df

# Maximum number of rows a trial load writes to each table.
TRIAL_ROW_LIMITS = {
    "books_rating": 10,
    "liquor_sales": 10,
    "sales_data": 10,
    "books_data": 100,
    "electronicsDataMart": 1000,
    "liquorDataMart": 30,
    "books_data_mart": 100,
}
_RATINGS_PER_TRIAL_PAIR = 5


def take_sample(row_limit: int, sources: Iterable[DataFrame]) -> DataFrame:
    """Return up to `row_limit` rows from the first source with enough rows, falling back to the last source.

    Rows are collected with `take` so that Spark stops scanning once it reaches the limit.
    """
    for source_df in sources:
        rows = source_df.take(row_limit)
        if len(rows) == row_limit:
            break
    return create_small_df(source_df.sparkSession, rows, source_df.schema)


def load_sample(
    store: TableStore, table: str, row_limit: int, sources: Iterable[DataFrame]
) -> int:
    """Overwrite `table` with the result of `take_sample` and return the stored row count."""
    store.replace(table, take_sample(row_limit, sources).coalesce(1))
    return store.count(table)[0]


def run_trial_loads(
    books: DataFrame,
    ratings: DataFrame,
    orders: DataFrame,
    liquor: DataFrame,
    store: TableStore,
    row_limits: Mapping[str, int] = TRIAL_ROW_LIMITS,
) -> DataFrame:
    """Smoke-test a target with a sample of each raw table and mart; return `table_name`, `row_cap`, `row_count`."""
    sources = {
        "books_rating": [ratings],
        "liquor_sales": _finite_sample_sources(liquor),
        "sales_data": _finite_sample_sources(orders),
        "books_data": [books],
        "electronicsDataMart": _finite_sample_sources(marts.electronics_mart(orders)),
        "liquorDataMart": _finite_sample_sources(marts.liquor_mart(liquor)),
        "books_data_mart": _books_mart_sample_sources(
            books, ratings, row_limits["books_data_mart"]
        ),
    }
    summary = [
        (
            table,
            row_limits[table],
            load_sample(store, table, row_limits[table], sources[table]),
        )
        for table in sources
    ]
    return create_small_df(
        store.spark, summary, "table_name string, row_cap int, row_count bigint"
    )


def _finite_sample_sources(df: DataFrame) -> list[DataFrame]:
    """Return sample sources, preferring rows without NaN or infinity because a database stores them unchanged."""
    double_cols = (column(name) for name, dtype in df.dtypes if dtype == "double")
    return [
        df.filter(
            reduce(
                and_, (col.isNull() | is_finite(col) for col in double_cols), lit(True)
            )
        ),
        df,
    ]


def _books_mart_sample_sources(
    books: DataFrame, ratings: DataFrame, row_limit: int
) -> Iterator[DataFrame]:
    """Yield a mart built from sampled ratings first, which nearly always has enough rows to avoid the full join."""
    yield marts.books_mart(
        books, take_sample(row_limit * _RATINGS_PER_TRIAL_PAIR, [ratings])
    )
    yield marts.books_mart(books, ratings)


def load_and_profile(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Overwrite `table` and return the `text_lengths` of the stored rows, to detect lost or truncated values."""
    profile_df = text_lengths(replace_and_read(store, table, df))
    return create_small_df(store.spark, profile_df.collect(), profile_df.schema)


def create_table_if_absent(store: TableStore, table: str, df: DataFrame) -> str:
    """Create `table` from `df` and return 'created'. If it already exists, leave it unchanged and return 'refused'."""
    try:
        store.create(table, df)
    except TableExistsError:
        return "refused"
    return "created"


def store_split_on_null(
    df: DataFrame, col_name: str, store: TableStore, table: str
) -> DataFrame:
    """Split on null `col_name` into `<table>_known` and `<table>_missing`; return their union labelled by `subset`."""
    non_null_df, null_df = (
        replace_and_read(store, f"{table}_{subset}", subset_df).withColumn(
            "subset", lit(subset)
        )
        for subset, subset_df in zip(("known", "missing"), split_on_null(df, col_name))
    )
    return non_null_df.unionByName(null_df)


def export_books(books: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with a CSV export of book IDs, titles, descriptions and `category_items`, and read it back."""
    df = books.select(
        "book_id",
        "title",
        "description",
        split_literal(F.col("categories")).alias("category_items"),
    )
    return overwrite_csv_and_read(df, folder)


def append_title_reports(
    ratings: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Append two reports to `folder`: the sum and then the count of integer prices per title, sorted descending."""
    prices = cast_int(ratings.select(F.col("title").alias("Title"), "price"), "price")
    totals = prices.groupBy("Title").agg(
        F.sum("price").alias("Total_Price"), count("price").alias("Total_Quantity")
    )
    totals = materialize(totals, "titles")
    for measure in ("Total_Price", "Total_Quantity"):
        append_csv(
            sort_desc(totals.select("Title", measure), measure, ["Title"]),
            folder,
            single_file,
        )


def read_title_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reports in `folder` as `title`, `measure` and `amount`, taking the measure from each file's header."""
    raw_df = scan_csv_folder(spark, folder, "title string, amount string", header=False)
    df = raw_df.withColumn("file", F.col("_metadata.file_path"))
    is_header = coalesce(~matches(F.col("amount"), INTEGER), lit(False))
    measures = df.filter(is_header).select("file", F.col("amount").alias("measure"))
    return lookup(df.filter(~is_header), measures, "file").select(
        "title", "measure", F.col("amount").cast("bigint")
    )
