"""Daily full refresh: sequentially rebuild each mart from its feeds and overwrite its table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_distinct, lit, xxhash64

from martkit.plans import marts
from martkit.sinks.stores import TableStore
from martkit.sources.csv_files import Paths, ingest_feed, read_csv
from martkit.sources.feeds import (
    BOOKS,
    LIQUOR,
    ORDERS,
    RATINGS,
    Feed,
    headers_by_name,
    with_field_names,
)
from martkit.sources.tables import read_table, table_path
from martkit.workspace import create_small_df

log = logging.getLogger(__name__)

PROGRESS_TABLE = "martRefreshProgress"
# Output names for derived columns in tables that use the CSV headers as column names.
DERIVED_HEADERS = {"order_date_only": "orderDateOnly"}


class RefreshError(Exception):
    """Raised when a mart fails to refresh. Earlier marts are up to date; rerun the refresh to complete the rest."""


@dataclass(frozen=True)
class FeedSource:
    """Callable that reads a feed into a DataFrame. `paths` returns the feed's input paths."""

    read: Callable[[Feed], DataFrame]
    paths: Callable[[Feed], Paths]

    def __call__(self, feed: Feed) -> DataFrame:
        return self.read(feed)


@dataclass(frozen=True)
class Mart:
    """A mart's target table and the function that builds it from one DataFrame per feed."""

    table: str
    feeds: tuple[Feed, ...]
    build: Callable[..., DataFrame]
    id_column: str
    date_column: str | None = None


ELECTRONICS_MART = Mart(
    "electronicsDataMart", (ORDERS,), marts.electronics_mart, "order_id", "order_date"
)
LIQUOR_MART = Mart(
    "liquorDataMart", (LIQUOR,), marts.liquor_mart, "invoice_line_id", "sale_date"
)
BOOKS_MART = Mart("booksDataMart", (BOOKS, RATINGS), marts.books_mart, "book_id")
UNCLEANED_BOOKS_MART = Mart(
    "booksDataMart", (BOOKS, RATINGS), marts.books_mart_uncleaned, "book_id"
)
TYPED_BOOKS_MART = Mart(
    "booksDataMartTyped", (BOOKS, RATINGS), marts.books_mart_typed, "book_id"
)
MARTS = (ELECTRONICS_MART, LIQUOR_MART, BOOKS_MART)


def from_tables(spark: SparkSession, data_dir: str) -> FeedSource:
    """Return a source that reads feeds from the landed Parquet tables in `data_dir`."""
    return FeedSource(
        lambda feed: read_table(spark, data_dir, feed.table),
        lambda feed: table_path(data_dir, feed.table),
    )


def from_files(
    spark: SparkSession,
    feed_paths: Mapping[str, Paths],
    quarantine: TableStore,
    multi_line: Sequence[str] = (),
) -> FeedSource:
    """Return a source that reads CSV files, keyed by feed name, using the declared schemas.

    Lines with malformed quoting are written to `quarantine`. The feeds named in `multi_line` may have
    line breaks inside quoted fields.
    """

    def read_feed(feed: Feed) -> DataFrame:
        return ingest_feed(
            spark, feed_paths[feed.name], feed, quarantine, feed.name in multi_line
        ).select(feed.columns)

    return FeedSource(read_feed, lambda feed: feed_paths[feed.name])


def from_inferred_files(
    spark: SparkSession, feed_paths: Mapping[str, Paths]
) -> FeedSource:
    """Return a source that infers column names and types, for CSV files that do not match the declared schemas."""
    return FeedSource(
        lambda feed: with_field_names(read_csv(spark, feed_paths[feed.name]), feed),
        lambda feed: feed_paths[feed.name],
    )


def replace_mart(
    mart: Mart,
    source: FeedSource,
    store: TableStore,
    renames: Mapping[str, str] | None = None,
) -> None:
    """Build the mart from its feeds, apply any column `renames` and overwrite its table."""
    mart_df = mart.build(*map(source, mart.feeds))
    store.replace(mart.table, mart_df.withColumnsRenamed(dict(renames or {})))
    log.info("replaced %s", mart.table)


def refresh_marts(
    source: FeedSource,
    store: TableStore,
    run_id: str | None = None,
    only: Sequence[Mart] = MARTS,
    header_names: bool = False,
) -> DataFrame:
    """Overwrite the mart tables and return `mart`, `row_count` and `dated_rows` as counted in the store.

    Each table is fully overwritten, so the job is safe to rerun after an interruption at any point. With a
    `run_id`, such as the run date, completed marts are checkpointed in the store, and a restart with the same ID
    skips those whose input files are unchanged. A successful run clears its checkpoint, so the next run reloads
    everything. `header_names` stores the input columns under their CSV header names.
    """
    completed = _load_progress(store, run_id)
    summary = []
    for mart in only:
        renames = headers_by_name(*mart.feeds) | DERIVED_HEADERS if header_names else {}
        fingerprint = (
            None
            if run_id is None
            else _fingerprint_inputs(mart, source, store.spark, header_names)
        )
        if fingerprint and completed.get(mart.table) == fingerprint:
            log.info("%s was already replaced in run %s", mart.table, run_id)
        else:
            if completed.pop(mart.table, None):
                _record_progress(store, run_id, completed)
            try:
                replace_mart(mart, source, store, renames)
            except Exception as error:
                raise RefreshError(f"the refresh stopped at {mart.table}") from error
            if fingerprint and mart is not only[-1]:
                completed[mart.table] = fingerprint
                _record_progress(store, run_id, completed)
        summary.append(_stored_counts(mart, store, renames))
    if completed:
        _record_progress(store, run_id, {})
    return create_small_df(
        store.spark, summary, "mart string, row_count bigint, dated_rows bigint"
    )


def audit_marts(store: TableStore, only: Sequence[Mart] = MARTS) -> DataFrame:
    """Return `row_count` and `distinct_ids` for each stored `mart`, to detect stale, missing or duplicate rows."""

    def audit_mart(mart: Mart) -> DataFrame:
        metrics = count("*").alias("row_count"), count_distinct(mart.id_column).alias(
            "distinct_ids"
        )
        return store.read(mart.table).agg(lit(mart.table).alias("mart"), *metrics)

    return reduce(DataFrame.union, map(audit_mart, only))


def _stored_counts(
    mart: Mart, store: TableStore, renames: Mapping[str, str]
) -> tuple[str, int, int | None]:
    if mart.date_column is None:
        return mart.table, store.count(mart.table)[0], None
    return mart.table, *store.count(
        mart.table, [renames.get(mart.date_column, mart.date_column)]
    )


def _fingerprint_inputs(
    mart: Mart, source: FeedSource, spark: SparkSession, header_names: bool
) -> str:
    """Fingerprint the build settings and input file paths, sizes and modification times, without reading contents."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        digests = [
            reader.load(source.paths(feed)).agg(digest).first()[0]
            for feed in mart.feeds
        ]
    except PySparkException as error:
        raise RefreshError(f"the refresh stopped at {mart.table}") from error
    return f"{getattr(mart.build, '__name__', mart.build)} {header_names} {digests}"


def _load_progress(store: TableStore, run_id: str | None) -> dict[str, str]:
    """Return the fingerprints of this run's completed marts. A missing or corrupt checkpoint only forces a rebuild."""
    try:
        progress_rows = (
            store.read(PROGRESS_TABLE).select("run_id", "mart", "inputs").collect()
        )
    except (PySparkException, Py4JJavaError):
        return {}
    if any(row.run_id != run_id for row in progress_rows):
        # Invalidate the other run's checkpoint, since this run is about to overwrite the tables it marks complete.
        _record_progress(store, run_id, {})
        return {}
    return {row.mart: row.inputs for row in progress_rows}


def _record_progress(
    store: TableStore, run_id: str | None, completed: Mapping[str, str]
) -> None:
    rows = [(run_id, table, fingerprint) for table, fingerprint in completed.items()]
    store.replace(
        PROGRESS_TABLE,
        create_small_df(store.spark, rows, "run_id string, mart string, inputs string"),
    )
