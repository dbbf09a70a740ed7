"""CLI entry point: `python -m martkit <command>`, or the same arguments after `spark-submit martkit/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.enrich import categorize_keywords
from martkit.plans import imputation, incremental, landing, refresh, sales
from martkit.queries import catalogue
from martkit.session import build_session
from martkit.sinks.csv_folder import create_csv
from martkit.sinks.jdbc import Connection, JdbcStore
from martkit.sinks.partitioned import PartitionedTable
from martkit.sinks.stores import ParquetStore, create_scratch_store
from martkit.sources.csv_files import ingest_feed, read_csv
from martkit.sources.feeds import BOOKS, FEEDS, ORDERS
from martkit.sources.tables import read_books, read_liquor, read_orders, read_table
from martkit.streaming.jobs import STREAM_JOBS, start_job
from martkit.workspace import cleanup_scratch

DATA_HELP = "folder of the landed Parquet tables"
REFRESHABLE_MARTS = (*refresh.MARTS, refresh.TYPED_BOOKS_MART)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up its intermediate results."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in catalogue().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.run(spark, args)
    finally:
        cleanup_scratch(spark)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="martkit", description="Build data marts and reports from retail feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")
    _add_land_options(
        subparsers.add_parser(
            "land", help="turn CSV files into the tables that other commands read"
        )
    )
    _add_reports_options(
        subparsers.add_parser(
            "reports", help="compute all sales reports straight from order files"
        )
    )
    _add_query_options(
        subparsers.add_parser(
            "query", help="run a ready-made query over the landed tables"
        )
    )
    _add_categorize_options(
        subparsers.add_parser(
            "categorize", help="categorize a table by a file of keyword rules"
        )
    )
    _add_impute_options(
        subparsers.add_parser(
            "impute", help="fill missing book categories with a stored model"
        )
    )
    _add_refresh_options(
        subparsers.add_parser(
            "refresh", help="rebuild the marts and replace their tables"
        )
    )
    _add_update_options(
        subparsers.add_parser("update", help="take one delivery into a stored table")
    )
    _add_stream_options(
        subparsers.add_parser(
            "stream", help="keep a mart or totals current as files arrive"
        )
    )
    args = parser.parse_args(argv)
    if args.command == "land" and not any(_get_feed_paths(args).values()):
        parser.error(
            f"give the files of at least one feed: --{', --'.join(feed.name for feed in FEEDS)}"
        )
    if args.command == "refresh":
        missing = [
            feed.name
            for mart in _select_marts(args)
            for feed in mart.feeds
            if not getattr(args, feed.name)
        ]
        if missing and not args.data:
            parser.error(f"give --data, or --{' and --'.join(missing)}")
        if not args.warehouse and not Connection.from_environment():
            parser.error("give --warehouse or set MARTKIT_JDBC_URL")
    if args.command == "stream" and args.job == "books-mart" and not args.data:
        parser.error("books-mart needs --data for the catalogue")
    return args


def _add_feed_options(
    parser: argparse.ArgumentParser, multi_line: Sequence[str]
) -> None:
    feed_names = [feed.name for feed in FEEDS]
    for feed in feed_names:
        parser.add_argument(
            f"--{feed}",
            nargs="+",
            metavar="PATH",
            help=f"CSV files or patterns of the {feed} feed",
        )
    parser.add_argument(
        "--multi-line",
        nargs="*",
        default=multi_line,
        choices=feed_names,
        help="feeds with line breaks in fields",
    )


def _get_feed_paths(args: argparse.Namespace) -> dict[str, list[str] | None]:
    return {feed.name: getattr(args, feed.name) for feed in FEEDS}


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        df.show(truncate=40)
    elif args.format == "csv":
        create_csv(df, args.output)
    else:
        df.write.parquet(args.output)


def _add_land_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_land)
    _add_feed_options(parser, multi_line=[BOOKS.name])
    parser.add_argument(
        "--data",
        required=True,
        help=f"{DATA_HELP}; those of the given feeds are replaced",
    )
    parser.add_argument(
        "--export-date",
        type=date.fromisoformat,
        default=date.today(),
        help="of the liquor files",
    )


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    metrics_df = landing.ingest_feeds(
        spark, _get_feed_paths(args), args.data, args.export_date, args.multi_line
    )
    metrics_df.show(sum(len(feed.fields) for feed in FEEDS), truncate=False)


def _add_reports_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_reports)
    parser.add_argument(
        "--orders",
        required=True,
        nargs="+",
        metavar="PATH",
        help="CSV files or patterns",
    )
    parser.add_argument(
        "--quarantine", help="folder in which to keep the lines with broken quoting"
    )
    _add_output_options(parser)


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    quarantine_store = (
        ParquetStore(spark, args.quarantine)
        if args.quarantine
        else create_scratch_store(spark)
    )
    _write_output(
        sales.sales_reports(ingest_feed(spark, args.orders, ORDERS, quarantine_store)),
        args,
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_query)
    parser.add_argument("name", choices=catalogue(), metavar="NAME")
    parser.add_argument("--data", required=True, help=DATA_HELP)
    parser.add_argument(
        "--target",
        help="folder for the tables, CSV files or model that the query stores",
    )
    _add_output_options(parser)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalogue()[args.name]
    # A query may overwrite its entire directory, so give it a dedicated subdirectory of the target.
    query_dir = f"{args.target}/{args.name}" if args.target else None
    targets = {
        "connection": Connection.from_environment(),
        "store": ParquetStore(spark, args.target) if args.target else None,
        "folder": query_dir,
        "model_path": query_dir,
    }
    params = inspect.signature(query).parameters
    _write_output(
        query(
            spark,
            args.data,
            **{name: target for name, target in targets.items() if name in params},
        ),
        args,
    )


def _add_categorize_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_categorize)
    parser.add_argument("--data", required=True, help=DATA_HELP)
    parser.add_argument(
        "--table", choices=[feed.table for feed in FEEDS], default=ORDERS.table
    )
    parser.add_argument(
        "--column", default="product", help="the text in which to look for keywords"
    )
    parser.add_argument(
        "--rules",
        required=True,
        help="CSV with a header, of priority, keyword and category",
    )
    _add_output_options(parser)


def _run_categorize(spark: SparkSession, args: argparse.Namespace) -> None:
    rules_df = read_csv(
        spark,
        args.rules,
        "priority bigint, keyword string, category string",
        escape='"',
        mode="FAILFAST",
    )
    _write_output(
        categorize_keywords(
            read_table(spark, args.data, args.table), args.column, rules_df
        ),
        args,
    )


def _add_impute_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_impute)
    parser.add_argument("--data", required=True, help=DATA_HELP)
    parser.add_argument(
        "--model",
        required=True,
        help="the --target of the query impute_categories_word2vec",
    )
    _add_output_options(parser)


def _run_impute(spark: SparkSession, args: argparse.Namespace) -> None:
    model_store = ParquetStore(spark, args.model)
    _write_output(
        imputation.impute_categories_from_store(
            read_books(spark, args.data), model_store
        ),
        args,
    )


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_refresh)
    table_names = [mart.table for mart in REFRESHABLE_MARTS]
    _add_feed_options(parser, multi_line=[])
    parser.add_argument("--data", help=f"{DATA_HELP}, to read instead of CSV files")
    parser.add_argument(
        "--warehouse",
        help="store Parquet tables in this folder, not in MARTKIT_JDBC_URL",
    )
    parser.add_argument(
        "--quarantine",
        help="folder for lines with broken quoting; by default beside the marts",
    )
    parser.add_argument(
        "--infer",
        action="store_true",
        help="take column names and types from the CSV files",
    )
    parser.add_argument(
        "--only", nargs="+", choices=table_names, help="refresh only these marts"
    )
    parser.add_argument(
        "--uncleaned-books",
        action="store_true",
        help="build booksDataMart without blanking values",
    )
    parser.add_argument(
        "--header-names",
        action="store_true",
        help="store input columns under their CSV headers",
    )
    parser.add_argument(
        "--run-id",
        help="a restart under the same id skips the marts that are up to date",
    )


def _select_marts(args: argparse.Namespace) -> list[refresh.Mart]:
    selected_marts = (
        [mart for mart in REFRESHABLE_MARTS if mart.table in args.only]
        if args.only
        else refresh.MARTS
    )
    books_mart = (
        refresh.UNCLEANED_BOOKS_MART if args.uncleaned_books else refresh.BOOKS_MART
    )
    return [
        books_mart if mart is refresh.BOOKS_MART else mart for mart in selected_marts
    ]


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    store = (
        ParquetStore(spark, args.warehouse)
        if args.warehouse
        else JdbcStore(spark, Connection.from_environment())
    )
    feed_paths = _get_feed_paths(args)
    if args.data:
        source = refresh.from_tables(spark, args.data)
    elif args.infer:
        source = refresh.from_inferred_files(spark, feed_paths)
    else:
        quarantine_store = (
            ParquetStore(spark, args.quarantine) if args.quarantine else store
        )
        source = refresh.from_files(
            spark, feed_paths, quarantine_store, args.multi_line
        )
    refresh.refresh_marts(
        source, store, args.run_id, _select_marts(args), args.header_names
    ).show(truncate=False)


def _add_update_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_update)
    parser.add_argument("table", choices=("electronics-mart", "invoice-lines"))
    parser.add_argument("--data", required=True, help=f"{DATA_HELP} of this delivery")
    parser.add_argument("--target", required=True, help="folder of the stored table")


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.table == "electronics-mart":
        incremental.overwrite_order_partitions(
            read_orders(spark, args.data), PartitionedTable(spark, args.target)
        )
    else:
        incremental.InvoiceLineStore(spark, args.target).merge(
            read_liquor(spark, args.data), batch=args.data.rstrip("/")
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_stream)
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of the job's table arrive",
    )
    parser.add_argument("--target", required=True, help="folder of the stored result")
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the saved progress"
    )
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    parser.add_argument("--data", help=f"{DATA_HELP}, for the catalogue")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_job(
        spark,
        args.job,
        args.inbox,
        args.target,
        args.checkpoint,
        args.interval,
        args.data,
    ).awaitTermination()
