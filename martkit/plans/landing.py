"""Ingest a batch of CSV files into the typed landing tables that all reports and profiles read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from martkit.functions.numeric import is_finite
from martkit.sinks.stores import ParquetStore
from martkit.sources.csv_files import (
    FileNamer,
    Paths,
    full_path,
    ingest_feed,
    quarantine_table,
)
from martkit.sources.feeds import BOOKS, FEEDS, LIQUOR, ORDERS, Feed, Field
from martkit.sources.tables import read_table, table_path


def ingest_feeds(
    spark: SparkSession,
    feed_paths: Mapping[str, Paths],
    data_dir: str,
    export_date: date,
    multiline_feeds: Sequence[str] = (BOOKS.name,),
    file_namer: FileNamer = full_path,
) -> DataFrame:
    """Overwrite the table under `data_dir` for each feed in `feed_paths`, and return control totals read back from it.

    Books get a unique `book_id`, orders their `source_file`, and liquor lines the `export_date`. Records with malformed
    quoting are quarantined in `<data_dir>/<feed>_rejected` with their file name. The result has one row per table and
    CSV field: the table's `row_count` and `quarantined_count`, the field's `null_count`, and `control_total`, the sum
    of its finite numeric values or string lengths.
    """
    quarantine = ParquetStore(spark, data_dir)
    totals = []
    for feed in (feed for feed in FEEDS if feed_paths.get(feed.name)):
        records = ingest_feed(
            spark,
            feed_paths[feed.name],
            feed,
            quarantine,
            feed.name in multiline_feeds,
            file_namer,
        )
        _to_landing_table(records, feed, export_date).write.parquet(
            table_path(data_dir, feed.table), mode="overwrite"
        )
        quarantined_count = (
            quarantine.read(quarantine_table(feed))
            .filter(~col("continues_record"))
            .count()
        )
        totals.append(
            _compute_control_totals(
                read_table(spark, data_dir, feed.table), feed, quarantined_count
            )
        )
    return reduce(DataFrame.union, totals)


def _to_landing_table(records: DataFrame, feed: Feed, export_date: date) -> DataFrame:
    if feed == BOOKS:
        return records.select(
            monotonically_increasing_id().alias("book_id"), *feed.columns
        )
    if feed == LIQUOR:
        return records.select(*feed.columns, lit(export_date).alias("export_date"))
    return records if feed == ORDERS else records.select(feed.columns)


def _compute_control_totals(
    df: DataFrame, feed: Feed, quarantined_count: int
) -> DataFrame:
    def build_metrics(field: Field) -> Column:
        return struct(
            lit(feed.table).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            lit(quarantined_count).cast("bigint").alias("quarantined_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            coalesce(F.sum(_control_value(field)).cast("double"), lit(0.0)).alias(
                "control_total"
            ),
        )

    return df.agg(array(*map(build_metrics, feed.fields)).alias("fields")).select(
        inline("fields")
    )


def _control_value(field: Field) -> Column:
    value = col(field.name)
    if field.data_type == "string":
        return length(value)
    return (
        when(is_finite(value), value)
        if field.data_type == "double"
        else value.cast("decimal(20,0)")
    )
