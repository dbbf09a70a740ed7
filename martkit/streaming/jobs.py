"""Registry of streaming jobs, each reading Parquet files from a source directory and writing to a target directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martkit.sinks.partitioned import PartitionedTable
from martkit.sources.feeds import LIQUOR, ORDERS, RATINGS
from martkit.sources.tables import TABLE_SCHEMAS, read_books
from martkit.streaming import marts, totals
from martkit.streaming.arrivals import read_parquet_stream

# The source feed for each job.
STREAM_JOBS = {
    "electronics-mart": ORDERS,
    "daily-revenue": ORDERS,
    "books-mart": RATINGS,
    "store-totals": LIQUOR,
    "missing-rows": LIQUOR,
}
# Maps each aggregation job to the class whose `read` loads its totals from the target directory.
STORED_TOTALS = {
    "daily-revenue": totals.DailyRevenue,
    "store-totals": totals.StoreTotals,
    "missing-rows": totals.MissingRows,
}


def start_job(
    spark: SparkSession,
    job_name: str,
    source_dir: str,
    target_dir: str,
    checkpoint: str,
    interval: str | None = None,
    data_dir: str | None = None,
) -> StreamingQuery:
    """Start or resume one of `STREAM_JOBS`. 'books-mart' reads its catalogue from `data_dir`."""
    stream_df = read_parquet_stream(
        spark, source_dir, TABLE_SCHEMAS[STREAM_JOBS[job_name].table]
    )
    if job_name == "electronics-mart":
        return marts.stream_electronics_mart(
            stream_df, target_dir, checkpoint, interval
        )
    if job_name == "books-mart":
        mart = PartitionedTable(spark, target_dir)
        return marts.stream_books_mart(
            stream_df, read_books(spark, data_dir), mart, checkpoint, interval
        )
    return STORED_TOTALS[job_name](spark, target_dir).start(
        stream_df, checkpoint, interval
    )
