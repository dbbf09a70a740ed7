"""Append-only streaming marts with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.marts import electronics_mart, books_mart_slim
from martkit.sinks.partitioned import PARTITION, PartitionedTable
from martkit.streaming.arrivals import stream_writer


def stream_electronics_mart(
    orders: DataFrame, mart_dir: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming order lines to `mart_dir` as Parquet. The sink's metadata log hides uncommitted files."""
    return (
        stream_writer(electronics_mart(orders), checkpoint, interval)
        .format("parquet")
        .start(mart_dir)
    )


def stream_books_mart(
    ratings: DataFrame,
    books: DataFrame,
    mart: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join incoming ratings to the static catalogue and append the resulting slim books mart rows to `mart`.

    Each micro-batch is joined separately so that its skewed titles can be salted. Writes are idempotent:
    each batch has its own partition, which is overwritten if the batch is replayed after a failure.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        mart.replace_partitions(
            books_mart_slim(books, batch).withColumn(PARTITION, lit(batch_id))
        )

    return (
        stream_writer(ratings, checkpoint, interval).foreachBatch(write_batch).start()
    )
