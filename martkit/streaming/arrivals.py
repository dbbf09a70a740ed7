"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from martkit.functions.csv_text import without_carriage_return
from martkit.sources.feeds import Feed
from martkit.sources.records import ParsedFeed, parse_records, single_line_records

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in `source_dir` as a stream."""
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(source_dir)


def read_feed_stream(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int = 1000
) -> ParsedFeed:
    """Stream a feed's CSV files from `source_dir`, returning parsed records and lines with malformed quoting."""
    lines = _stream_reader(spark, files_per_batch).text(source_dir, lineSep="\n")
    return parse_records(single_line_records(_drop_header_lines(lines)), feed)


def stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers every `interval`, or uses `availableNow` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _drop_header_lines(raw_df: DataFrame) -> DataFrame:
    """Return `file_name` and `line_text`, dropping the first line of each file.

    That line is the first row of the split starting at byte 0. Spark has no expression for a row's position in a
    stream, so the start of the split is detected in Arrow batches.
    """

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_id = 0
        for batch in filter(len, batches):
            first_split_ids = batch["opening_split"].to_numpy()
            is_data = (first_split_ids == 0) | (
                first_split_ids == np.append(previous_id, first_split_ids[:-1])
            )
            previous_id = first_split_ids[-1]
            yield batch.select(["file_name", "line_text"]).filter(pa.array(is_data))

    path = col("_metadata.file_path")
    lines = raw_df.select(
        when(col("_metadata.file_block_start") == 0, xxhash64(path))
        .otherwise(0)
        .alias("opening_split"),
        path.alias("file_name"),
        without_carriage_return(col("value")).alias("line_text"),
    )
    return lines.mapInArrow(drop_first_lines, "file_name string, line_text string")
