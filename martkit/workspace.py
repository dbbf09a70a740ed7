"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_ID = uuid.uuid4().hex
_WRITES: dict[SparkSession, tuple[int, str]] = {}
_WRITES_LOCK = threading.Lock()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory set by `spark.checkpoint.dir`. Only local sessions fall back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.conf.get("spark.master").startswith("local"):
        return Path(_process_temp_folder().name).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory on shared storage."""
    return f"{_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to shared storage and read it back, truncating its lineage and giving it accurate size statistics.

    The `partition_by` columns come last in the result, and filters on them benefit from partition pruning.
    """
    return _write_and_scan(df, new_folder(df.sparkSession, label), partition_by)


def materialize_with_metrics(
    df: DataFrame, label: str, *, large_rows: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregates, computed over all rows in the same pass.

    Set `large_rows` for multi-megabyte rows. Parquet is written and read one row group at a time, so this puts
    each row in its own row group.
    """
    return _write_with_metrics(
        df, new_folder(df.sparkSession, label), aggregates, large_rows
    )


@contextmanager
def measured_copy(
    df: DataFrame, *, large_rows: bool = False, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Context manager version of `materialize_with_metrics` that deletes the copy on exit."""
    folder = new_folder(df.sparkSession, "copy")
    try:
        yield _write_with_metrics(df, folder, aggregates, large_rows)
    finally:
        _delete_scratch_folder(df.sparkSession, folder)


@contextmanager
def temporary_copy(
    df: DataFrame, large_rows: bool = False
) -> Iterator[tuple[DataFrame, int]]:
    """Yield a materialized copy of `df` and its row count, deleting the copy on exit."""
    with measured_copy(df, large_rows=large_rows, rows=count("*")) as (
        materialized_df,
        metrics,
    ):
        yield materialized_df, metrics["rows"]


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete all directories allocated by `new_folder` in this process, invalidating DataFrames that read them."""
    _delete_scratch_folder(spark, _run_folder(spark))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job summary, without needing a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], names=struct.names), struct
    )


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="martkit-", ignore_cleanup_errors=True)


def _run_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/martkit-{_RUN_ID}"


def _write_with_metrics(
    df: DataFrame, folder: str, aggregates: dict[str, Column], large_rows: bool = False
) -> tuple[DataFrame, dict[str, Any]]:
    options = {"parquet.block.row.count.limit": "1"} if large_rows else {}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _write_and_scan(observed_df, folder, **options), observation.get


def _write_and_scan(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**options).parquet(
            folder, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, since a materialized result's shuffle files are never reused.

    The setting is session-wide, so concurrent writes are reference-counted: the first sets it and the last restores it.
    """
    with _WRITES_LOCK:
        active_writes, original_value = _WRITES.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _WRITES[spark] = active_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _WRITES_LOCK:
            active_writes, original_value = _WRITES.pop(spark)
            if active_writes > 1:
                _WRITES[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
