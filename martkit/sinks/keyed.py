"""Merge-on-read Parquet tables that keep the latest version of each key. Upsert cost scales with batch size."""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor
from pyspark.sql.types import IntegralType

from martkit.functions.text import column
from martkit.operators.aggregates import latest_per_key

_PARTS_PER_COMPACTION = 6
_KEY_RANGE_BUCKETS = 32

# Computes a new summary from the stored one (initially None), the rows a batch retracts, and the rows it upserts.
Summarizer = Callable[[DataFrame | None, DataFrame, DataFrame], DataFrame]


class Commit(NamedTuple):
    """A table snapshot: its data folders with their row counts, oldest first, and its summary folder."""

    number: int = 0
    parts: Sequence[tuple[str, int]] = ()
    summary: str | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated on `keys` that keeps the row with the highest `version`, regardless of batching or order.

    Each batch is written to a new folder, and readers resolve the latest version across folders. Once several
    recent folders are of similar size, they are compacted into one. Files are immutable: a batch becomes visible
    when a small commit record is renamed into `_commits`, so an interrupted batch is applied either fully or
    not at all. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    version: Sequence[str]

    def merge(self, batch_df: DataFrame, summarize: Summarizer | None = None) -> None:
        """Upsert a batch. `summarize` adds a summary to the same commit and, if used, must be passed on every call."""
        commit = self.last_commit()
        parts = [*commit.parts, self._write(self._latest(batch_df))]
        summary = (
            self._summary_after(commit, self._scan(parts[-1:]), summarize)
            if summarize
            else None
        )
        num_to_compact = _count_parts_to_compact(parts)
        if num_to_compact >= _PARTS_PER_COMPACTION:
            parts[-num_to_compact:] = [
                self._write(self._latest(self._scan(parts[-num_to_compact:])))
            ]
        self._commit(Commit(commit.number + 1, parts, summary))

    def compact(self) -> None:
        """Compact all data folders into one so the table can be read without a shuffle."""
        commit = self.last_commit()
        if len(commit.parts) > 1:
            self._commit(
                Commit(commit.number + 1, [self._write(self.read())], commit.summary)
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._committed().parts
        return self._scan(parts) if len(parts) == 1 else self._latest(self._scan(parts))

    def read_summary(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self.spark.read.parquet(f"{self.root}/{self._committed().summary}")

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty `Commit` if there is none."""
        commit_number = self._last_number()
        if not commit_number:
            return Commit()
        stream = self._file_system().open(self._record(commit_number))
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. Delete them only when no job reads or writes the table."""
        commit = self.last_commit()
        referenced = {commit.summary, *(folder for folder, _ in commit.parts)}
        names = (status.getPath().getName() for status in self._list("rows-*") or ())
        return [f"{self.root}/{name}" for name in names if name not in referenced]

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        fs, low, step = self._file_system(), 0, 1
        while fs.exists(self._record(low + step)):
            low, step = low + step, 2 * step
        return low + bisect(
            range(low + 1, low + step),
            False,
            key=lambda n: not fs.exists(self._record(n)),
        )

    def _committed(self) -> Commit:
        commit = self.last_commit()
        if not commit.parts:
            raise FileNotFoundError(f"no batch has been committed to {self.root}")
        return commit

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.keys, [name for name in self.version if name in df.columns]
        )

    def _scan(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.root}/{folder}" for folder, _ in parts)
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        folder = f"rows-{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self.root}/{folder}"
        )
        return folder, observation.get["rows"]

    def _summary_after(
        self, commit: Commit, batch_df: DataFrame, summarize: Summarizer
    ) -> str:
        """Write the updated summary, resolving only the batch's keys and skipping files outside its key ranges."""
        if not commit.parts:
            return self._write(summarize(None, batch_df.limit(0), batch_df))[0]
        existing_df = self._scan(commit.parts).filter(
            _key_range_filter(batch_df, self.keys[0])
        )
        join_condition = [
            existing_df[key].eqNullSafe(batch_df[key]) for key in self.keys
        ]
        old_df = self._latest(existing_df.join(batch_df, join_condition, "left_semi"))
        new_df = self._latest(old_df.unionByName(batch_df))
        return self._write(
            summarize(
                self.spark.read.parquet(f"{self.root}/{commit.summary}"), old_df, new_df
            )
        )[0]

    def _commit(self, commit: Commit) -> None:
        temp_path = self._path(f"_commits/{uuid.uuid4().hex}.draft")
        commit_path = self._record(commit.number)
        fs = self._file_system()
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(json.dumps(commit._asdict()).encode()))
        finally:
            stream.close()
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise FileExistsError(
                f"another writer has made commit {commit.number} of {self.root}"
            )

    def _record(self, commit_number: int):
        return self._path(f"_commits/{commit_number:012}.json")

    def _list(self, pattern: str):
        """Return the statuses of files matching the glob pattern, sorted by name."""
        return self._file_system().globStatus(self._path(pattern))

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _file_system(self):
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())


def _key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a range predicate for Parquet data skipping that matches null and every key in the batch.

    Integer keys get one range per non-empty bucket, so a late update to an old key does not scan all newer keys.
    """
    key = column(key_col)
    min_max = F.min(key), F.max(key)
    ranges = df.agg(*min_max).dropna().collect()
    if ranges and isinstance(df.schema[key_col].dataType, IntegralType):
        bucket = floor(key / ((ranges[0][1] - ranges[0][0]) // _KEY_RANGE_BUCKETS + 2))
        ranges = (
            df.groupBy(bucket.alias("stretch"))
            .agg(*min_max)
            .drop("stretch")
            .dropna()
            .collect()
        )
    return reduce(or_, (key.between(*bounds) for bounds in ranges), key.isNull())


def _count_parts_to_compact(parts: Sequence[tuple[str, int]]) -> int:
    """Count trailing parts that are each at most twice the total size of newer ones, to bound write amplification."""
    count, total_rows = 1, parts[-1][1]
    while count < len(parts) and parts[-count - 1][1] <= 2 * total_rows:
        count, total_rows = count + 1, total_rows + parts[-count - 1][1]
    return count
