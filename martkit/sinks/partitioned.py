"""Parquet tables updated by dynamic partition overwrite instead of a full rewrite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PARTITION = "part"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the `PARTITION` column.

    Spark stages new partitions and commits them once all tasks succeed, so writes tolerate executor loss.
    Each partition is built from a single batch and never from existing rows, so rerunning the batch recovers from
    an interrupted commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._create_if_absent(df)
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            PARTITION
        )
        writer.parquet(self.path, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        return self.spark.read.parquet(self.path).drop(PARTITION)

    def _create_if_absent(self, df: DataFrame) -> None:
        """Write a zero-row file to the null partition so that an empty table still has a schema."""
        empty_df = df.drop(PARTITION).limit(0)
        empty_df.write.parquet(
            f"{self.path}/{PARTITION}=__HIVE_DEFAULT_PARTITION__", mode="ignore"
        )
