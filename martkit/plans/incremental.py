"""Incremental marts that load one batch at a time and rewrite only the affected data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, md5

from martkit.functions import money
from martkit.operators.relational import split_on_null
from martkit.plans.liquor import LINE_VERSION_COLUMNS
from martkit.plans.marts import electronics_mart
from martkit.plans.sales import line_amount
from martkit.sinks.keyed import KeyedTable
from martkit.sinks.partitioned import PARTITION, PartitionedTable


def overwrite_order_partitions(orders: DataFrame, mart: PartitionedTable) -> None:
    """Overwrite the mart partition of each `source_file` in `orders`, which must contain all rows of those files."""
    mart.replace_partitions(
        electronics_mart(orders).withColumn(
            PARTITION, _partition_hash(col("source_file"))
        )
    )


def _partition_hash(text: Column) -> Column:
    """Hash `text` into a partition value that is safe on any file system and is never inferred as numeric."""
    return concat(lit("f"), md5(text))


def sales_by_file(mart_df: DataFrame) -> DataFrame:
    """Return the electronics mart's row count and revenue per source file, year and month for source reconciliation."""
    return mart_df.groupBy("source_file", "year", "month").agg(
        count("*").alias("row_count"),
        coalesce(money.total(line_amount()), lit(0.0)).alias("sales_amount"),
    )


@dataclass(frozen=True)
class InvoiceLineStore:
    """Stores the current version of every liquor invoice line under `root`. An export writes only its own lines."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/lines", ["invoice_line_id"], LINE_VERSION_COLUMNS
        )

    def merge(self, exports: DataFrame, batch: str) -> None:
        """Upsert new and corrected invoice lines.

        Rows without an ID go to a separate table partitioned by `batch`, so replaying a batch is idempotent.
        """
        with_id, without_id = split_on_null(exports, "invoice_line_id")
        quarantined = without_id.withColumn(PARTITION, _partition_hash(lit(batch)))
        PartitionedTable(self.spark, f"{self.root}/without_id").replace_partitions(
            quarantined
        )
        self.table.merge(with_id)
