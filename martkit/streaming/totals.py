"""Persisted aggregates that are updated after every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from martkit.functions import money
from martkit.operators.profiling import missing_summary
from martkit.plans.incremental import InvoiceLineStore
from martkit.plans.liquor import sale_amount
from martkit.plans.sales import daily_totals
from martkit.sinks.keyed import KeyedTable
from martkit.streaming.arrivals import stream_writer

_UPDATED_IN = "updated_in_batch"


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregate grouped by `keys` and stored under `root`."""

    spark: SparkSession
    root: str
    keys: Sequence[str]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.root, self.keys, [_UPDATED_IN])

    def maintain(
        self, aggregate_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Upsert the groups updated by each batch. Rows hold full totals, not deltas, so replays are idempotent."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self.table.merge(
                batch.withColumn(_UPDATED_IN, lit(batch_id).cast("bigint"))
            )

        return (
            stream_writer(aggregate_df, checkpoint, interval)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.table.read().drop(_UPDATED_IN)


class DailyRevenue(RunningTotals):
    """Order line counts and revenue per day and product, including arbitrarily late data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["order_date_only", "product"])

    def start(
        self, orders: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        return self.maintain(daily_totals(orders), checkpoint, interval)


class MissingRows(RunningTotals):
    """Counts of rows, incomplete rows and missing values per liquor export."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["export_date"])

    def start(
        self, exports: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        return self.maintain(missing_summary(exports, self.keys), checkpoint, interval)


@dataclass(frozen=True)
class StoreTotals:
    """Line count, bottles sold and revenue per liquor store, using only the latest version of each invoice line.

    Each batch retracts the stored versions of its invoice lines from the subtotals and adds the latest versions,
    even when a correction moves a line to another store. Lines and subtotals are committed atomically, so replays
    are idempotent: a replayed batch retracts exactly what it adds.
    """

    spark: SparkSession
    root: str

    def start(
        self, exports: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of exports."""
        return (
            stream_writer(exports, checkpoint, interval)
            .foreachBatch(lambda batch, _: self.apply(batch))
            .start()
        )

    def apply(self, exports: DataFrame) -> None:
        """Merge one batch into the stored totals. Rows with a null `invoice_line_id` are ignored."""
        versions = exports.select(
            "invoice_line_id",
            "export_date",
            "sale_dollars",
            "bottles_sold",
            "store_number",
        )
        InvoiceLineStore(self.spark, self.root).table.merge(
            versions.dropna(subset="invoice_line_id"), _subtotals
        )

    def read(self) -> DataFrame:
        """Return `store_number`, `line_count`, `bottles` and `sale_amount` as of the latest batch."""
        exact_amount = when(col("priced") > 0, col("exact"))
        overflow_amount = col("huge") * col("lines")
        subtotals = InvoiceLineStore(self.spark, self.root).table.read_summary()
        return subtotals.groupBy("store_number").agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(col("counted") > 0, col("bottles"))).alias("bottles"),
            money.total(
                struct(exact_amount.alias("exact"), overflow_amount.alias("huge"))
            ).alias("sale_amount"),
        )


def _subtotals(
    stored: DataFrame | None, withdrawn: DataFrame, added: DataFrame
) -> DataFrame:
    """Update the sums and counts per store with the `added` and `withdrawn` rows.

    Amounts too large to sum exactly are counted per distinct value, so they can be retracted without rounding error.
    """

    def to_deltas(lines: DataFrame, sign: int) -> DataFrame:
        exact_amount = sale_amount()["exact"]
        bottles = col("bottles_sold").cast("bigint")
        return lines.select(
            "store_number",
            sale_amount()["huge"].alias("huge"),
            lit(sign).alias("lines"),
            when(bottles.isNotNull(), sign).alias("counted"),
            (sign * bottles).alias("bottles"),
            when(exact_amount.isNotNull(), sign).alias("priced"),
            (exact_amount if sign > 0 else -exact_amount).alias("exact"),
        )

    combined = to_deltas(added, 1).union(to_deltas(withdrawn, -1))
    combined = combined if stored is None else combined.union(stored)
    sum_exprs = (F.sum(name).alias(name) for name in combined.columns[2:])
    return (
        combined.groupBy("store_number", "huge")
        .agg(*sum_exprs)
        .filter(col("lines") > 0)
    )
