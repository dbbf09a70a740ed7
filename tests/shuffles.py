"""Test helper for measuring the shuffle read and write bytes of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle bytes written by all tasks (`written`) and the maximum read by any one task (`largest_read`)."""

    written: int = 0
    largest_read: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics for jobs run inside the `with` block. The metrics are populated on exit."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    shuffle_metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = status_store.taskList(stage, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            read = task_metrics.shuffleReadMetrics()
            shuffle_metrics.written += task_metrics.shuffleWriteMetrics().bytesWritten()
            shuffle_metrics.largest_read = max(
                shuffle_metrics.largest_read,
                read.localBytesRead() + read.remoteBytesRead(),
            )
