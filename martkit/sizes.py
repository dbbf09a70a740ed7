"""Helpers for getting sizes in bytes without running a Spark job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def setting_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a Spark size setting, such as `10MB` or `-1`, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
