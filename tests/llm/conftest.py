"""Edge-case and empty corpus fixtures, both with extra columns to test for name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.documents import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows()).repartition(3))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, []))
