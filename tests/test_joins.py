"""Test skew-resistant joins against nested-loop reference results and check their partition balance."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from martkit.operators import joins
from martkit.operators.joins import get_broadcast_threshold, inner_join, lookup
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan


def keyed_rows(seed: int, keys: list, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice(keys), rng.randrange(20)) for _ in range(num_rows)]


def partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def largest_partition_share(df) -> float:
    sizes = partition_sizes(df)
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("rows_per_salt", [1, 7, 10_000])
def test_inner_join_returns_each_matching_pair_once(spark, as_if_large, rows_per_salt):
    shared_keys = [None, "", "a", "left hot", "right hot"] + ["both hot"] * 7
    left = keyed_rows(1, [*shared_keys, "A"] + ["left hot"] * 6, 120)
    right = keyed_rows(2, [*shared_keys, "b"] + ["right hot"] * 6, 150)
    inputs = create_small_df(spark, left, "k string, x int"), create_small_df(
        spark, right, "k string, y int"
    )
    expected = [
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key is not None and key == right_key
    ]
    assert_rows(inner_join(*inputs, "k", rows_per_salt=rows_per_salt), expected)


def test_inner_join_can_drop_composite_join_key(spark):
    left = create_small_df(
        spark,
        [("x", 1, "a"), ("y", 1, "b"), ("z", None, "a")],
        "v string, k1 int, k2 string",
    )
    right = create_small_df(
        spark, [(1, "a", 10), (1, "a", 11), (None, "a", 12)], "k1 int, k2 string, w int"
    )
    assert inner_join(left, right, ["k1", "k2"]).columns == ["v", "k1", "k2", "w"]
    assert_rows(
        inner_join(left, right, ["k1", "k2"], keep_key=False, rows_per_salt=1),
        [("x", 10), ("x", 11)],
    )


def test_join_keys_of_different_types_match(spark, as_if_large):
    left = create_small_df(spark, [(1, value) for value in range(30)], "k int, x int")
    right = create_small_df(spark, [(1, "one")], "k bigint, y string")
    sizes = partition_sizes(inner_join(left, right, "k", rows_per_salt=2))
    assert sum(sizes) == 30 and len(sizes) > 3


def test_salting_distributes_hot_key_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 32)
    ratings = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id % 5000) AS k", "id")
    books = spark.range(5000).toDF("k")
    assert largest_partition_share(books.join(ratings, "k")) > 0.33
    assert (
        largest_partition_share(inner_join(books, ratings, "k", rows_per_salt=500))
        < 0.1
    )


def test_partitions_stay_balanced_with_many_hot_keys(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 32)
    # Worst case: without salting, all these keys would hash to the same partition.
    books = create_small_df(
        spark,
        spark.range(100_000).filter("pmod(hash(id, 0), 32) = 0").take(1000),
        "k bigint",
    )
    ratings = books.withColumn("id", explode(sequence(lit(1), lit(120))))
    sizes = partition_sizes(inner_join(books, ratings, "k", rows_per_salt=1))
    assert (
        sum(sizes) == 120_000 and len(sizes) == 32 and max(sizes) < 1.4 * median(sizes)
    )


def test_hot_key_table_size_is_bounded(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PIECES", 60)
    ratings = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id % 500) AS k", "id")
    books = spark.range(500).toDF("k")
    assert joins._find_hot_keys({"k": "bigint"}, 2, ratings).count() == 1
    sizes = partition_sizes(inner_join(books, ratings, "k", rows_per_salt=2))
    assert sum(sizes) == 9000 and max(sizes) < 2000


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    duplicates = spark.range(0, 32_000, numPartitions=32).selectExpr("0L AS k")
    assert (
        largest_partition_share(
            inner_join(spark.range(10).toDF("k"), duplicates, "k", rows_per_salt=100)
        )
        < 0.25
    )


def test_salting_distributes_many_to_many_key_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    left, right = (
        spark.range(600).selectExpr("0 AS k", f"id AS {name}") for name in "xy"
    )
    assert largest_partition_share(inner_join(left, right, "k")) < 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_enriches_rows_by_join_key(spark, configure, how, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = keyed_rows(3, [None, None, "hot", "hot", "a", "unknown"], 80)
    mapping = {"hot": 1, "a": 2, "unused": 3}
    inputs = create_small_df(spark, rows, "k string, x int"), create_small_df(
        spark, mapping.items(), "k string, y int"
    )
    expected = [
        (key, x, mapping.get(key)) for key, x in rows if how == "left" or key in mapping
    ]
    assert_rows(lookup(*inputs, "k", how, rows_per_salt=5), expected)


def test_lookup_detects_hot_keys_from_counts_without_scanning_input(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    duplicate_key_counts = df.groupBy("k").count().filter("count > 1")
    lookup(
        df.filter("assert_true(id < 0) IS NULL"),
        duplicate_key_counts,
        "k",
        row_count="count",
    )
    joined_df = lookup(
        df, duplicate_key_counts, "k", rows_per_salt=100, row_count="count"
    )
    assert_rows(
        joined_df.groupBy(col("count").alias("size")).count(),
        [(10_000, 10_000), (None, 20_000)],
    )
    assert largest_partition_share(joined_df) < 0.1


def test_lookup_broadcasts_based_on_in_memory_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = spark.range(1_000_000).toDF("k")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(df, spark.range(100).selectExpr("id AS k", "'x' AS text"), "k")
    )
    compressible_df = spark.range(100).selectExpr(
        "id AS k", "repeat('x', 10000) AS text"
    )
    assert "Broadcast" not in get_physical_plan(lookup(df, compressible_df, "k"))


@pytest.mark.parametrize(
    "setting, size",
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_uses_session_config(spark, configure, setting, size):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == size
