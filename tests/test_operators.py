"""Test DataFrame operators against brute-force reference implementations."""

from __future__ import annotations

import bisect
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, lit

from martkit.operators import aggregates, relational, sketches
from martkit.operators.clustering import cluster_points
from martkit.operators.components import connected_components
from martkit.operators.numbering import with_row_index
from martkit.plans import sales
from martkit.queries import books, columns, liquor, quality
from martkit.sources.feeds import ORDERS
from martkit.sources.tables import read_liquor, read_orders, read_ratings
from martkit.workspace import create_small_df
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import INF, NAN


def test_project_preserves_position_of_replaced_columns(spark):
    df = create_small_df(spark, [(1, 2, 3)], "a int, b int, c int")
    projected_df = relational.project(
        df, {"a": col("b") * 10, "d": col("a")}, drop=["c"]
    )
    assert (projected_df.columns, collect_rows(projected_df)) == (
        ["a", "b", "d"],
        [(20, 2, 1)],
    )


def test_union_all_resolves_by_position_and_widens_to_string(spark, either_ansi_mode):
    first_df = create_small_df(spark, [(1, 1), (1, 1)], "quantity int, price int")
    second_df = create_small_df(
        spark, [("Quantity", 2.5)], "price string, quantity double"
    )
    union_df = relational.union_all(first_df, second_df)
    assert union_df.dtypes == [("quantity", "string"), ("price", "double")]
    assert_rows(union_df, [("1", 1.0), ("1", 1.0), ("Quantity", 2.5)])
    with pytest.raises(ValueError, match="same number of columns"):
        relational.union_all(first_df, second_df.drop("price"))


def test_all_sold_items_includes_every_input_row(spark, odd_dir):
    items = columns.all_sold_items(spark, odd_dir)
    readers = {"electronics": read_orders, "liquor": read_liquor, "books": read_ratings}
    expected = [
        (business_line, read(spark, odd_dir).count())
        for business_line, read in readers.items()
    ]
    assert_rows(items.groupBy("business_line").count(), expected)
    ratings = read_ratings(spark, odd_dir).select("title", "price")
    assert_rows(
        items.filter("business_line = 'books'").drop("business_line"),
        collect_rows(ratings),
    )


def test_latest_per_key_orders_null_lowest_and_nan_highest(spark):
    rows = [
        (1, None, "a"),
        (1, -INF, "b"),
        (2, INF, "c"),
        (2, NAN, "d"),
        (3, 1.0, "e"),
        (3, 1.0, "f"),
    ]
    latest_df = aggregates.latest_per_key(
        create_small_df(spark, rows, "k int, v double, note string"), ["k"], ["v"]
    )
    assert_rows(latest_df.drop("v"), [(1, "b"), (2, "d"), (3, "f")])


def test_sort_desc_with_many_ties_distributes_rows_across_partitions(
    spark, as_if_large
):
    duplicates = spark.range(0, 8000, numPartitions=8).selectExpr("1 AS amount")
    sizes = (
        relational.sort_desc(duplicates, "amount", many_ties=True)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(sizes) == 8000 and max(sizes) <= 2000


def test_weekly_revenue_optionally_groups_by_iso_year(spark):
    orders = [
        (1, "TV", 1, 1.0, "01/02/19 10:00", None),
        (2, "TV", 1, 2.0, "12/30/19 10:00", None),
    ]
    orders = create_small_df(spark, orders, ORDERS.schema)
    assert_rows(sales.product_revenue(orders, "week"), [(1, "TV", 3.0)])
    assert_rows(
        sales.product_revenue(orders, "week", by_year=True),
        [("2019", 1, "TV", 1.0), ("2020", 1, "TV", 2.0)],
    )


def test_products_bought_together_counts_all_pairs_in_large_basket(spark):
    baskets = {
        1: [f"p{i}" for i in range(200)] * 2,
        2: ["p1", "p7"],
        3: ["p7", "p1", "other"],
        4: ["p1"],
    }
    order_lines = [
        (order_id, product)
        for order_id, products in baskets.items()
        for product in products
    ]
    pair_counts = Counter(
        pair
        for products in baskets.values()
        for pair in combinations(sorted(set(products)), 2)
    )
    pairs_df = sales.products_bought_together(
        create_small_df(spark, order_lines, "order_id bigint, product string")
    )
    assert_rows(pairs_df, [(*pair, count) for pair, count in pair_counts.items()])


def test_row_index_is_sequential_across_partitions(spark, as_if_large):
    values = random.Random(1).sample(range(10_000), 500)
    indexed_df = with_row_index(
        create_small_df(spark, zip(values), "value int"), [desc("value")], "place"
    )
    assert_rows(
        indexed_df,
        [(value, index) for index, value in enumerate(sorted(values, reverse=True))],
    )


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("nodes_per_task", [3, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, as_if_large, configure, nodes_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (5000, 5000),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    components = connected_components(
        create_small_df(spark, edges + edges[:20], "a int, b int"), nodes_per_task
    )
    assert_rows(components, reference_connected_components(edges))


def reference_k_means(
    points: list[tuple], num_clusters: int, num_iterations: int
) -> list[tuple]:
    counts = Counter(points)
    centroids = sorted(counts, key=lambda point: (-counts[point], point))[:num_clusters]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for lon, lat in points:
            distances = [(lon - x) ** 2 + (lat - y) ** 2 for x, y in centroids]
            clusters[distances.index(min(distances))].append((lon, lat))
        means = [
            tuple(sum(coords) / len(cluster) for coords in zip(*cluster))
            for cluster in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return [
        (index + 1, lat, lon, len(clusters[index]))
        for index, (lon, lat) in enumerate(centroids)
    ]


@pytest.mark.parametrize("distinct_points", [3, 200])
def test_cluster_points_matches_reference_k_means(spark, distinct_points):
    rng = random.Random(2)
    points = rng.choices(
        [(rng.uniform(-96, -90), rng.uniform(40, 44)) for _ in range(distinct_points)],
        k=600,
    )
    df = create_small_df(
        spark, [*points, (None, None)], "lon double, lat double"
    ).withColumn("weight", lit(1))
    assert_rows(cluster_points(df, 8, 10, "weight"), reference_k_means(points, 8, 10))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_store_territories_clusters_valid_locations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_locations = (
        liquor.fill_store_locations(spark, data_dir)
        .filter("origin = 'own'")
        .select("lon", "lat")
    )
    assert_rows(
        liquor.store_territories(spark, data_dir),
        reference_k_means(collect_rows(valid_locations), 8, 10),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = read_ratings(spark, data_dir).collect()
    for column_name, value_count, estimate in quality.approx_distinct_profile(
        spark, data_dir
    ).collect():
        values = [row[column_name] for row in ratings if row[column_name] is not None]
        assert value_count == len(values)
        assert abs(estimate - len(set(values))) <= max(2, 0.03 * len(set(values)))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    finite_df = read_liquor(spark, data_dir).filter("abs(sale_dollars) < 1e300")
    rows = collect_rows(finite_df.select("category_name", "sale_dollars"))
    estimates = liquor.approx_sale_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len({category for category, _ in rows})
    for category, percentile, count, estimate in estimates:
        values = sorted(
            value for row_category, value in rows if row_category == category
        )
        assert count == len(values) and estimate in values
        assert (
            bisect.bisect_left(values, estimate) <= (percentile + 0.2) * count / 100 + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (percentile - 0.2) * count / 100 - 1
        )


def assert_heavy_hitters(results, values: list, min_share: float) -> None:
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    estimates = {value: estimate for value, estimate, _ in results}
    assert {
        value for value, count in counts.items() if count > min_share * total
    } <= set(estimates)
    for value, estimate, total_rows in results:
        assert total_rows == total and counts[value] >= min_share / 2 * total
        assert abs(estimate - counts[value]) <= min_share / 4 * total


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    # Each of the four partitions has far more distinct values than its sketch has counters; hot values come first.
    tail = ["hot" if i % 3 == 0 else str(i) if i % 7 else None for i in range(197_000)]
    values = [""] * 2100 + ["warm"] * 900 + tail
    df = create_small_df(spark, zip(values), "value string").coalesce(4)
    assert_heavy_hitters(
        sketches.heavy_hitters(df, "value", 0.01).collect(), values, 0.01
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_hot_titles_returns_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    titles = [
        row.title for row in read_ratings(spark, data_dir).select("title").collect()
    ]
    assert_heavy_hitters(
        books.approx_hot_titles(spark, data_dir).collect(), titles, 0.002
    )
