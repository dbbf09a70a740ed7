"""Test embeddings against brute-force results and evaluate model accuracy on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martkit.ml import neighbours
from martkit.ml.neighbours import nearest_neighbours
from martkit.queries import learning
from martkit.sources.tables import read_books
from martkit.workspace import create_small_df
from tests.compare import assert_rows, collect_rows
from tests.shuffles import shuffles

COLOURS = [
    ("Red, CRIMSON!", "warm"),
    ("orange red", "warm"),
    ("blue navy", "cold"),
    ("Navy teal", "cold"),
] * 5


def is_held_out(*column_names: str):
    """Return a deterministic, hash-based predicate that selects about 20% of the values."""
    return pmod(xxhash64(*column_names), lit(5)) == 0


def accuracy_gain_over_baseline(pairs) -> float:
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline accuracy."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == prediction for label, prediction in pairs) - majority_count
    ) / len(pairs)


def similarity_gap(vectors: list, labels: list) -> float:
    """Return the mean intra-class minus the mean inter-class cosine similarity of the mean-centred vectors."""
    centred = np.array(vectors) - np.mean(vectors, axis=0)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    same_label = np.equal.outer(labels, labels)
    return (
        similarities[same_label & ~np.eye(len(labels), dtype=bool)].mean()
        - similarities[~same_label].mean()
    )


def test_label_order_matches_mllib_string_indexer(spark, odd_dir):
    labelled_df = learning.index_category_labels(spark, odd_dir).filter(
        "categories RLIKE '^[ -~]*$'"
    )
    indexed_df = (
        StringIndexer(inputCol="categories", outputCol="index")
        .fit(labelled_df)
        .transform(labelled_df)
    )
    pairs = sorted(set(collect_rows(indexed_df.select("label", "index"))))
    assert [index for _, index in pairs] == list(range(len(pairs)))


def test_books_in_same_category_have_similar_embeddings(spark, sample_dir):
    labelled_df = read_books(spark, sample_dir).filter("categories <> ''")
    books = (
        learning.embed_descriptions(spark, sample_dir)
        .join(labelled_df, "book_id")
        .collect()
    )
    assert (
        similarity_gap(
            [row.features for row in books], [row.categories for row in books]
        )
        > 0.3
    )


def test_nearest_neighbours_approximate_brute_force_search(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((150, 16)), 20, axis=0
    ) + 0.3 * rng.standard_normal((3000, 16))
    df = create_small_df(
        spark,
        [*enumerate(vectors.tolist()), (-1, [0.0] * 16)],
        "id bigint, vector array<double>",
    )
    results = nearest_neighbours(df, k=3, size=16, recall=0.98, cell_size=30).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    exact_top_k = np.argsort(-similarities, axis=1)[:, :3]
    assert sorted((row.id, row.neighbour_rank) for row in results) == [
        (i, n) for i in range(3000) for n in (1, 2, 3)
    ]
    assert all(
        abs(row.similarity - similarities[row.id, row.neighbour]) < 2e-6
        for row in results
    )
    assert np.mean([row.neighbour in exact_top_k[row.id] for row in results]) > 0.95


def test_recall_stays_high_when_table_far_exceeds_cell_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 100)
    monkeypatch.setattr(neighbours, "_ASKERS_PER_TASK", 3000)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((12, 24))[
        rng.zipf(1.5, 40_000) % 12
    ] + 0.6 * rng.standard_normal((40_000, 24))
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    results = (
        nearest_neighbours(df, k=5, size=24, cell_size=80).filter("id < 400").collect()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_top_k = np.argsort(-unit_vectors[:400] @ unit_vectors.T, axis=1)[:, 1:6]
    assert (
        len(results) == 2000
        and np.mean([row.neighbour in exact_top_k[row.id] for row in results]) > 0.9
    )


@pytest.mark.parametrize(
    "leaves, levels",
    [(1, 1), (4096, 1), (30_000, 1), (40_000, 2), (10**8, 2), (10**10, 3)],
)
def test_tree_shape_keeps_leaf_size_bounded_as_table_grows(leaves, levels):
    depth, fan_out = neighbours.tree_shape(leaves)
    assert (
        depth == levels
        and fan_out <= neighbours.MAX_CELLS
        and leaves / 8 <= fan_out**levels <= 1.1 * leaves
    )


def test_deep_tree_preserves_recall_and_limits_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 5)
    monkeypatch.setattr(neighbours, "MAX_FITTED_VECTORS", 1000)
    monkeypatch.setattr(neighbours, "_MEMBERS_PER_TASK", 40)
    original_search = neighbours._best_in_cells
    calls = []
    monkeypatch.setattr(
        neighbours,
        "_best_in_cells",
        lambda *args: calls.append(args) or original_search(*args),
    )
    rng = np.random.default_rng(3)
    vectors = np.repeat(
        rng.standard_normal((300, 8)), 20, axis=0
    ) + 0.2 * rng.standard_normal((6000, 8))
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    assert neighbours.tree_shape(6000 // 25) == (3, 5)
    results = nearest_neighbours(df, k=3, size=8, cell_size=25).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_top_k = np.argsort(-unit_vectors[::10] @ unit_vectors.T, axis=1)[:, 1:4]
    assert len({(row.id, row.neighbour) for row in results}) == len(results) == 18_000
    assert (
        np.mean(
            [
                row.neighbour in exact_top_k[row.id // 10]
                for row in results
                if row.id % 10 == 0
            ]
        )
        > 0.92
    )
    query_counts, member_counts = (
        Counter(row.cell for row in side.select("cell").collect())
        for side in calls[-1][:2]
    )
    assert (
        sum(query_counts[cell] * member_counts[cell] for cell in member_counts)
        < 0.06 * 6000**2
    )


def test_nearest_neighbours_limits_shuffle_read_per_task(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    monkeypatch.setattr(neighbours, "MAX_FITTED_VECTORS", 1000)
    monkeypatch.setattr(neighbours, "_BYTES_PER_TASK", 200_000, raising=False)
    rng = np.random.default_rng(4)
    vectors = np.tile(
        rng.standard_normal((200, 128)), (40, 1)
    ) + 0.3 * rng.standard_normal((8000, 128))
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    with shuffles(spark) as shuffle_metrics:
        results = nearest_neighbours(df, k=1, size=128, cell_size=80).collect()
    assert (
        len(results) == 8000
        and shuffle_metrics.largest_read < vectors.astype(np.float32).nbytes / 4
    )


@pytest.mark.parametrize("distinct_ids", [5000, 3])
def test_sample_by_hash_selects_smallest_hashes(spark, monkeypatch, distinct_ids):
    monkeypatch.setattr(neighbours, "MAX_FITTED_VECTORS", 100)
    ids = spark.range(5000).select((col("id") % distinct_ids).alias("id"))
    expected = ids.orderBy(xxhash64("id", lit(42))).limit(100).toArrow()
    assert (
        neighbours._sample_by_hash(ids, 5000, 42)["id"].to_pylist()
        == expected["id"].to_pylist()
    )


def test_duplicate_vectors_are_returned_as_neighbours(spark):
    duplicates = spark.range(2000).selectExpr("id", "array(1D, 2D) AS vector")
    neighbours_df = nearest_neighbours(duplicates, k=2, size=2, cell_size=16)
    assert collect_rows(
        neighbours_df.filter("id <> neighbour").groupBy("similarity").count()
    ) == [(1.0, 4000)]


def test_similar_books_category_predictions_beat_baseline(spark, sample_dir):
    similar_df = learning.similar_books(spark, sample_dir)
    assert (
        similar_df.select("book_id").distinct().count()
        == read_books(spark, sample_dir).count()
    )
    predictions = similar_df.filter("categories <> '' AND neighbour_rank = 1").select(
        "categories", "proposed_categories"
    )
    assert accuracy_gain_over_baseline(collect_rows(predictions)) > 0.25


def test_imputation_preserves_known_labels(spark, odd_dir):
    books = learning.impute_book_categories(spark, odd_dir).collect()
    labels = {row.categories for row in books if row.categories}
    assert len(books) == read_books(spark, odd_dir).count()
    for row in books:
        assert row.predicted_categories in labels and row.was_missing == (
            not row.categories
        )
        assert row.filled_categories == (row.categories or row.predicted_categories)
    for row in learning.impute_review_scores(spark, odd_dir).collect():
        assert row.filled_score == (row.known_score or row.predicted_score)
    for row in learning.impute_liquor_categories(spark, odd_dir).collect():
        assert row.filled_category and row.known_category in (None, row.filled_category)


@pytest.mark.parametrize(
    "train", [learning.train_category_classifier, learning.classify_description_vectors]
)
def test_classifier_beats_baseline_on_held_out_books(spark, sample_dir, train):
    scored = train(spark, sample_dir).collect()
    assert all(
        0 < row.confidence <= 1 and row.held_out == (row.book_id % 5 == 0)
        for row in scored
    )
    assert (
        accuracy_gain_over_baseline(
            [
                (row.categories, row.predicted_categories)
                for row in scored
                if row.held_out
            ]
        )
        > 0.25
    )


def test_cross_validation_predicts_every_labelled_book_once(spark, sample_dir):
    report = learning.evaluate_category_classifier(spark, sample_dir)
    label_counts = (
        read_books(spark, sample_dir)
        .filter("categories <> ''")
        .groupBy("categories")
        .count()
    )
    assert_rows(report.select("categories", "book_count"), collect_rows(label_counts))
    total, predicted, correct = report.agg(
        *map(F.sum, ["book_count", "predicted_count", "correct_count"])
    ).first()
    assert (
        predicted == total
        and (correct - report.agg(F.max("book_count")).first()[0]) / total > 0.25
    )
