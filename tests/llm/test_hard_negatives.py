"""Tests for hard negative mining against a brute-force search over all pairs. All vectors are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from martkit.llm.hard_negatives import mine_hard_negatives
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_rows(count: int, values=None, dimensions: int = 6) -> list[tuple]:
    rng = random.Random(count)

    def random_vector() -> list[float]:
        return [
            rng.choice(values) if values else rng.gauss(0, 0.3)
            for _ in range(dimensions)
        ]

    return [
        (vec_id, random_vector(), rng.randrange(4))
        for vec_id in rng.sample(range(-count, count), count)
    ]


def brute_force_triplets(
    rows,
    anchor_modulus: int,
    positives=5,
    negatives=10,
    percent_range=(30, 90),
    scale=256,
) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (str(row[2]), row[1]), reverse=True)
    by_id = {
        vec_id: ([math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    }
    (min_percent, max_percent), triplets = percent_range, []
    for anchor in (vec_id for vec_id in by_id if vec_id % anchor_modulus == 0):
        anchor_vector, label = by_id[anchor]
        scores = {
            other: sum(x * y for x, y in zip(anchor_vector, by_id[other][0]))
            for other in by_id
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        negative_ids = [other for other in ranked if by_id[other][1] != label]
        for positive in [other for other in ranked if by_id[other][1] == label][
            :positives
        ]:
            score = scores[positive]
            in_range = [
                other
                for other in negative_ids
                if min_percent * score <= 100 * scores[other] <= max_percent * score
            ][:negatives]
            triplets += [
                (anchor, positive, rank, other, score, scores[other])
                for rank, other in enumerate(in_range, 1)
            ]
    return triplets


def mine_triplets(embeddings, anchor_modulus: int, **settings):
    return mine_hard_negatives(
        embeddings, col("vec_id") % anchor_modulus == 0, **settings
    )


@pytest.mark.parametrize(
    "rows, every, settings",
    [
        (random_rows(6000), 300, {}),
        (random_rows(6000, [0.0, 0.25, -0.25], 3), 300, {}),
        (
            random_rows(24),
            1,
            {"positives": 8, "negatives": 2, "percent_range": (0, 120)},
        ),
        (random_rows(200), 10, {"scale": 2**20}),
        (random_rows(200), 10, {"scale": 2**29}),
    ],
    ids=[
        "distinct scores",
        "ties",
        "scores below zero",
        "beyond float",
        "beyond double",
    ],
)
def test_matches_brute_force(spark, rows, every, settings):
    expected = brute_force_triplets(rows, every, **settings)
    assert len(expected) > 50
    assert_rows(
        mine_triplets(create_small_df(spark, rows, SCHEMA), every, **settings), expected
    )


def test_small_tiles_and_retries_do_not_affect_results(spark, as_if_large, unreliable):
    rows = random_rows(300)
    embeddings = unreliable(create_small_df(spark, rows, SCHEMA).coalesce(2))
    assert_rows(
        mine_triplets(embeddings, 2, tile_numbers=6000), brute_force_triplets(rows, 2)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = random_rows(60)
    rows += [
        *rows[:5],
        (rows[7][0], [0.5] * 6, 0),
        (None, [0.9] * 6, 1),
        (100, None, 1),
        (102, [0.9] * 6, None),
        (104, [0.9, None], 1),
        (106, [math.nan] * 6, 1),
        (108, [-math.inf, 0.2], 1),
        (110, [], 1),
        (112, [0.7], 2),
        (114, [0.3] * 5000, 2),
        (116, [0.4] * 6, 77),
    ]
    extra_columns = (
        "id",
        "vector",
        "is_anchor",
        "slot",
        "score",
        "rank",
        "tile",
        "a.b",
    )
    embeddings = create_small_df(spark, rows, SCHEMA).select(
        "*", *(lit("own").alias(name) for name in extra_columns)
    )
    assert_rows(mine_triplets(embeddings, 2), brute_force_triplets(rows, 2))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [0.5], 0), (3, [0.5], 0)], [(2, [], 0)]],
    ids=["none", "no anchor", "alone"],
)
def test_returns_empty_result_when_no_triplets_exist(spark, rows):
    result = mine_triplets(create_small_df(spark, rows, SCHEMA), 2)
    assert result.dtypes[:3] == [
        ("anchor_id", "bigint"),
        ("positive_id", "bigint"),
        ("rank", "int"),
    ]
    assert result.count() == 0


def test_raises_when_scores_overflow_64_bits(spark):
    with pytest.raises(PythonException, match="64 bits"):
        mine_triplets(
            create_small_df(spark, [(0, [1e12], 0), (1, [1e12], 0)], SCHEMA), 2
        ).collect()


def test_plan_applies_partial_top_k_before_shuffle(spark, as_if_large):
    plan = get_physical_plan(
        mine_triplets(create_small_df(spark, random_rows(20), SCHEMA), 2)
    )
    assert "row_number(), 10, Partial" in plan
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Broadcast"))
