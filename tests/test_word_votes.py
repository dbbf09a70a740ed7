"""Tests that DataFrame-based Naive Bayes matches brute-force scoring and bounds its intermediate row count."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from martkit.ml import word_votes
from martkit.ml.word_votes import train_naive_bayes
from martkit.workspace import create_small_df
from tests.compare import assert_rows


def brute_force_predictions(
    examples: list[tuple[str, str]], texts: set[str], smoothing: float = 0.05
) -> list[tuple[str, str]]:
    label_counts = Counter(label for _, label in examples)
    word_counts = defaultdict(Counter)
    for text, label in examples:
        word_counts[label].update(text.split())
    vocabulary = set().union(*word_counts.values())

    def neg_log_score(label: str, words: list[str]) -> float:
        total = word_counts[label].total() + smoothing * len(vocabulary)
        return -math.log(label_counts[label]) - sum(
            math.log((word_counts[label][word] + smoothing) / total) for word in words
        )

    def predict(text: str) -> str:
        words = [word for word in text.split() if word in vocabulary]
        candidates = [
            label
            for label in label_counts
            if any(word_counts[label][word] for word in words)
        ] or label_counts
        return min(
            (round(neg_log_score(label, words), 9), label) for label in candidates
        )[1]

    return [(text, predict(text)) for text in texts]


def random_name(rng: random.Random) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(7)))


@pytest.mark.parametrize(
    "rare_labels, threshold", [(0, "10MB"), (3, "-1"), (1000, "10MB")]
)
def test_predictions_match_brute_force_scoring(
    spark, configure, rare_labels, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(1)
    examples = [
        (random_name(rng), f"label {int(rng.paretovariate(0.7))}") for _ in range(400)
    ]
    texts = {random_name(rng) for _ in range(500)} | {"", "unknown"}
    train_df = create_small_df(
        spark, [*examples, ("w1", None), ("w2", "")], "name string, kind string"
    )
    model = train_naive_bayes(train_df, "name", "kind", rare_labels=rare_labels)
    test_df = create_small_df(spark, zip([*texts, *texts, None]), "name string")
    assert_rows(
        model.predict(test_df, "name"), brute_force_predictions(examples, texts)
    )


def test_word_shared_by_all_labels_does_not_cause_join_explosion(spark, monkeypatch):
    original_winners = word_votes._winners
    row_counts = []

    def winners_spy(scores_df, keys, name):
        row_counts.append(scores_df.count())
        return original_winners(scores_df, keys, name)

    monkeypatch.setattr(word_votes, "_winners", winners_spy)
    train_df = spark.range(1000).selectExpr(
        "concat('old kind', id) AS name", "string(id) AS kind"
    )
    expected = [(f"old kind{i}", str(i)) for i in range(1000)] + [
        (f"old new{i}", "0") for i in range(1000)
    ]
    test_df = create_small_df(spark, expected, "name string, kind string")
    assert_rows(
        train_naive_bayes(train_df, "name", "kind").predict(test_df, "name"), expected
    )
    assert sum(row_counts) <= 2 * len(expected)
