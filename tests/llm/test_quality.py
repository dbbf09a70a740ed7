"""Tests for the attention network's gradients and the quality classifier's accuracy on held-out labels."""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from martkit.llm import attention, quality, queries
from martkit.llm.corpus import read_labels
from martkit.llm.passages import NUM_FEATURES, extract_passage_features
from martkit.workspace import create_small_df
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import documents, edge_case_rows, generate_prose
from tests.llm.gradients import assert_gradients, random_like

LABELS = "doc_id bigint, quality int"


def with_junk_passage(seed: int) -> str:
    """Generate ten 64-word passages, deliberately corrupting the one at index `seed % 10`."""
    words = generate_prose(seed, 640).split()
    start = seed % 10 * 64
    return " ".join(
        f"{word.upper()}$$" if start <= i < start + 64 else word
        for i, word in enumerate(words)
    )


def reference_passage_features(text: str, passage_words: int = 64) -> list[list[float]]:
    def sqrt_frequencies(classes, num_classes: int) -> list[float]:
        classes = list(classes)
        return [
            math.sqrt(classes.count(class_id) / max(len(classes), 1))
            for class_id in range(num_classes)
        ]

    def classify_byte(byte: int) -> int:
        groups = [
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " \t",
            "\n",
            *string.punctuation,
        ]
        return next(
            (class_id for class_id, group in enumerate(groups) if chr(byte) in group),
            37 + (byte >= 0x80),
        )

    data, trigrams, rows = text.encode(), set(), []
    words = data.split()
    offsets = [
        0,
        *(match.end() for match in re.finditer(rb"\S\s+(?=\S)", data)),
        len(data),
    ]
    num_passages = max(1, math.ceil(len(words) / passage_words))
    for i in range(num_passages):
        start = i * len(words) // num_passages
        end = (i + 1) * len(words) // num_passages
        repeats = 0
        for position in range(max(start, 2), end):
            repeats += tuple(words[position - 2 : position + 1]) in trigrams
            trigrams.add(tuple(words[position - 2 : position + 1]))
        passage, size = words[start:end], max(end - start, 1)
        rows.append(
            sqrt_frequencies(
                map(classify_byte, data[offsets[start] : offsets[max(end, 1)]]), 39
            )
            + sqrt_frequencies(
                (min(len(word.decode()), 16) - 1 for word in passage), 16
            )
            + [
                (len(passage) - len(set(passage))) / size,
                repeats / size,
                math.log1p(len(passage)) / 4,
                math.log1p(len(words)) / 8,
            ]
            + sqrt_frequencies(
                (xxhash.xxh3_64_intdigest(word) % 64 for word in passage), 64
            )
        )
    return rows


def test_scores_and_attention_match_per_passage_reference(odd_docs):
    rng = np.random.default_rng(0)
    weights = random_like(attention.init_weights(NUM_FEATURES, rng), rng)
    model = quality.QualityModel(
        weights, rng.random(NUM_FEATURES) / 5, 1 + rng.random(NUM_FEATURES), 64
    )
    scored = quality.score_quality(odd_docs, model).collect()
    for doc_id, text, _ in edge_case_rows():
        raw_attention, logits = [], []
        for features in reference_passage_features(text or ""):
            encoding = np.tanh(
                (features - model.centre) / model.spread @ weights["encoder"]
                + weights["encoder_bias"]
            )
            gated = np.tanh(encoding @ weights["content"]) / (
                1 + np.exp(-encoding @ weights["gate"])
            )
            raw_attention.append(math.exp(gated @ weights["attention"]))
            logits.append(encoding @ weights["output"] + weights["output_bias"][0])
        expected = [
            1 / (1 + math.exp(-np.average(logits, weights=raw_attention))),
            *(weight / sum(raw_attention) for weight in raw_attention),
        ]
        assert pytest.approx(expected, rel=1e-4) in (
            [row.score, *row.attention] for row in scored if row.doc_id == doc_id
        )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = random_like(attention.init_weights(6, rng), rng)
    features = rng.normal(size=(9, 6))
    bag_offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(params) -> float:
        scores = attention.forward(params, features, bag_offsets).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    assert_gradients(
        loss,
        weights,
        attention.compute_gradients(weights, features, bag_offsets, labels),
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text, _ in edge_case_rows()]
    batch_features, bag_offsets = extract_passage_features(pa.array(texts), 64)
    assert np.diff(bag_offsets).tolist()[:5] == [1, 1, 1, 1, 188]
    np.testing.assert_array_equal(
        batch_features,
        np.vstack(
            [extract_passage_features(pa.array([text]), 64)[0] for text in texts]
        ),
    )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    docs = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_prose(doc_id, 640)
                    if doc_id % 3
                    else with_junk_passage(doc_id)
                ),
            )
            for doc_id in range(240)
        ],
    )
    labels = create_small_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(180)], LABELS
    )
    model = quality.fit_quality_model(docs, labels, steps=300)
    for row in quality.score_quality(docs.filter("doc_id >= 180"), model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 3 > 0) and sum(
            row.attention
        ) == pytest.approx(1, abs=1e-4)
        assert row.doc_id % 3 or np.argmax(row.attention) == row.doc_id % 10


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = create_small_df(
        spark,
        [(1, 0), (2, 0), (4, None), (5, 1), (7, 1), (7, 1), (8, 1), (None, 0), (9, 0)],
        LABELS,
    )
    model = quality.fit_quality_model(odd_docs, labels, steps=100)
    scores = collect_rows(
        quality.score_quality(odd_docs, model).select("doc_id", "score")
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[1] == pytest.approx(dict(scores)[2], abs=1e-6)
        and dict(scores)[1] < 0.7 < dict(scores)[5]
    )
    filtered_docs = quality.filter_by_quality(odd_docs, model)
    assert set(collect_rows(filtered_docs)) < set(collect_rows(odd_docs))
    assert_rows(
        filtered_docs.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.7],
    )


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    model = quality.fit_quality_model(no_docs, create_small_df(spark, [], LABELS))
    assert {row.score for row in quality.score_quality(odd_docs, model).collect()} == {
        0.5
    }
    assert quality.filter_by_quality(no_docs, model).count() == 0


def test_training_sample_size_is_bounded(spark, monkeypatch):
    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 128)) for doc_id in range(50)]
    )
    labels = docs.select("doc_id", lit(1).alias("quality"))
    sample_sizes = []
    monkeypatch.setattr(
        attention,
        "train",
        lambda features, bag_offsets, *_: sample_sizes.append(
            (len(bag_offsets) - 1, len(features))
        ),
    )
    quality.fit_quality_model(docs, labels, max_documents=20)
    quality.fit_quality_model(docs, labels, max_passages=15)
    assert sample_sizes == [(20, 40), (7, 14)]


def test_predicts_held_out_sample_labels(spark, sample_dir):
    predictions = (
        queries.compute_quality_scores(spark, sample_dir)
        .join(read_labels(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    recall_by_label = dict(
        predictions.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert recall_by_label[1] > 0.97 and recall_by_label[0] > 0.85
