"""A quality classifier that learns passage-level attention from document-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, size, xxhash64

from martkit.llm import attention, corpus
from martkit.llm.batches import sizes_to_bounds, to_list_array, slice_batches
from martkit.llm.optimizer import Weights
from martkit.llm.passages import (
    NUM_FEATURES,
    NUM_STYLE_FEATURES,
    extract_passage_features,
)
from martkit.workspace import temporary_copy

MIN_SCORE = 0.7

_SLICE_BYTES = 1 << 20


class QualityModel(NamedTuple):
    """Attention network weights, with the mean (`centre`) and scale (`spread`) used to normalize passage features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's quality score and per-passage attention weights."""
        features, bounds = extract_passage_features(texts, self.passage_words)
        result = attention.forward(
            self.weights, (features - self.centre) / self.spread, bounds
        )
        return result.scores.astype(np.float64), to_list_array(result.attention, bounds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8000,
    max_passages: int = 120_000,
    passage_words: int = 64,
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict the `label` column (0 or 1, keyed by `doc_id`) from document text alone.

    Training samples at most `max_documents` whole documents by hashed id, with at most `max_passages` passages in
    total. Their features are collected to the driver, but their texts are not. Null labels and null ids are dropped.
    Ids are deduplicated using the mean label and the maximum text. With no labelled text, every score is 0.5.
    """
    valid_labels = labels.filter(col(label).isNotNull() & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy(corpus.doc_id()).agg(
        avg(col(label).cast("double")).alias("label")
    )
    sort_keys = [xxhash64("doc_id", lit(seed)), col("doc_id")]
    sample = broadcast(valid_labels.orderBy(*sort_keys).limit(max_documents))
    texts = docs.select(corpus.doc_id(), corpus.text().alias("text")).join(
        sample, "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    @arrow_udf("array<float>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            features, bounds = extract_passage_features(batch, passage_words)
            yield to_list_array(features.ravel(), bounds * NUM_FEATURES)

    with temporary_copy(
        texts.select("doc_id", "label", featurize("text").alias("features"))
    ) as (doc_features, _):
        passage_counts = doc_features.select(
            "doc_id", (size("features") / NUM_FEATURES).alias("passages")
        )
        passage_counts = passage_counts.filter(col("passages") <= max_passages)
        # The unpartitioned window is safe: it covers at most `max_documents` rows of two numeric columns.
        running_totals = passage_counts.withColumn(
            "so_far", F.sum("passages").over(Window.orderBy(*sort_keys))
        )
        train_ids = broadcast(
            running_totals.filter(col("so_far") <= max_passages).select("doc_id")
        )
        train_data = doc_features.join(train_ids, "doc_id").toArrow().sort_by("doc_id")
    return _train(
        train_data["features"].combine_chunks(),
        train_data["label"].to_numpy(),
        passage_words,
        steps,
        seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and per-passage `attention` for each input row, without a shuffle.

    Texts are never truncated, and a null or empty text counts as one empty passage. Duplicate rows and null ids
    are preserved, extra columns are ignored, and empty input returns an empty result.
    """
    return docs.select(corpus.doc_id(), _predict_quality(model).alias("result")).select(
        "doc_id", "result.*"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `min_score`.

    The score depends only on the text, so duplicate rows are kept or dropped together, as are all null and empty texts.
    Null ids and extra columns of any name pass through, and empty input returns an empty result.
    """
    return docs.filter(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: QualityModel) -> Column:
    @arrow_udf("score double, attention array<float>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            scores, attention_weights = model.assess(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(scores), attention_weights], ["score", "attention"]
            )

    return predict(corpus.text())


def _train(
    doc_features: pa.ListArray,
    labels: np.ndarray,
    passage_words: int,
    steps: int,
    seed: int,
) -> QualityModel:
    features = doc_features.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(features):
        mean = features.mean(axis=0)
        # Leave the small hashed word features unscaled, so they only have an effect when many labels agree.
        scale[:NUM_STYLE_FEATURES] = features[:, :NUM_STYLE_FEATURES].std(axis=0) + 0.1
    bounds = sizes_to_bounds(doc_features.value_lengths().to_numpy() // NUM_FEATURES)
    weights = attention.train(
        (features - mean) / scale, bounds, labels.astype(np.float32), steps, seed
    )
    return QualityModel(weights, mean, scale, passage_words)
