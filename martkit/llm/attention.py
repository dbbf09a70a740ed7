"""Gated attention pooling for multiple-instance learning, in NumPy.

The model is from Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018). Bag `i` consists of the
feature rows `bag_bounds[i]:bag_bounds[i + 1]` and must not be empty. Labels are per bag, not per instance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martkit.llm.batches import sizes_to_bounds, bounds_to_run_ids, concat_ranges
from martkit.llm.optimizer import Adam, Weights, sigmoid

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.3


class ForwardResult(NamedTuple):
    """Per-bag `scores` and per-instance `attention`, plus the activations needed for backpropagation."""

    scores: np.ndarray
    attention: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    pooled: np.ndarray


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every bag initially scores 0.5."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)

    return {
        "encoder": init_layer(n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_layer(_ATTENTION_SIZE, 1)[:, 0],
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, features: np.ndarray, bag_bounds: np.ndarray
) -> ForwardResult:
    """Encode every instance, then score each bag from the attention-weighted mean of its encodings."""
    bag_ids = bounds_to_run_ids(bag_bounds)
    bag_starts = bag_bounds[:-1]
    encodings = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    contents = np.tanh(encodings @ weights["content"])
    gates = sigmoid(encodings @ weights["gate"])
    logits = (contents * gates) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardResult(scores, attention, encodings, contents, gates, pooled)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    scores, attention, encodings, contents, gates, pooled = forward(
        weights, features, bag_bounds
    )
    bag_ids = bounds_to_run_ids(bag_bounds)
    errors = (scores - labels) / len(labels)
    d_instance = errors[bag_ids] * attention
    d_logit = d_instance * ((encodings - pooled[bag_ids]) @ weights["output"])
    d_product = np.outer(d_logit, weights["attention"])
    d_content = d_product * gates * (1 - contents**2)
    d_gate = d_product * contents * gates * (1 - gates)
    d_encoding = (
        np.outer(d_instance, weights["output"]) + d_content @ weights["content"].T
    )
    d_preactivation = (d_encoding + d_gate @ weights["gate"].T) * (1 - encodings**2)
    return {
        "encoder": features.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": d_logit @ (contents * gates),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }


def train(
    features: np.ndarray,
    bag_bounds: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Train for `steps` mini-batches with linear learning rate decay. Empty input returns the initial weights."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    optimizer = Adam(weights, _WEIGHT_DECAY)
    bag_sizes = np.diff(bag_bounds)
    for step in range(steps if len(labels) else 0):
        sampled_bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = features[
            concat_ranges(bag_bounds[sampled_bags], bag_sizes[sampled_bags])
        ]
        grads = compute_gradients(
            weights,
            batch,
            sizes_to_bounds(bag_sizes[sampled_bags]),
            labels[sampled_bags],
        )
        optimizer.step(grads, _LEARNING_RATE * (1 - step / steps))
    return weights
