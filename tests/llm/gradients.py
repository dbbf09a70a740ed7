"""Helpers for checking analytic gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from martkit.llm.optimizer import Weights


def random_like(weights: Weights, rng: np.random.Generator) -> Weights:
    return {name: rng.normal(0, 0.5, values.shape) for name, values in weights.items()}


def assert_gradients(
    loss_fn: Callable[[Weights], float], weights: Weights, gradients: Weights
) -> None:
    rng = np.random.default_rng(0)
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        central_diff = (
            loss_fn(weights | {name: values + step})
            - loss_fn(weights | {name: values - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            central_diff, rel=1e-4, abs=1e-13
        ), name
