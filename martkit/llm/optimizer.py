"""The Adam optimizer (Kingma and Ba, 2015) for models whose weights are a dictionary of NumPy arrays."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer with decoupled weight decay. Updates `weights` in place."""

    def __init__(self, weights: Weights, weight_decay: float = 0.0) -> None:
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one Adam update, changing each weight by at most roughly `learning_rate`."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            param = self._weights[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            if self._decay:
                param *= 1 - learning_rate * self._decay


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1
    out *= 0.5
    return out
