"""A GRU language model over symbols with a class-factored softmax, in NumPy.

Symbol `s` is member `s % class_size` of class `s // class_size`, and its probability is
P(class) * P(member | class), so each step computes two small softmaxes instead of one over all symbols.
Activations have one column per text, which keeps NumPy's inner loops long.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martkit.llm.batches import sizes_to_bounds, concat_ranges
from martkit.llm.optimizer import Adam, Weights, sigmoid

_MAX_LANES = 256
_MIN_LANE_LENGTH = 512
_SCORED_AT_ONCE = 2048
_MAX_LOGIT = 40


class _Step(NamedTuple):
    state: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def init_weights(
    priors: np.ndarray, embedding_size: int, state_size: int, seed: int
) -> Weights:
    """Initialize the network to predict the normalized `priors`, of shape (classes, members), in any context."""
    rng = np.random.default_rng(seed)
    priors = np.maximum(priors, 1e-9)
    class_weights = np.zeros((len(priors), state_size + 1))
    member_weights = np.zeros((*priors.shape, state_size + 1))
    class_weights[:, -1] = np.log(priors.sum(axis=1) / priors.sum())
    member_weights[:, :, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
    # Initialize the update gates over a range of time scales, so some units retain long-range context from the start.
    bias = np.concatenate(
        [np.zeros(state_size), np.linspace(0, 4, state_size), np.zeros(state_size)]
    )
    weights = {
        "embedding": rng.normal(0, 0.3, (priors.size, embedding_size)),
        "input": rng.normal(0, embedding_size**-0.5, (3 * state_size, embedding_size)),
        "recurrent": rng.normal(
            0, 0.5 * state_size**-0.5, (3 * state_size, state_size)
        ),
        "bias": bias[:, None],
        "classes": class_weights,
        "members": member_weights,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    weights: Weights,
    optimizer: Adam,
    symbols: np.ndarray,
    end: int,
    window_size: int,
    lr: float,
) -> None:
    """Run one epoch of truncated backpropagation through time over concatenated texts, each terminated by `end`.

    The stream is split into parallel lanes. Gradients stop at window boundaries, but the hidden state carries over.
    """
    n_lanes = int(np.clip(len(symbols) // _MIN_LANE_LENGTH, 1, _MAX_LANES))
    lane_length = -(-len(symbols) // n_lanes)
    inputs, targets = (
        np.resize(stream, (n_lanes, lane_length)).T
        for stream in (np.roll(symbols, 1), symbols)
    )
    state = np.zeros((weights["recurrent"].shape[1], n_lanes), np.float32)
    for start in range(0, lane_length, window_size):
        window = slice(start, start + window_size)
        grads, state = compute_gradients(
            weights, inputs[window], targets[window], state, end
        )
        optimizer.step(grads, lr)


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    end: int,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy over one (steps, lanes) window, and the final hidden state."""
    state_size = len(state)
    embedded = _embed_symbols(weights, inputs)
    layer = _input_layer(weights)
    carry_masks = (inputs != end).astype(state.dtype)
    steps = []
    for vectors, carry_mask in zip(embedded, carry_masks):
        steps.append(_gru_step(weights, layer @ vectors.T, state * carry_mask))
        state = steps[-1].state
    grads, d_output = _compute_output_gradients(
        weights, _append_bias_column([step.state for step in steps]), targets.ravel()
    )
    d_layer = np.zeros_like(layer)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_output = d_output.reshape(*inputs.shape, -1)
    d_embedded = np.empty((weights["embedding"].shape[1], *inputs.shape), state.dtype)
    d_state = np.zeros_like(state)
    d_preactivation = np.empty((3 * state_size, inputs.shape[1]), state.dtype)
    for t in reversed(range(len(steps))):
        _, prev_state, gates, candidate, hidden_proj = steps[t]
        d_state += d_output[t, :, :state_size].T
        d_carry = d_state * gates[state_size:]
        np.multiply(
            d_state - d_carry,
            1 - candidate * candidate,
            out=d_preactivation[2 * state_size :],
        )
        np.multiply(
            d_preactivation[2 * state_size :],
            hidden_proj,
            out=d_preactivation[:state_size],
        )
        np.multiply(
            d_state,
            prev_state - candidate,
            out=d_preactivation[state_size : 2 * state_size],
        )
        d_preactivation[: 2 * state_size] *= gates - gates * gates
        d_layer += d_preactivation @ embedded[t]
        np.matmul(weights["input"].T, d_preactivation, out=d_embedded[:, t])
        d_preactivation[2 * state_size :] *= gates[:state_size]
        d_recurrent += d_preactivation @ prev_state.T
        d_state = (d_carry + weights["recurrent"].T @ d_preactivation) * carry_masks[t]
    d_embedding = np.zeros(weights["embedding"].shape[::-1], state.dtype)
    symbol_idx = inputs.ravel().astype(np.intp)
    for sums, values in zip(d_embedding, d_embedded):
        np.add.at(sums, symbol_idx, values.ravel())
    grads |= {
        "input": d_layer[:, :-1],
        "bias": d_layer[:, -1:],
        "recurrent": d_recurrent,
    }
    return grads | {"embedding": d_embedding.T}, state


def log_probabilities(
    weights: Weights, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each text `symbols[bounds[i]:bounds[i + 1]]`, terminated by the end symbol.

    Texts are batched longest first and processed in bounded windows. Each text's hidden state carries across windows.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    step_bounds = sizes_to_bounds(active_counts)
    text_starts = bounds[longest_first]
    state = np.zeros(
        (weights["recurrent"].shape[1], len(lengths)), weights["recurrent"].dtype
    )
    layer = _input_layer(weights)
    totals = np.zeros(len(lengths))
    start = 0
    while start < len(active_counts):
        stop = max(
            start + 1,
            np.searchsorted(step_bounds, step_bounds[start] + _SCORED_AT_ONCE, "right")
            - 1,
        )
        counts = active_counts[start:stop]
        lane_ids = concat_ranges(np.zeros_like(counts), counts)
        positions = text_starts[lane_ids] + np.repeat(np.arange(start, stop), counts)
        # Each text's first input is the previous text's end symbol. For the first text, index -1 wraps to the last.
        embedded = _embed_symbols(weights, symbols[positions - 1])
        states = []
        for offset, count in zip(
            (step_bounds[start:stop] - step_bounds[start]).tolist(), counts.tolist()
        ):
            state = _gru_step(
                weights, layer @ embedded[offset : offset + count].T, state[:, :count]
            ).state
            states.append(state)
        softmax = _HierarchicalSoftmax(
            weights, _append_bias_column(states), symbols[positions]
        )
        totals[: counts[0]] += np.bincount(
            lane_ids[softmax.order], softmax.log_probabilities()
        )
        start = stop
    return totals[np.argsort(longest_first)]


def _embed_symbols(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Look up symbol embeddings, with a trailing column of ones for the biases in `_input_layer`."""
    table = weights["embedding"]
    return np.hstack([table, np.ones((len(table), 1), table.dtype)]).take(
        symbols, axis=0
    )


def _input_layer(weights: Weights) -> np.ndarray:
    return np.hstack([weights["input"], weights["bias"]])


def _gru_step(weights: Weights, input_proj: np.ndarray, state: np.ndarray) -> _Step:
    """Run one GRU step, overwriting `input_proj` in place with the gates and the candidate state."""
    state_size = len(state)
    hidden_proj = weights["recurrent"] @ state
    gates = input_proj[: 2 * state_size]
    candidate = input_proj[2 * state_size :]
    gates += hidden_proj[: 2 * state_size]
    sigmoid(gates, out=gates)
    candidate += gates[:state_size] * hidden_proj[2 * state_size :]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= gates[state_size:]
    next_state += candidate
    return _Step(next_state, state, gates, candidate, hidden_proj[2 * state_size :])


def _append_bias_column(states: list[np.ndarray]) -> np.ndarray:
    """Stack the hidden states as rows and append a column of ones for the output biases."""
    stacked = np.concatenate(states, axis=1)
    rows = np.ones((stacked.shape[1], len(stacked) + 1), stacked.dtype)
    rows[:, :-1] = stacked.T
    return rows


class _HierarchicalSoftmax:
    """Class and member softmaxes for rows of states, sorted by target class so each class needs only one matmul."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        n_classes, class_size, _ = weights["members"].shape
        self.order = np.argsort(
            (targets // class_size).astype(np.uint16), kind="stable"
        )
        self.states = states.take(self.order, axis=0)
        class_ids, member_ids = np.divmod(targets[self.order], class_size)
        bounds = np.searchsorted(class_ids, np.arange(n_classes + 1)).tolist()
        self.spans = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]
        self.odds = np.empty((n_classes + class_size, len(targets)), states.dtype)
        self.classes, self.members = self.odds[:n_classes], self.odds[n_classes:]
        np.matmul(weights["classes"], self.states.T, out=self.classes)
        for layer, span in zip(weights["members"], self.spans):
            np.matmul(layer, self.states[span].T, out=self.members[:, span])
        np.exp(self.odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=self.odds), out=self.odds)
        self.totals = self.classes.sum(axis=0), self.members.sum(axis=0)
        self.targets = np.stack([class_ids, n_classes + member_ids]) * len(
            targets
        ) + np.arange(len(targets))

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.odds.take(self.targets) / self.totals).sum(
            axis=0, dtype=np.float64
        )

    def errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean cross-entropy gradients for the class and member logits, overwriting `odds` in place."""
        n_rows = len(self.states)
        self.classes *= 1 / (n_rows * self.totals[0])
        self.members *= 1 / (n_rows * self.totals[1])
        self.odds.ravel()[self.targets] -= 1 / n_rows
        return self.classes, self.members


def _compute_output_gradients(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    softmax = _HierarchicalSoftmax(weights, states, targets)
    d_class_logits, d_member_logits = softmax.errors()
    d_sorted_states = np.empty_like(states)
    d_members = np.empty_like(weights["members"])
    for class_id, span in enumerate(softmax.spans):
        np.matmul(
            d_member_logits[:, span], softmax.states[span], out=d_members[class_id]
        )
        np.matmul(
            d_member_logits[:, span].T,
            weights["members"][class_id],
            out=d_sorted_states[span],
        )
    d_sorted_states += d_class_logits.T @ weights["classes"]
    inverse_order = np.empty_like(softmax.order)
    inverse_order[softmax.order] = np.arange(len(inverse_order))
    return {
        "classes": d_class_logits @ softmax.states,
        "members": d_members,
    }, d_sorted_states.take(inverse_order, axis=0)
