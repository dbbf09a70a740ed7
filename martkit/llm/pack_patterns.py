"""Build a packing plan from a length histogram using non-negative least squares.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Its
cost depends only on the number of distinct lengths, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 12
_STEPS_PER_ROUND = 200


class Pack(NamedTuple):
    """A packing `pattern` of `(length, item_count)` pairs and the number of sequences (`repeats`) that use it."""

    pattern: tuple[tuple[int, int], ...]
    repeats: int


def plan_packs(histogram: np.ndarray) -> list[Pack]:
    """Return packs with exactly `histogram[n]` items of each length n, from 1 to the capacity (the last index)."""
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    packs, residual = _round_repeats(patterns, repeats, histogram)
    return packs + pack_residuals(residual)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """List combinations of up to three observed lengths that sum to the capacity, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_present).astype(np.int32)
    first, second = np.meshgrid(
        lengths[3 * lengths >= capacity],
        lengths[2 * lengths <= capacity],
        indexing="ij",
    )
    third = capacity - first - second
    is_valid = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.stack([first[is_valid], second[is_valid], third[is_valid]], axis=1)
    return patterns[is_present[patterns[:, 2]]]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative repeat counts to the histogram and return the selected patterns with their counts.

    Errors are weighted by squared length, since short items are easy to pack later. An active set keeps the
    solution sparse enough to round: each iteration groups patterns by their longest item, adds the one with
    the steepest gradient from each group, and refits.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    for _ in range(_PRICING_ROUNDS):
        weighted_residual = weights * (
            histogram
            - _count_items_by_length(patterns[active], repeats, len(histogram))
        )
        neg_gradient = weighted_residual[patterns].sum(axis=1)
        neg_gradient[active] = 0
        candidates = np.flatnonzero(neg_gradient > 1e-9)
        if not len(candidates):
            break
        added = _select_steepest_per_length(
            patterns, candidates[np.argsort(-neg_gradient[candidates], kind="stable")]
        )
        active = np.concatenate([active, added])
        repeats = np.concatenate([repeats, np.zeros(len(added))])
        repeats = _projected_gradient_descent(
            patterns[active], repeats, histogram, weights
        )
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns[active], repeats


def pack_residuals(histogram: np.ndarray) -> list[Pack]:
    """Pack items with best-fit decreasing, processing each group of identical sequences at once."""
    capacity = len(histogram) - 1
    packs_by_free_space: dict[int, list[Pack]] = {}
    free_spaces: list[int] = []

    def add_pack(free_space: int, pack: Pack) -> None:
        if free_space not in packs_by_free_space:
            insort(free_spaces, free_space)
        packs_by_free_space.setdefault(free_space, []).append(pack)

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            best_fit_index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces[best_fit_index]
                if best_fit_index < len(free_spaces)
                else capacity
            )
            pack = (
                packs_by_free_space[free_space].pop()
                if free_space < capacity
                else Pack((), remaining)
            )
            if free_space < capacity and not packs_by_free_space[free_space]:
                del packs_by_free_space[free_space], free_spaces[best_fit_index]
            item_count = min(free_space // length, remaining)
            num_sequences = min(pack.repeats, remaining // item_count)
            add_pack(
                free_space - item_count * length,
                Pack((*pack.pattern, (length, item_count)), num_sequences),
            )
            if free_space < capacity and num_sequences < pack.repeats:
                add_pack(free_space, Pack(pack.pattern, pack.repeats - num_sequences))
            remaining -= num_sequences * item_count
    return [
        pack for free_space in free_spaces for pack in packs_by_free_space[free_space]
    ]


def _count_items_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_bins)


def _select_steepest_per_length(
    patterns: np.ndarray, ranked_indices: np.ndarray
) -> np.ndarray:
    return ranked_indices[np.unique(patterns[ranked_indices, 0], return_index=True)[1]]


def _projected_gradient_descent(
    patterns: np.ndarray, initial: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with per-pattern step sizes that prevent overshooting."""
    num_bins = len(target)
    step_sizes = 1 / (
        weights * _count_items_by_length(patterns, np.ones(len(initial)), num_bins)
    )[patterns].sum(axis=1)
    repeats = lookahead = initial
    for step in range(_STEPS_PER_ROUND):
        neg_gradient = (
            weights * (target - _count_items_by_length(patterns, lookahead, num_bins))
        )[patterns] @ np.ones(3)
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * neg_gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pack], np.ndarray]:
    """Round repeat counts to integers, capped by the available items. Return the packs and residual histogram."""
    packs, residual = [], histogram.copy()
    for index in np.lexsort((-repeats, -patterns[:, 0])):
        pattern = tuple(
            Counter(int(length) for length in patterns[index] if length).items()
        )
        count = int(
            min(
                round(repeats[index]),
                *(residual[length] // item_count for length, item_count in pattern),
            )
        )
        if count:
            packs.append(Pack(pattern, count))
            for length, item_count in pattern:
                residual[length] -= count * item_count
    return packs, residual
