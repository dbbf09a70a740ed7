"""Map-side combiner for hard-negative mining: the top-k rows of one tile per anchor and score range (slot)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ANCHOR_BATCH_SIZE = 128
_INITIAL_ROW_BATCH_SIZE = 256
_MAX_ROW_BATCH_SIZE = 8192


class Vectors(NamedTuple):
    """A batch of vectors, each with an id, a label code and a row of integer components."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    def take(self, indices: slice | np.ndarray) -> Vectors:
        return Vectors(*(values[indices] for values in self))


def find_top_k_per_slot(
    anchors: Vectors,
    floors: np.ndarray,
    uppers: np.ndarray,
    candidates: Vectors,
    same_label: bool,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield anchor ids, slots, candidate ids and scores of the top `k` candidates with `floor < score <= upper`.

    `floors` and `uppers` have one row per anchor and one column per slot. Self-matches are excluded, and ties are
    broken by the smaller id.
    """
    dtype = _choose_exact_dtype(anchors.components, candidates.components)
    anchors, candidates = (
        side._replace(components=side.components.astype(dtype))
        for side in (anchors, candidates)
    )
    candidates = candidates.take(np.argsort(candidates.ids))
    for start in range(0, len(anchors.ids), _ANCHOR_BATCH_SIZE):
        batch = slice(start, start + _ANCHOR_BATCH_SIZE)
        combiner = _TopKCombiner(
            anchors.take(batch),
            floors[batch].astype(dtype),
            uppers[batch].astype(dtype),
            k,
        )
        for candidate_batch in _growing_batches(len(candidates.ids)):
            combiner.offer(candidates.take(candidate_batch), same_label)
        yield combiner.result()


class _TopKCombiner:
    """Tracks the top `k` rows per slot. A full slot raises its floor, so one comparison prunes most later rows."""

    def __init__(
        self, anchors: Vectors, floors: np.ndarray, uppers: np.ndarray, k: int
    ) -> None:
        self._anchors = anchors
        self._floors = floors
        self._uppers = uppers
        self._k = k
        self._kept = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, floors.dtype),
        )

    def offer(self, candidates: Vectors, same_label: bool) -> None:
        """Merge in candidates. Their ids must exceed all previous ids, so a score equal to a floor can be ignored."""
        scores = self._anchors.components @ candidates.components.T
        n_slots = self._floors.shape[1]
        eligible = (self._anchors.labels[:, None] == candidates.labels) == same_label
        eligible &= self._anchors.ids[:, None] != candidates.ids
        matches = [self._kept]
        for slot in range(n_slots):
            in_range = (
                eligible
                & (scores > self._floors[:, [slot]])
                & (scores <= self._uppers[:, [slot]])
            )
            anchor, candidate = np.divmod(np.flatnonzero(in_range), len(candidates.ids))
            matches.append(
                (
                    anchor * n_slots + slot,
                    candidates.ids[candidate],
                    scores[anchor, candidate],
                )
            )
        slot_keys, ids, match_scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((ids, -match_scores, slot_keys))
        ranks = np.arange(len(order)) - np.searchsorted(
            slot_keys[order], slot_keys[order]
        )
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._kept = slot_keys[top_k], ids[top_k], match_scores[top_k]
        self._floors.flat[slot_keys[kth]] = match_scores[kth]

    def result(self) -> tuple[np.ndarray, ...]:
        slot_keys, ids, scores = self._kept
        anchor, slot = np.divmod(slot_keys, self._floors.shape[1])
        return self._anchors.ids[anchor], slot, ids, scores.astype(np.int64)


def _growing_batches(count: int) -> Iterator[slice]:
    """Yield slices of increasing size. Early batches are small because the floors are still low and prune little."""
    start = 0
    while start < count:
        end = start + min(max(start, _INITIAL_ROW_BATCH_SIZE), _MAX_ROW_BATCH_SIZE)
        yield slice(start, end)
        start = end


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that holds every partial sum of the inner products exactly (Cauchy-Schwarz bound)."""
    bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    for dtype, bits in ((np.float32, 23), (np.float64, 52), (np.int64, 62)):
        if bound <= 2.0**bits:
            return dtype
    raise OverflowError("the scores may not fit in 64 bits; use a smaller scale")
