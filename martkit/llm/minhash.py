"""Compute MinHash band keys and exact Jaccard similarities over the word n-gram sets of a batch of texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.batches import (
    sizes_to_bounds,
    hash_words,
    bounds_to_run_ids,
    concat_ranges,
    mix64,
    split_words,
)

_NGRAMS_PER_PRODUCT = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and rows per band needed to find a pair at `threshold` with probability `recall`.

    More rows per band give fewer false positives, so this uses as many as `max_hashes` allows.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        collision_prob = threshold**rows_per_band
        n_bands = (
            1
            if collision_prob == 1
            else math.log1p(-recall) / math.log1p(-max(collision_prob, 1e-12))
        )
        if math.ceil(n_bands) * rows_per_band <= max_hashes:
            return math.ceil(n_bands), rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased word n-grams and each text's bounds. A text under `n` words is one n-gram."""
    words = split_words(texts)
    sizes = np.diff(words.bounds)
    padded_bounds = sizes_to_bounds(np.maximum(sizes, n))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], sizes)] = hash_words(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for offset, factor in enumerate(_odd_constants(n, 1)):
        hashes += padded[offset : offset + len(hashes)] * factor
    ngram_counts = np.diff(padded_bounds) - n + 1
    return mix64(
        hashes[concat_ranges(padded_bounds[:-1], ngram_counts)]
    ), sizes_to_bounds(ngram_counts)


def compute_band_keys(
    texts: pa.Array, n: int, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return a 64-bit key per text and band, hashed from the band index and its `rows_per_band` MinHash values."""
    hashes, bounds = hash_ngrams(texts, n)
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty(len(hashes), np.uint32)
    signatures = np.empty((n_bands * rows_per_band, len(texts)), np.uint32)
    for min_hashes, factor in zip(
        signatures, _odd_constants(n_bands * rows_per_band, 2).astype(np.uint32)
    ):
        np.minimum.reduceat(
            np.multiply(hashes32, factor, out=permuted), bounds[:-1], out=min_hashes
        )
    keys = np.repeat(_odd_constants(n_bands, 3)[:, None], len(texts), axis=1)
    for values in signatures.reshape(rows_per_band, n_bands, -1):
        keys = mix64(keys + values)
    return np.ascontiguousarray(keys.T).view(np.int64)


def compute_jaccard_matrix(
    texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarities of the full n-gram sets of the texts at indices `left` and `right`."""
    hashes, bounds = hash_ngrams(texts, n)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    flat_indices = np.sort(ngram_ids * len(texts) + bounds_to_run_ids(bounds))
    ngram_ids, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _NGRAMS_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _NGRAMS_PER_PRODUCT]))
        incidence = np.zeros((len(texts), columns[block][-1] - start + 1), np.float32)
        incidence[text_ids[block], columns[block] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _odd_constants(count: int, seed: int) -> np.ndarray:
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(
        1
    )
