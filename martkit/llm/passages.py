"""Split texts into passages and extract language-agnostic features from each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.batches import (
    sizes_to_bounds,
    get_byte_buffer,
    hash_words,
    bounds_to_run_ids,
    concat_ranges,
    mix64,
    split_words,
    sum_runs,
)

_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 2
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64

NUM_STYLE_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + 4
NUM_FEATURES = NUM_STYLE_FEATURES + _WORD_BUCKETS


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row bounds of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words yields one
    passage. The features are, in order: byte class and word length frequencies, the duplicate word rate within
    the passage, the rate of trigrams seen earlier in the text, passage and text sizes, and hashed word frequencies.
    """
    words = split_words(texts)
    text_sizes = np.diff(words.bounds)
    counts = np.maximum(1, -(-text_sizes // passage_words))
    passage_bounds = sizes_to_bounds(counts)
    text_idx = bounds_to_run_ids(passage_bounds)
    idx_in_text = concat_ranges(np.zeros_like(counts), counts)
    word_bounds = np.append(
        words.bounds[text_idx] + idx_in_text * text_sizes[text_idx] // counts[text_idx],
        len(words.codes),
    )
    passage_ids = bounds_to_run_ids(word_bounds)
    passage_sizes = np.diff(word_bounds)

    vocab_hashes = hash_words(words.vocabulary)
    length_buckets = (
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _WORD_LENGTHS) - 1
    )
    hash_buckets = (vocab_hashes % _WORD_BUCKETS).astype(np.int64)
    word_hashes = vocab_hashes[words.codes]
    trigrams = mix64(mix64(word_hashes) + np.roll(word_hashes, 1)) + np.roll(
        word_hashes, 2
    )
    has_trigram = concat_ranges(np.zeros_like(text_sizes), text_sizes) >= 2
    is_duplicate_trigram = np.zeros(len(trigrams), bool)
    is_duplicate_trigram[has_trigram] = _is_duplicate_in_group(
        trigrams[has_trigram], text_idx[passage_ids][has_trigram]
    )
    columns = [
        _byte_class_features(texts, word_bounds, passage_bounds),
        _sqrt_class_frequencies(
            passage_ids, length_buckets[words.codes], len(passage_sizes), _WORD_LENGTHS
        ),
        sum_runs(_is_duplicate_in_group(word_hashes, passage_ids), word_bounds)
        / np.maximum(passage_sizes, 1),
        sum_runs(is_duplicate_trigram, word_bounds) / np.maximum(passage_sizes, 1),
        np.log1p(passage_sizes) / 4,
        np.log1p(text_sizes[text_idx]) / 8,
        _sqrt_class_frequencies(
            passage_ids, hash_buckets[words.codes], len(passage_sizes), _WORD_BUCKETS
        ),
    ]
    return np.column_stack(columns).astype(np.float32), passage_bounds


def _sqrt_class_frequencies(
    passage_ids: np.ndarray, classes: np.ndarray, n_passages: int, n_classes: int
) -> np.ndarray:
    """Return relative class frequencies per passage, square-rooted so that rare classes still contribute."""
    counts = np.bincount(
        passage_ids * n_classes + classes, minlength=n_passages * n_classes
    ).reshape(-1, n_classes)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _byte_class_features(
    texts: pa.Array, word_bounds: np.ndarray, passage_bounds: np.ndarray
) -> np.ndarray:
    data, text_bounds = get_byte_buffer(texts)
    is_non_space = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_non_space = np.concatenate([[False], is_non_space])
    follows_non_space[text_bounds] = False
    word_starts = np.append(
        np.flatnonzero(is_non_space & ~follows_non_space[:-1]), len(data)
    )
    byte_bounds = word_starts[word_bounds]
    byte_bounds[passage_bounds] = text_bounds
    byte_to_class = np.where(
        np.arange(256) < 0x80, _BYTE_CLASSES - 2, _BYTE_CLASSES - 1
    ).astype(np.uint8)
    for class_id, group in enumerate(_BYTE_GROUPS):
        byte_to_class[list(group.encode())] = class_id
    return _sqrt_class_frequencies(
        bounds_to_run_ids(byte_bounds),
        byte_to_class[data],
        len(byte_bounds) - 1,
        _BYTE_CLASSES,
    )


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred earlier in the same group."""
    index_bits = len(hashes).bit_length()
    keys = mix64(hashes + group_ids.astype(np.uint64)) << index_bits
    sorted_keys = np.sort(keys | np.arange(len(hashes), dtype=np.uint64))
    duplicate_keys = sorted_keys[1:][
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    ]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys & np.uint64((1 << index_bits) - 1)] = True
    return is_duplicate
