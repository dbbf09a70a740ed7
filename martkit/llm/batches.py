"""Helpers for processing a batch of texts within a task as NumPy arrays of bytes and word codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for every (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one run."""
    buffers = [
        None,
        pa.py_buffer(values.itemsize * sizes_to_bounds(sizes)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and the bounds of its elements."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator:
    """Yield batch slices with at most `max_bytes` of text. A row over the limit is yielded as its own slice."""
    for batch in batches:
        bounds = get_byte_buffer(
            batch if isinstance(batch, pa.Array) else batch[column]
        )[1]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, trim: str = "") -> WordBatch:
    """Split texts on ASCII whitespace, stripping the characters in `trim` from both ends of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.ascii_trim(word_lists.flatten(), trim) if trim else word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    empty_idx = np.flatnonzero(~is_nonempty.to_numpy(zero_copy_only=False))
    return _dictionary_encode(
        words.filter(is_nonempty) if len(empty_idx) else words,
        bounds - np.searchsorted(empty_idx, bounds),
    )


def split_at_word_ends(texts: pa.Array) -> WordBatch:
    """Split texts losslessly at unambiguous word boundaries.

    Splits occur before a space or line feed that follows a visible one- or two-byte character, and before a comma
    or period that follows a lowercase ASCII letter.
    """
    data, bounds = get_byte_buffer(texts)
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    last_byte = data[space_idx - 1]
    lead_byte = data[space_idx - 2]
    before_punct = data[punct_idx - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_idx[
            ((last_byte > 0x20) & (last_byte < 0x7F))
            | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
        ]
    ] = True
    is_boundary[punct_idx[(before_punct >= ord("a")) & (before_punct <= ord("z"))]] = (
        True
    )
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), pa.py_buffer(data)
    )
    return _dictionary_encode(chunks, np.searchsorted(chunk_bounds, bounds))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across tasks."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> WordBatch:
    encoded = words.dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), bounds)
