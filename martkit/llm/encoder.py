"""Encode batches of texts as token ids, matching the `tokenizers` library with `add_special_tokens=False`."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martkit.llm.batches import to_binary_array, sizes_to_bounds, get_byte_buffer
from martkit.llm.vocabularies import split_into_chunks, token_byte_lengths

_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 500
_MAX_CACHED_CHUNK_BYTES = 64
# Short chunks that start with whitespace and end in a visible character. When joined, no token can span two of them.
_JOINABLE_CHUNK_PATTERN = r"(?s)^[ \n].{0,40}[!-~\x{C0}-\x{7FF}]$"
# A space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer would not split.
_PLAIN_WORD_PATTERN = r"^ [A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{3A3}-\x{3CE}\x{400}-\x{481}]{1,41}$"


class Encoder:
    """Tokenizes each distinct text chunk once and keeps the most frequently used chunks in a bounded cache."""

    def __init__(
        self, definition: dict, remembered_chunks: int = _MAX_CACHED_CHUNKS
    ) -> None:
        self._definition = definition | {"model": None}
        self._remembered_chunks = remembered_chunks
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        self._token_bytes = token_byte_lengths(definition)
        # The same model without the pre-tokenizer regex, which accounts for a third of the library's runtime.
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._skips_splitter = not (
            definition["model"].get("ignore_merges") or _has_word_tokens(definition)
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    @property
    def id_count(self) -> int:
        """The maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text."""
        chunks = split_into_chunks(texts, self._definition)
        data, bounds = get_byte_buffer(
            self._ids_of(chunks.vocabulary.cast(pa.large_string())).take(chunks.codes)
        )
        return data.view("<u4"), bounds[chunks.bounds] // 4

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as one binary value, tokenizing only the cache misses."""
        chunk_idx = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_idx >= 0)
        self._uses[hits] += 1
        gather_idx = np.full(len(chunks), -1)
        gather_idx[chunk_idx[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(gather_idx < 0)
        gather_idx[misses] = len(hits) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        new_ids = self._tokenize(new_chunks)
        ids = (
            pa.concat_arrays([self._known_ids.take(hits), new_ids])
            .take(gather_idx)
            .cast(pa.large_binary())
        )
        self._remember(new_chunks, new_ids)
        # Otherwise Arrow's allocator would retain the memory of the replaced arrays for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return ids

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Cache short chunks. On overflow, keep the half used by most batches and halve counts to decay old usage."""
        cacheable_idx = np.flatnonzero(
            np.diff(get_byte_buffer(chunks)[1]) <= _MAX_CACHED_CHUNK_BYTES
        )
        cached_chunks = pa.concat_arrays([self._known, chunks.take(cacheable_idx)])
        cached_ids = pa.concat_arrays([self._known_ids, ids.take(cacheable_idx)])
        use_counts = np.concatenate([self._uses, np.ones(len(cacheable_idx), np.int32)])
        if len(cached_chunks) > self._remembered_chunks:
            top_idx = np.argsort(use_counts, kind="stable")[::-1][
                : self._remembered_chunks // 2
            ]
            cached_chunks = cached_chunks.take(top_idx)
            cached_ids = cached_ids.take(top_idx)
            use_counts = use_counts[top_idx] // 2
        self._known, self._known_ids, self._uses = cached_chunks, cached_ids, use_counts

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            return self._tokenize_each(chunks)
        is_joinable = pc.match_substring_regex(
            chunks, _JOINABLE_CHUNK_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = (
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._skips_splitter
        )
        plain_idx, joinable_idx, other_idx = map(
            np.flatnonzero,
            (is_plain, is_joinable & ~is_plain, ~is_joinable & ~is_plain),
        )
        parts = [
            self._tokenize_joined(chunks.take(plain_idx), self._unsplit),
            self._tokenize_joined(chunks.take(joinable_idx), self._tokenizer),
            self._tokenize_each(chunks.take(other_idx)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(
                np.concatenate([plain_idx, joinable_idx, other_idx]), kind="stable"
            )
        )

    def _tokenize_joined(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Tokenize concatenated words to halve the cost, then recover word boundaries from token byte lengths."""
        data, bounds = get_byte_buffer(words)
        texts = (
            part.tobytes().decode()
            for part in np.split(data, bounds[_CHUNKS_PER_CALL:-1:_CHUNKS_PER_CALL])
        )
        id_lists = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        token_bounds = sizes_to_bounds(self._token_bytes[ids])
        split_idx = np.searchsorted(token_bounds, bounds)
        # Without the pre-tokenizer regex, some models merge tokens across word boundaries.
        if not np.array_equal(token_bounds.take(split_idx, mode="clip"), bounds):
            return self._tokenize_each(words)
        return to_binary_array(ids, np.diff(split_idx))

    def _tokenize_each(self, chunks: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for batch in batched(chunks.to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL):
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
            parts.append(
                to_binary_array(ids, np.fromiter(map(len, id_lists), np.int64))
            )
        return pa.concat_arrays(parts)


def make_encoder_getter(
    spark: SparkSession, definition: dict, remembered_chunks: int = _MAX_CACHED_CHUNKS
) -> Callable[[], Encoder]:
    """Return a getter for use in tasks. Consecutive tasks on the same Python worker share one encoder.

    Only the first task loads the tokenizer and warms the cache. The encoder is stored in the worker's local copy of
    a broadcast variable, which is released when the worker moves to other work. Cache state never affects token ids.
    """
    broadcast = spark.sparkContext.broadcast({"definition": json.dumps(definition)})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                json.loads(worker_state["definition"]), remembered_chunks
            )
        return worker_state["encoder"]

    return get_encoder


def _has_word_tokens(definition: dict) -> bool:
    """Check whether any added token is alphabetic and could therefore match inside a word."""
    return any(token["content"].isalpha() for token in definition["added_tokens"])
