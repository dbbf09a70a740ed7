"""Exact BM25 top-k search over one shard of an inverted index, using block-max WAND pruning.

Block-max WAND (Ding and Suel, 2011) scores a document only if the maxima of the posting blocks covering it sum to at
least the current k-th best score. This implementation finds all such pivots in a shard with vectorized operations
instead of cursors. Blocks are document ranges, and a query handles its posting lists in three ways:

- Dense lists, whose blocks have the minimum width, are never scanned. Their block maxima contribute to every bound.
- Lists whose combined maxima stay below the threshold cannot produce a pivot. When it is cheaper than a scan, they
  are skipped and only looked up at the pivots whose block-max bound can still reach the threshold.
- All other lists are scanned. For a document-length query, that covers most of its terms but few of their postings.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.batches import (
    sizes_to_bounds,
    hash_words,
    bounds_to_run_ids,
    concat_ranges,
    split_words,
)

SCORE_DECIMALS = 6

_MIN_BLOCK_BITS = 3
_MIN_BLOCKED_POSTINGS = 8
# One random lookup costs as much as scanning this many postings sequentially.
_LOOKUP_COST = 4
_INITIAL_PIVOTS = 32
_QUERY_BATCH_SIZE = 256
# Retain pivots whose bound misses the threshold only because of rounding, so ties are never lost.
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


class Postings(NamedTuple):
    """Posting lists for the sorted `terms`, concatenated in `documents` and `frequencies`, with lengths in `sizes`."""

    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray


class WeightedTerms(NamedTuple):
    """The sorted distinct terms of a set of queries, with their weights."""

    terms: np.ndarray
    weights: np.ndarray


class Hits(NamedTuple):
    """The current top documents, sorted by descending score and then ascending id."""

    scores: np.ndarray = np.zeros(0)
    doc_ids: np.ndarray = np.zeros(0, np.int64)


def invert(texts: pa.Array) -> tuple[Postings, np.ndarray]:
    """Build an inverted index, returning the postings and each text's length in terms.

    A term is a lowercased word with surrounding ASCII punctuation stripped, identified by its 64-bit hash.
    """
    words = split_words(texts, trim=string.punctuation)
    terms, term_idx = np.unique(
        hash_words(pc.utf8_lower(words.vocabulary)).view(np.int64), return_inverse=True
    )
    keys = term_idx[words.codes] * len(texts) + bounds_to_run_ids(words.bounds)
    keys.sort()
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    list_ids, documents = np.divmod(keys[run_starts], len(texts))
    columns = (
        np.bincount(list_ids, minlength=len(terms)),
        documents,
        np.diff(run_starts, append=len(keys)),
    )
    return Postings(terms, *(column.astype(np.int32) for column in columns)), np.diff(
        words.bounds
    ).astype(np.int32)


def block_maxima(postings: Postings, n_documents: int) -> np.ndarray:
    """Return each posting block's max term frequency, which bounds scores for any BM25 parameters and statistics."""
    bits, block_offsets = _block_layout(postings.sizes, n_documents)
    list_ids = bounds_to_run_ids(sizes_to_bounds(postings.sizes))
    maxima = np.zeros(block_offsets[-1], np.int32)
    positions = np.flatnonzero((postings.sizes >= _MIN_BLOCKED_POSTINGS)[list_ids])
    blocks = block_offsets[list_ids[positions]] + (
        postings.documents[positions] >> bits[list_ids[positions]]
    )
    np.maximum.at(maxima, blocks, postings.frequencies[positions])
    return maxima


def _block_layout(sizes: np.ndarray, n_documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's log2 block width and first block offset. Blocks are sized to average at least one posting."""
    bits = np.ceil(np.log2(n_documents / sizes)).astype(np.int64).clip(_MIN_BLOCK_BITS)
    return bits, sizes_to_bounds(
        np.where(sizes >= _MIN_BLOCKED_POSTINGS, (n_documents - 1 >> bits) + 1, 0)
    )


class Shard:
    """An index shard prepared for a set of queries. Counts the documents `evaluated` and the sparse postings `read`."""

    def __init__(
        self,
        postings: Postings,
        maxima: np.ndarray,
        doc_ids: np.ndarray,
        damping: np.ndarray,
        queries: WeightedTerms,
    ) -> None:
        """Precompute each posting's impact, `weight * frequency / (frequency + damping)`, with per-document damping."""
        self.doc_ids = doc_ids
        self._damping = damping
        self.evaluated = 0
        self.read = 0
        _, matched, term_idx = np.intersect1d(
            queries.terms, postings.terms, assume_unique=True, return_indices=True
        )
        self._list_of = np.full(len(queries.terms), -1)
        self._list_of[matched] = np.arange(len(term_idx))
        self._weights = queries.weights[matched]
        self._sizes = postings.sizes[term_idx]
        self._maxima = maxima
        self._bits, self._firsts = (
            values[term_idx] for values in _block_layout(postings.sizes, len(doc_ids))
        )

        positions = concat_ranges(
            sizes_to_bounds(postings.sizes)[term_idx], self._sizes
        )
        offsets = sizes_to_bounds(self._sizes)
        list_ids = bounds_to_run_ids(offsets)
        documents = postings.documents[positions].astype(np.int64)
        impacts = self._impacts(
            list_ids, postings.frequencies[positions], damping[documents]
        )
        self._lists = _to_binary_array(documents, offsets), _to_binary_array(
            impacts, offsets
        )
        self._cells = list_ids * len(doc_ids) + documents
        self._cell_impacts = impacts
        self._list_maxima = np.maximum.reduceat(impacts, offsets[:-1])

        is_dense = (self._bits == _MIN_BLOCK_BITS) & (
            self._sizes >= _MIN_BLOCKED_POSTINGS
        )
        dense = np.flatnonzero(is_dense)
        in_dense = is_dense[list_ids]
        self._dense_number = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((len(doc_ids), len(dense)))
        self._dense[documents[in_dense], self._dense_number[list_ids[in_dense]]] = (
            impacts[in_dense]
        )
        min_damping = np.minimum.reduceat(
            damping, np.arange(0, len(doc_ids), 1 << _MIN_BLOCK_BITS)
        )
        frequencies = maxima[self._firsts[dense, None] + np.arange(len(min_damping))]
        self._dense_maxima = self._impacts(dense[:, None], frequencies, min_damping)

    def search(
        self, codes: np.ndarray, offsets: np.ndarray, hits: list[Hits], k: int
    ) -> None:
        """Update each query's top-k `hits` in place. Query i has the term indices `codes[offsets[i]:offsets[i + 1]]`.

        Posting lists are skipped in query order, so each query should list its most frequent terms first.
        """
        for start in range(0, len(hits), _QUERY_BATCH_SIZE):
            batch = offsets[start : start + _QUERY_BATCH_SIZE + 1]
            list_ids = self._list_of[codes[batch[0] : batch[-1]]]
            list_ids, query_ids = (
                list_ids[list_ids >= 0],
                bounds_to_run_ids(batch)[list_ids >= 0],
            )
            dense_idx = self._dense_number[list_ids]
            has_dense = np.zeros((len(batch) - 1, self._dense.shape[1]))
            has_dense[query_ids[dense_idx >= 0], dense_idx[dense_idx >= 0]] = 1
            sparse = np.split(
                list_ids[dense_idx < 0],
                np.searchsorted(query_ids[dense_idx < 0], np.arange(1, len(batch) - 1)),
            )
            for query, query_args in enumerate(
                zip(sparse, has_dense, has_dense @ self._dense_maxima), start
            ):
                hits[query] = self._answer(*query_args, hits[query], k)

    def _answer(
        self,
        sparse: np.ndarray,
        has_dense: np.ndarray,
        block_bounds: np.ndarray,
        hits: Hits,
        k: int,
    ) -> Hits:
        """Score pivots in batches, highest bound first. Each batch raises the threshold and prunes more of the rest."""
        dense_bounds = np.repeat(block_bounds, 1 << _MIN_BLOCK_BITS)[
            : len(self.doc_ids)
        ]
        partial, bounds, skipped = self._bounds(
            sparse, dense_bounds, _pruning_threshold(hits, k)
        )
        pivots = np.flatnonzero(bounds > _pruning_threshold(hits, k))
        batch_size = max(k, _INITIAL_PIVOTS)
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            scores = (
                partial[batch]
                + self._dense[batch] @ has_dense
                + (self._look_up(skipped, batch) if len(skipped) else 0)
            )
            hits = _merge_top_k(hits, scores, self.doc_ids[batch], k)
            pivots = pivots[bounds[pivots] > _pruning_threshold(hits, k)]
            batch_size = 4 * batch_size
            self.evaluated += len(batch)
        return hits

    def _bounds(
        self, sparse: np.ndarray, dense_bounds: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return partial document scores from the scanned lists, an upper bound per pivot, and the skipped lists."""
        cumulative_bounds = np.cumsum(self._list_maxima[sparse])
        is_skipped = (cumulative_bounds <= threshold) & (
            self._sizes[sparse] >= _MIN_BLOCKED_POSTINGS
        )
        skipped = sparse[is_skipped]
        partial = self._read(sparse[~is_skipped], np.zeros(len(self.doc_ids)))
        bounds = partial + dense_bounds
        if not len(skipped):
            return partial, bounds, skipped
        is_pivot = bounds > threshold - cumulative_bounds[is_skipped][-1]
        if (
            np.count_nonzero(is_pivot) * len(skipped) * _LOOKUP_COST
            > self._sizes[skipped].sum()
        ):
            partial = self._read(skipped, partial)
            return partial, partial + dense_bounds, skipped[:0]
        pivots = np.flatnonzero(is_pivot)
        list_ids = skipped[:, None]
        frequencies = self._maxima[
            self._firsts[list_ids] + (pivots >> self._bits[list_ids])
        ]
        bounds[pivots] += self._impacts(
            list_ids, frequencies, self._damping[pivots]
        ).sum(axis=0)
        return partial, bounds, skipped

    def _impacts(
        self, list_ids: np.ndarray, frequencies: np.ndarray, damping: np.ndarray
    ) -> np.ndarray:
        return (
            self._weights[list_ids] * frequencies / np.maximum(frequencies + damping, 1)
        )

    def _read(self, list_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        indices = pa.array(list_ids)
        documents, impacts = (
            column.take(indices).buffers()[2] for column in self._lists
        )
        np.add.at(scores, np.frombuffer(documents, np.int64), np.frombuffer(impacts))
        self.read += len(impacts) // scores.itemsize
        return scores

    def _look_up(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        keys = list_ids[:, None] * len(self.doc_ids) + documents
        positions = np.searchsorted(self._cells[:-1], keys)
        return np.where(
            self._cells[positions] == keys, self._cell_impacts[positions], 0
        ).sum(axis=0)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list into a binary value, plus a trailing empty one, so Arrow gathers whole lists by memory copy."""
    offsets = np.append(bounds, bounds[-1]) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _pruning_threshold(hits: Hits, k: int) -> float:
    return (
        max(hits.scores[-1] - _SCORE_TOLERANCE, 0.0) if len(hits.scores) == k else 0.0
    )


def _merge_top_k(hits: Hits, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> Hits:
    above_threshold = scores > _pruning_threshold(hits, k)
    if not above_threshold.any():
        return hits
    scores = np.concatenate(
        [hits.scores, scores[above_threshold].round(SCORE_DECIMALS)]
    )
    doc_ids = np.concatenate([hits.doc_ids, doc_ids[above_threshold]])
    order = np.lexsort((doc_ids, -scores))[:k]
    return Hits(scores[order], doc_ids[order])
