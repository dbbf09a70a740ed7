"""Find candidate regions for duplicate byte windows in a corpus, using a small sample of positions.

Each window has an anchor: its substring with the minimum hash (a minimizer; Roberts et al., 2004).
The anchor depends only on the window's bytes, so a window whose anchor occurs nowhere else is unique.
Adjacent windows usually share an anchor, and such a run of windows is called a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from martkit.llm.batches import get_byte_buffer, mix64, slice_batches

SEGMENT_KEYS = ["doc", "version", "base"]

_SLICE_BYTES = 8 << 20
_POSITION_BITS = 16
_ANCHORS_PER_BUCKET = 500_000
_RECORD_DTYPE = np.dtype(
    {
        "names": ["anchor", "content", *SEGMENT_KEYS, "offset", "windows", "is_copy"],
        "formats": ["i8", "i8", "i8", "i4", "i4", "i4", "i4", "?"],
    }
)
_PIECE_FIELDS = ["anchor", *SEGMENT_KEYS, "offset", "windows", "is_copy"]
_PIECES_SCHEMA = "anchor bigint, doc bigint, version int, base int, offset int, windows int, is_copy boolean"


def find_shared_pieces(
    segments_df: DataFrame,
    total_bytes: int,
    window_size: int,
    reach: int,
    collapse: bool,
) -> DataFrame:
    """Find pieces that share an anchor with another piece, in segments of `bytes` keyed by `SEGMENT_KEYS`.

    Return one row per segment with shared pieces. Each entry of `pieces` holds the `offset` of its first window,
    its number of `windows` and its `anchor`. The anchor is selected from `reach` substrings of a window; a smaller
    `reach` samples more anchors and retains fewer candidate windows.
    With `collapse`, byte-identical pieces count once, and occurrences after the first are flagged `is_copy`.
    """
    num_partitions = int(
        segments_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        num_partitions, 2 * total_bytes // (reach + 1) // _ANCHORS_PER_BUCKET
    )

    def bucket_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "bytes"):
            yield _bucket_records(
                *_split_unique_and_shared(
                    _build_piece_records(batch, window_size, reach, collapse), collapse
                ),
                num_buckets,
            )

    def filter_shared(table: pa.Table) -> pa.Table:
        records = get_byte_buffer(table["records"].combine_chunks())[0].view(
            _RECORD_DTYPE
        )
        if table["bucket"][0].as_py() >= 0:
            records = _split_unique_and_shared(records, collapse)[1]
        records = records[records["windows"] > 0]
        return pa.table(
            {name: np.ascontiguousarray(records[name]) for name in _PIECE_FIELDS}
        )

    bucketed_df = segments_df.select(*SEGMENT_KEYS, "bytes").mapInArrow(
        bucket_pieces, "bucket bigint, records binary"
    )
    shared_df = (
        bucketed_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_shared, _PIECES_SCHEMA)
    )
    pieces = collect_set(struct("offset", "windows", "anchor", "is_copy"))
    return shared_df.groupBy(*SEGMENT_KEYS).agg(pieces.alias("pieces"))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the buffer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def compute_fingerprints(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each start in a `sliding_uint64_view` to 64 bits. Collision-free up to 8 bytes."""
    fingerprints = np.zeros(starts.shape, np.uint64)
    for offset in range(0, length, 8):
        fingerprints = mix64(
            fingerprints
            ^ (uint64_view[starts + offset] & _low_bytes_mask(length - offset))
        )
    return fingerprints.view(np.int64)


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * min(num_bytes, 8)) - 1)


def _build_piece_records(
    batch: pa.RecordBatch, window_size: int, reach: int, with_content_hash: bool
) -> np.ndarray:
    data, bounds = get_byte_buffer(batch["bytes"])
    if len(data) < window_size:
        return np.zeros(0, _RECORD_DTYPE)
    uint64_view = sliding_uint64_view(data)
    anchor_bytes = window_size - reach + 1
    run_starts, anchor_positions = _find_minimizers(
        uint64_view[: len(data) - anchor_bytes + 1], reach, anchor_bytes
    )
    ends = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([run_starts, bounds, ends]), kind="stable")
    row_indices = np.searchsorted(bounds[1:-1], split_points[:-1], "right")
    is_piece = (split_points[:-1] < ends[row_indices]) & (np.diff(split_points) > 0)
    starts = split_points[:-1][is_piece]
    row_indices = row_indices[is_piece]
    records = np.zeros(len(starts), _RECORD_DTYPE)
    records["anchor"] = compute_fingerprints(
        uint64_view,
        anchor_positions[np.searchsorted(run_starts, starts, "right") - 1],
        anchor_bytes,
    )
    records["offset"], records["windows"] = (
        starts - bounds[row_indices],
        np.diff(split_points)[is_piece],
    )
    for name in SEGMENT_KEYS:
        records[name] = batch[name].to_numpy()[row_indices]
    if with_content_hash:
        # A piece has at most `reach` windows, so its first window and its last `reach` bytes cover it.
        suffix_hashes = compute_fingerprints(
            uint64_view, starts + records["windows"] - 1 + window_size - reach, reach
        )
        prefix_hashes = (
            compute_fingerprints(uint64_view, starts, window_size) + records["windows"]
        )
        records["content"] = (
            mix64(prefix_hashes.view(np.uint64)).view(np.int64) ^ suffix_hashes
        )
    return records


def _find_minimizers(
    uint64_view: np.ndarray, reach: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the minimizer (leftmost minimum of `reach` hashes) changes, and its new positions."""
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
    step = (1 << _POSITION_BITS) - reach + 1
    run_starts, anchor_positions = [], []
    for block_start in range(0, len(uint64_view) - reach + 1, step):
        min_hashes = (
            uint64_view[block_start : block_start + len(positions)]
            & _low_bytes_mask(anchor_bytes)
        ) * np.uint64(0x9E3779B97F4A7C15)
        min_hashes = min_hashes & ~positions[-1] | positions[: len(min_hashes)]
        covered = 1
        while covered < reach:
            shift = min(covered, reach - covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift
        change_offsets = np.flatnonzero(
            np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        )
        run_starts.append(block_start + change_offsets)
        anchor_positions.append(
            block_start + (min_hashes[change_offsets] & positions[-1]).astype(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    anchor_positions = np.concatenate(anchor_positions)
    is_new = np.diff(anchor_positions, prepend=-1) != 0
    return run_starts[is_new], anchor_positions[is_new]


def _split_unique_and_shared(
    records: np.ndarray, collapse: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Split records into those with a unique anchor and the rest, which are sorted by anchor with copies last."""
    order = np.argsort(records["anchor"])
    is_unique = np.empty(len(records), bool)
    is_unique[order] = _has_unique_anchor(records["anchor"][order])
    unique, shared = records[is_unique], records[order[~is_unique[order]]]
    if not collapse:
        return unique, shared
    sort_keys = ["anchor", "content", *SEGMENT_KEYS, "offset"]
    shared = shared[np.lexsort([shared[name] for name in reversed(sort_keys)])]
    # Duplicate input rows yield the same piece at the same position. Deduplicate so it is not flagged as a copy.
    shared = shared[_is_run_start(*(shared[name] for name in sort_keys))]
    is_first = _is_run_start(shared["anchor"], shared["content"])
    originals = shared[is_first]
    copies = shared[~is_first]
    copies["is_copy"], copies["anchor"], copies["content"] = True, 0, 0
    is_unique = _has_unique_anchor(originals["anchor"])
    return np.concatenate([unique, originals[is_unique]]), np.concatenate(
        [originals[~is_unique], copies]
    )


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _has_unique_anchor(sorted_anchors: np.ndarray) -> np.ndarray:
    is_start = _is_run_start(sorted_anchors)
    return is_start & np.roll(is_start, -1)


def _bucket_records(
    unique: np.ndarray, shared: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket a batch's records by anchor and serialize each bucket.

    Records already `shared` within the batch need no further comparison and go to a dedicated negative bucket. One
    zero-window sentinel per anchor represents them, so a hot anchor adds only one record per batch to its bucket,
    which limits skew.
    """
    anchors = shared["anchor"][~shared["is_copy"]]
    sentinels = np.zeros(_is_run_start(anchors).sum(), _RECORD_DTYPE)
    sentinels["anchor"] = anchors[_is_run_start(anchors)]
    candidates = np.concatenate([unique, sentinels])
    bucket_ids = candidates["anchor"] % num_buckets
    order = np.argsort(bucket_ids)
    distinct_bucket_ids, bucket_starts = np.unique(bucket_ids[order], return_index=True)
    buckets = dict(
        zip(
            distinct_bucket_ids.tolist(), np.split(candidates[order], bucket_starts[1:])
        )
    )
    if len(shared):
        buckets[-1 - hash(shared[0].tolist()) % (1 << 62)] = shared
    columns = [
        pa.array(buckets, pa.int64()),
        pa.array([bucket.tobytes() for bucket in buckets.values()], pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "records"])
