"""Find duplicate byte windows by ranking the suffixes at given positions with prefix doubling.

A string's rank is derived from the pair of ranks of its two halves. In each round, Spark sorts these pairs
with their positions, using larger offsets each time. A position is pruned as soon as one of its parts is
unique, and iteration stops when no positions remain or the ranks cover the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from martkit.llm.anchors import sliding_uint64_view, compute_fingerprints
from martkit.llm.batches import get_byte_buffer, concat_ranges, slice_batches
from martkit.workspace import materialize, temporary_copy

POSITION_COLUMNS = ["doc", "version", "start"]
ROWS_PER_GROUP = 16_384

_BLOCK_BYTES = 1 << 20
_SLOT_BITS = 24
_POSITION_DTYPE = np.dtype([("doc", "i8"), ("version", "i4"), ("start", "i4")])
_PAIRS_SCHEMA = "left bigint, right bigint, doc bigint, version int, start int, slot bigint, repeats boolean"
_BLOCKS_SCHEMA = "block bigint, stretches binary, ranks array<binary>"
_RUNS_SCHEMA = "doc bigint, version int, start int, windows int"


def find_duplicate_windows(
    stretches: DataFrame,
    width: int,
    seed_bytes: int,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Return the runs (`POSITION_COLUMNS`, `windows`) of windows that duplicate one at an earlier position.

    `stretches` contains text spans: `doc`, `version`, `base`, `bytes`, and the `pieces` (`offset`, `windows`) to
    rank. Initial ranks are fingerprints of `seed_bytes` bytes. Positions are batched into size-bounded blocks that
    deduplicate their pairs before the shuffle, so a very common string adds only one row per block to the sort.
    These rows are ranked in groups of about `rows_per_group`, which affects performance but not the result.
    """
    if rows_per_group < 2:
        raise ValueError(f"rows_per_group must be at least 2, not {rows_per_group}")
    seed_bytes = min(seed_bytes, (width + 1) // 2)
    config = _SeedConfig(_part_offsets(seed_bytes, width), seed_bytes)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BLOCK_BYTES, "bytes"):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"stretches": [stream.getvalue().to_pybytes()]})

    blocks = stretches.select("doc", "version", "base", "bytes", "pieces").mapInArrow(
        serialize_blocks, "stretches binary"
    )
    blocks = blocks.select(monotonically_increasing_id().alias("id"), "stretches")
    # The partition id starts at bit 33 of these ids. Shift it down to leave room for each block's slot bits.
    block_id = shiftright("id", 33) * (1 << 16) + col("id") % (1 << 33)
    blocks = blocks.select(
        block_id.alias("block"),
        "stretches",
        array().cast("array<binary>").alias("ranks"),
    )
    with ExitStack() as cleanup_stack:
        num_parts = len(config.offsets)
        while True:
            with cleanup_stack.pop_all():
                blocks, num_blocks = cleanup_stack.enter_context(temporary_copy(blocks))
            ranks = _rank_duplicate_pairs(
                _extract_rank_pairs(blocks, config), num_blocks, rows_per_group
            )
            if num_parts <= 2 or not num_blocks:
                return materialize(
                    _apply_ranks_to_blocks(
                        blocks, ranks, config, _Block.later_runs, _RUNS_SCHEMA
                    ),
                    "repeats",
                )
            blocks, num_parts = (
                _apply_ranks_to_blocks(
                    blocks, ranks, config, _Block.reranked, _BLOCKS_SCHEMA
                ),
                num_parts // 2,
            )


class _SeedConfig(NamedTuple):
    offsets: np.ndarray
    length: int


def _part_offsets(length: int, width: int) -> np.ndarray:
    """Return the offsets of the `length`-byte parts that merge pairwise to cover a window. The last may overlap."""
    offsets = np.array([0])
    while length < width or len(offsets) == 1:
        step = min(length, width - length)
        offsets = np.concatenate([offsets, offsets + step])
        length = length + step
    return offsets


def _compute_initial_ranks(
    batch: pa.RecordBatch, config: _SeedConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's sorted window positions and the initial ranks of each window's parts."""
    data, bounds = get_byte_buffer(batch["bytes"])
    pieces = batch["pieces"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
    )
    offsets = pieces.field("offset").to_numpy()
    window_counts = pieces.field("windows").to_numpy()
    docs, versions, bases = (
        batch[name].to_numpy()[row_indices] for name in ("doc", "version", "base")
    )
    order = np.lexsort([bases + offsets, versions, docs])
    window_counts = window_counts[order]
    positions = np.empty(window_counts.sum(), _POSITION_DTYPE)
    positions["doc"], positions["version"] = docs[order].repeat(
        window_counts
    ), versions[order].repeat(window_counts)
    positions["start"] = concat_ranges((bases + offsets)[order], window_counts)
    part_starts = (
        concat_ranges((bounds[row_indices] + offsets)[order], window_counts)[:, None]
        + config.offsets
    )
    return positions, compute_fingerprints(
        sliding_uint64_view(data), part_starts, config.length
    )


class _Block:
    """Sorted window positions and the rank pairs of their adjacent parts, dictionary-encoded into slots.

    A serialized block stores only its text and each round's slot ranks, a small fraction of the in-memory size.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table, config: _SeedConfig) -> None:
        self.number, self._stretches, self._rounds = (
            rows[name][0].as_py() for name in ("block", "stretches", "ranks")
        )
        self.positions, ranks = _compute_initial_ranks(
            pa.ipc.open_stream(self._stretches).read_next_batch(), config
        )
        self._pair_up(ranks)
        for slot_ranks in self._rounds:
            ranks = np.frombuffer(slot_ranks, np.int64)[self.slots]
            is_candidate = (ranks >= 0).all(axis=1)
            self.positions = self.positions[is_candidate]
            self._pair_up(ranks[is_candidate])

    def distinct_pairs(self) -> pa.RecordBatch:
        """Return each slot's rank pair, its first position, and whether it `repeats` within the block."""
        positions = self.positions[self.first_holders]
        columns = {
            "left": self.pairs[:, 0],
            "right": self.pairs[:, 1],
            **{name: positions[name] for name in POSITION_COLUMNS},
        }
        columns |= {"slot": self.names, "repeats": np.bincount(self.slots.ravel()) > 1}
        return pa.record_batch(
            {name: np.ascontiguousarray(values) for name, values in columns.items()}
        )

    def reranked(self, ranks: np.ndarray) -> pa.Table:
        """Return the serialized block for the next round, or an empty table if all its windows are unique."""
        block = {
            "block": [self.number],
            "stretches": [self._stretches],
            "ranks": [[*self._rounds, ranks.tobytes()]],
        }
        return pa.table(block).slice(0, int((ranks[self.slots] >= 0).all(axis=1).any()))

    def later_runs(self, ranks: np.ndarray) -> pa.Table:
        """Return runs of consecutive duplicate positions after the final round, excluding the first of each rank."""
        is_duplicate = np.ones(len(self.positions), bool)
        is_duplicate[self.first_holders[(ranks < 0) | (ranks == self.names)]] = False
        duplicates = self.positions[is_duplicate]
        doc_diff, version_diff, start_diff = (
            np.diff(duplicates[name]) for name in POSITION_COLUMNS
        )
        run_starts = np.flatnonzero(
            np.concatenate(
                [[True], (doc_diff != 0) | (version_diff != 0) | (start_diff != 1)]
            )[: len(duplicates)]
        )
        run_lengths = np.diff(run_starts, append=len(duplicates)).astype(np.int32)
        return pa.table(
            {name: duplicates[name][run_starts] for name in POSITION_COLUMNS}
            | {"windows": run_lengths}
        )

    def _pair_up(self, ranks: np.ndarray) -> None:
        pairs = ranks.reshape(-1, 2)
        slots = pa.Array.from_buffers(
            pa.binary(16), len(pairs), [None, pa.py_buffer(pairs)]
        ).dictionary_encode()
        slots = slots.indices.to_numpy()
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(slots), prepend=-1)
        )
        self.slots = slots.reshape(len(ranks), -1)
        self.pairs, self.first_holders = (
            pairs[first_indices],
            first_indices // self.slots.shape[1],
        )
        self.names = (self.number << _SLOT_BITS) + np.arange(len(first_indices))


def _extract_rank_pairs(blocks: DataFrame, config: _SeedConfig) -> DataFrame:
    def extract_distinct_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _Block(batch.slice(row), config).distinct_pairs()
            for batch in batches
            for row in range(len(batch))
        )

    return blocks.mapInArrow(extract_distinct_pairs, _PAIRS_SCHEMA)


def _rank_duplicate_pairs(
    pairs: DataFrame, max_rows_per_pair: int, rows_per_group: int
) -> DataFrame:
    """Return each `slot` with a duplicated pair, using the pair's first slot by position as its `rank`.

    If `max_rows_per_pair` exceeds `rows_per_group`, rows are salted into buckets and only the first row of each
    bucket is ranked recursively. This bounds the rows per window partition and join key as the corpus grows.
    """
    num_buckets = math.ceil(max_rows_per_pair / rows_per_group)
    salt = (
        [pmod(xxhash64("slot", lit(num_buckets)), lit(num_buckets))]
        if num_buckets > 1
        else []
    )
    pair_window = Window.partitionBy("left", "right", *salt).orderBy(*POSITION_COLUMNS)
    pair_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = col("repeats") | (count("*").over(pair_window) > 1)
    ranked = pairs.withColumns(
        {"rank": first("slot").over(pair_window), "repeats": is_duplicate}
    )
    if num_buckets <= 1:
        return ranked.filter("repeats").select("slot", "rank")
    first_per_bucket = ranked.filter(col("slot") == col("rank")).drop("rank")
    global_ranks = _rank_duplicate_pairs(
        first_per_bucket, num_buckets, rows_per_group
    ).toDF("leader", "rank")
    return (
        ranked.select("slot", col("rank").alias("leader"))
        .join(global_ranks.hint("merge"), "leader")
        .drop("leader")
    )


def _apply_ranks_to_blocks(
    blocks: DataFrame,
    ranks: DataFrame,
    config: _SeedConfig,
    func: Callable[[_Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with their ranks and apply `func` to each. Slots with a unique pair get rank -1."""

    def process_block(rows: pa.Table, block_ranks: pa.Table) -> pa.Table:
        block = _Block(rows, config)
        slot_ranks = np.full(len(block.pairs), -1)
        slot_ranks[block_ranks["slot"].to_numpy() - block.names[0]] = block_ranks[
            "rank"
        ].to_numpy()
        return func(block, slot_ranks)

    block_ranks = ranks.select(
        shiftright("slot", _SLOT_BITS).alias("owner"), "slot", "rank"
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_ranks.groupBy("owner"))
        .applyInArrow(process_block, schema)
    )
