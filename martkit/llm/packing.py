"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from martkit.llm import corpus
from martkit.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    slice_batches,
)
from martkit.llm.encoder import make_encoder_getter
from martkit.llm.pack_patterns import Pack, plan_packs
from martkit.llm.vocabularies import read_tokenizer
from martkit.operators.numbering import with_row_index
from martkit.workspace import temporary_copy

# Above this capacity, lengths are bucketed in multi-token steps to bound the histogram size and pattern count.
MAX_LENGTH_STEPS = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 8 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into pieces of `capacity` tokens; only the first can be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text yields one piece containing `eos_id`. Duplicate rows each get
    their own pieces, null ids stay null, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    get_encoder = make_encoder_getter(docs.sparkSession, read_tokenizer(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            yield _build_pieces_batch(
                batch["doc_id"],
                np.insert(ids, bounds[1:], eos_id),
                np.diff(bounds) + 1,
                capacity,
            )

    return docs.select(corpus.doc_id(), corpus.text().alias("text")).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to pieces, so that no sequence exceeds `capacity`.

    Only the `length` histogram is collected to the driver. The resulting plan is a list of slots, and pieces are
    assigned to slots with a distributed sort by length, so skewed lengths are not a bottleneck. Ties are broken by
    `doc_id`, `piece` and a full-row hash, so only identical rows are interchangeable; each is packed separately.

    Other columns pass through, but existing `sequence_id` and `offset` columns are replaced. Empty input returns
    an empty DataFrame. Raises `ValueError` if a length is outside 1 to `capacity`.
    """
    bucket_width = -(-capacity // MAX_LENGTH_STEPS)
    max_size = capacity // bucket_width
    pieces = pieces.drop("sequence_id", "offset")
    size = when(
        col("length").between(1, capacity),
        least(ceil(col("length") / bucket_width), lit(max_size)),
    )
    with temporary_copy(
        pieces.select(size.alias("size"), corpus.row_as_struct(pieces).alias("row"))
    ) as (bucketed, _):
        counts = dict(bucketed.groupBy("size").count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces have a length outside 1 to {capacity}"
            )
        sort_keys = [
            col("size"),
            col("row.doc_id"),
            col("row.piece"),
            xxhash64(col("row").cast("string")),
        ]
        indexed = with_row_index(bucketed, sort_keys, "place")
    plan = plan_packs(
        np.array([counts.get(size, 0) for size in range(max_size + 1)], np.int64)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("place"))
    offset = F.sum("row.length").over(sequence_window) - col("row.length")
    assigned = indexed.withColumn("sequence_id", _get_sequence_id(col("place"), plan))
    return assigned.withColumn("offset", offset).select(
        "row.*", "sequence_id", "offset"
    )


def add_copy_index(packed: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index to distinguish the packed pieces of documents upsampled by the mix."""
    copy_window = Window.partitionBy("doc_id", "piece").orderBy("sequence_id", "offset")
    return packed.withColumn("copy", row_number().over(copy_window) - 1)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`.

    `doc_ids` preserves null and duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = bounds_to_run_ids(sizes_to_bounds(counts))
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        ends - starts,
        to_binary_array(ids, ends - starts),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _get_sequence_id(row_index: Column, plan: list[Pack]) -> Column:
    """Map a piece's `row_index` in length-sorted order to its sequence id."""
    pack_bounds = sizes_to_bounds([pack.repeats for pack in plan])
    slots = sorted(
        (length, first_sequence_id, item_count, item_count * repeats)
        for (pattern, repeats), first_sequence_id in zip(plan, pack_bounds)
        for length, item_count in pattern
    )
    _, first_sequence_ids, items_per_sequence, slot_sizes = (
        np.array(slots, np.int64).reshape(-1, 4).T
    )
    slot_bounds = sizes_to_bounds(slot_sizes)

    @arrow_udf("bigint")
    def lookup_sequence_id(row_indices: pa.Array) -> pa.Array:
        row_indices = row_indices.to_numpy()
        slot = np.searchsorted(slot_bounds, row_indices, "right") - 1
        return pa.array(
            first_sequence_ids[slot]
            + (row_indices - slot_bounds[slot]) // items_per_sequence[slot]
        )

    return lookup_sequence_id(row_index)
