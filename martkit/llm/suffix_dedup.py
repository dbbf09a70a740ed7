"""Deduplicate long byte substrings across a corpus, keeping the first occurrence of each.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022), ranking suffixes by prefix doubling. Ranking every byte position would shuffle about 60 times
the corpus size, so two exact prefilters run first: windows with a unique anchor are dropped, and only the
first of any identical segments is ranked. Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    length,
    lit,
    struct,
    substr,
    transform,
)

from martkit.llm import corpus
from martkit.llm.anchors import SEGMENT_KEYS, find_shared_pieces
from martkit.llm.prefix_doubling import find_duplicate_windows
from martkit.workspace import materialize, temporary_copy

_DOCUMENT_KEYS = ["doc", "version"]
_RESULT_TYPE = "kept binary, spans array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `width` bytes that also starts at an earlier position.

    Positions are ordered by document id, then by offset. Matches may overlap, never cross documents, and are
    evaluated against the original input. Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal
    removed ranges as `start` and `end`) and `kept` (the remaining bytes, which may end mid-character).

    Null, empty and short texts have nothing removed, and long texts are never truncated. Rows with the same id and
    text count as one document, and each receives its result. Different texts with the same id are ordered by hash,
    and null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        corpus.doc_id(), coalesce(col("text").cast("binary"), lit(b"")).alias("bytes")
    )
    texts = texts.withColumns(
        {"doc": coalesce("doc_id", lit(2**63 - 1)), "version": F.hash("bytes")}
    )
    runs = _find_repeated_windows(texts.withColumn("base", lit(0)), width, seed_bytes)

    @arrow_udf(_RESULT_TYPE)
    def remove_spans_udf(contents: pa.Array, doc_runs: pa.Array) -> pa.Array:
        deduped, spans = zip(
            *(
                _remove_spans(doc.as_py(), row.values, width)
                for doc, row in zip(contents, doc_runs)
            )
        )
        columns = [pa.array(deduped, pa.binary()), pa.array(spans, _SPANS_ARROW_TYPE)]
        return pa.StructArray.from_arrays(columns, ["kept", "spans"])

    joined = texts.join(runs, _DOCUMENT_KEYS, "left").withColumn(
        "cut", remove_spans_udf("bytes", "runs")
    )
    return joined.select(
        "doc_id",
        length("bytes").cast("bigint").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def _find_repeated_windows(texts: DataFrame, width: int, seed_bytes: int) -> DataFrame:
    """Return each document's `runs` of windows that also occur earlier, from duplicate segments or prefix doubling."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_copy(df))[0]

        shared = stage(
            find_shared_pieces(
                texts,
                _total_bytes(texts),
                width,
                reach=width * 3 // 5 + 1,
                collapse=True,
            )
        )
        segments = stage(_extract_shared_segments(texts, shared, width))
        candidates = stage(
            find_shared_pieces(
                segments,
                _total_bytes(segments),
                width,
                reach=width // 16 + 1,
                collapse=False,
            )
        )
        # Identical windows share an anchor, so this ordering co-locates most of them in a block before Spark sorts.
        candidates = (
            segments.join(candidates, SEGMENT_KEYS)
            .hint("rebalance", "anchor")
            .sortWithinPartitions("anchor")
        )
        copies = shared.select(*_DOCUMENT_KEYS, inline("pieces")).filter("is_copy")
        runs = find_duplicate_windows(candidates, width, seed_bytes).union(
            copies.select(*_DOCUMENT_KEYS, "offset", "windows")
        )
        runs = runs.groupBy(*_DOCUMENT_KEYS).agg(
            collect_list(struct("start", "windows")).alias("runs")
        )
        return materialize(runs, "runs")


def _total_bytes(segments: DataFrame) -> int:
    return segments.agg(F.sum(length("bytes"))).first()[0] or 0


def _extract_shared_segments(
    texts: DataFrame, shared: DataFrame, width: int
) -> DataFrame:
    """Return one segment row for each shared piece that is not flagged as a copy."""

    def to_segment(piece: Column) -> Column:
        content = substr("bytes", piece["offset"] + 1, piece["windows"] + width - 1)
        return struct(
            piece["offset"].alias("base"),
            piece["anchor"].alias("anchor"),
            content.alias("bytes"),
        )

    originals = shared.select(
        *_DOCUMENT_KEYS,
        F.filter("pieces", lambda piece: ~piece["is_copy"]).alias("pieces"),
    )
    deduped = texts.groupBy(*_DOCUMENT_KEYS).agg(first("bytes").alias("bytes"))
    return deduped.join(originals, _DOCUMENT_KEYS).select(
        *_DOCUMENT_KEYS, inline(transform("pieces", to_segment))
    )


def _remove_spans(
    content: bytes, runs: pa.StructArray | None, width: int
) -> tuple[bytes, list[tuple[int, int]]]:
    if runs is None:
        return content, []
    run_starts = runs.field("start").to_numpy()
    window_counts = runs.field("windows").to_numpy()
    order = np.argsort(run_starts)
    starts, ends = run_starts[order], np.maximum.accumulate(
        (run_starts + window_counts + width - 1)[order]
    )
    is_span_start = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts, ends = (
        starts[is_span_start].tolist(),
        ends[np.roll(is_span_start, -1)].tolist(),
    )
    return b"".join(
        content[start:end] for start, end in zip([0, *ends], [*starts, None])
    ), list(zip(starts, ends))
