"""Tests for byte-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from martkit.llm import queries
from martkit.llm.prefix_doubling import find_duplicate_windows
from martkit.llm.suffix_dedup import remove_duplicate_substrings
from martkit.workspace import create_small_df
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import documents, generate_prose


def brute_force(rows, width: int) -> list[tuple]:
    """Compute the expected results by removing every `width`-byte window that has already been seen.

    `rows` must be ordered (doc_id, text) pairs. Identical rows are treated as the same document.
    """
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", mask)],
            deduped,
        )
    return [results[row] for row in rows]


def collect_dedup_results(docs_df, **options) -> list[tuple]:
    rows = remove_duplicate_substrings(docs_df, **options).collect()
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    ]


def test_matches_brute_force_on_edge_cases(odd_docs):
    sorted_df = odd_docs.orderBy(
        asc_nulls_last("doc_id"), F.hash(col("text").cast("binary"))
    )
    assert_rows(
        collect_dedup_results(odd_docs),
        brute_force(collect_rows(sorted_df.select("doc_id", "text")), 100),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_dedup_results(no_docs) == []


def test_duplicates_require_full_window_within_one_document(spark):
    passage = generate_prose(1, 60)[:150].replace("é", "e")
    texts = [
        passage,
        passage[:99],
        passage[99:],
        f"<{passage[20:120]}>",
        passage[:60] + "#" + passage[61:],
    ]
    spans = {
        row[0]: row[2]
        for row in collect_dedup_results(documents(spark, enumerate(texts)))
    }
    assert spans == {0: [], 1: [], 2: [], 3: [(1, 101)], 4: []}


@pytest.mark.parametrize("width, seed_bytes", [(100, 25), (21, 3)])
def test_handles_near_duplicates_shared_passages_and_periodic_text(
    spark, as_if_large, width, seed_bytes
):
    rng = random.Random(width)
    shared = generate_prose(0, 45)
    texts = [
        generate_prose(1, 300),
        "ab" * 200,
        "é" * 120,
        "".join(rng.choices("ab", k=3000)),
    ]
    for seed in range(120):
        source = rng.choice(texts)
        pos = rng.randrange(len(source))
        texts.append(
            source[:pos]
            + rng.choice(
                ["x", shared, generate_prose(seed, 20), source[pos // 2 : pos]]
            )
            + source[pos:]
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs_df = documents(spark, rows).repartition(4)
    assert_rows(
        collect_dedup_results(docs_df, width=width, seed_bytes=seed_bytes),
        brute_force(rows, width),
    )


def assert_duplicate_windows(
    spark, texts: list[bytes], num_partitions: int, width: int, **options
) -> None:
    rows = [
        (doc, 0, 0, text, [{"offset": 0, "windows": len(text) - width + 1}])
        for doc, text in enumerate(texts)
    ]
    schema = "doc bigint, version int, base int, bytes binary, pieces array<struct<offset: int, windows: int>>"
    segments_df = create_small_df(spark, rows, schema).repartitionById(
        num_partitions, (-col("doc")).cast("int")
    )
    runs = find_duplicate_windows(segments_df, width, **options).collect()
    windows = {
        (doc, pos): text[pos : pos + width]
        for doc, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    }
    first_positions = {
        window: position for position, window in reversed(windows.items())
    }
    actual = sorted(
        (run.doc, run.start + offset) for run in runs for offset in range(run.windows)
    )
    assert actual == [
        position
        for position, window in windows.items()
        if first_positions[window] != position
    ]


def test_prefix_doubling_from_single_bytes_finds_all_duplicate_windows(spark):
    rng = random.Random(5)
    assert_duplicate_windows(
        spark,
        [bytes(rng.choices(b"ab", k=200)) for _ in range(6)],
        3,
        width=11,
        seed_bytes=1,
    )


def test_substring_in_every_partition_is_ranked_across_three_grouping_levels(spark):
    rng = random.Random(6)
    texts = [
        bytes(rng.choices(b"abc", k=150)) + b"all rights reserved" for _ in range(8)
    ]
    assert_duplicate_windows(spark, texts, 8, width=7, seed_bytes=2, rows_per_group=2)


def test_repeated_passages_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force(rows, 100)
    ]
    assert_rows(queries.find_repeated_passages(spark, sample_dir), expected)
