"""Tests for token counting and sequence packing against the `tokenizers` and `sentencepiece` libraries."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm import pack_patterns, queries
from martkit.llm.batches import sum_runs
from martkit.llm.encoder import Encoder
from martkit.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from martkit.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_merges,
    count_tokens,
)
from martkit.llm.vocabularies import split_into_chunks, read_tokenizer, tokenizer_path
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.documents import edge_case_rows, with_conflicting_columns

BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
WORD_BPE = tokenizer_path("word_bpe_49k.json")
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [
    *"aB1'.,é Σ\n\t́  \x1c\x85日",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]


def library_ids(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_pieces(rows, path: str, capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, *_), ids in zip(rows, library_ids(path, [row[1] for row in rows])):
        ends = list(range(len(ids) + 1, 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array([*ids, 0][start:end], "<u4").tobytes(),
                )
            )
    return pieces


def assert_no_gaps(packed_rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and fits within `capacity`, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == np.cumsum([0, *lengths]).tolist() and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert (
        count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    )
    assert count_merges(["a"], {}) == 0


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["byte", "word"])
def test_token_counts_and_ids_match_library_on_arbitrary_text(path):
    definition = read_tokenizer(path)
    reference = Tokenizer.from_file(path)
    counter = TokenCounter(definition)
    encoder = Encoder(definition)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        chunks = split_into_chunks(pa.array(texts), definition)
        counts = np.array(
            [counter.count(chunk) for chunk in chunks.vocabulary.to_pylist()], np.int64
        )
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert sum_runs(counts[chunks.codes], chunks.bounds).tolist() == list(
            map(len, expected)
        )
        flat_ids, offsets = encoder.encode(pa.array(texts))
        assert [ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_sentencepiece_counts_match_library_on_arbitrary_text():
    counter = SentencePieceCounter(Path(PIECE_BPE).read_bytes())
    reference = SentencePieceProcessor(model_file=PIECE_BPE)
    fragments = [*FRAGMENTS, "▁", " " * 19, "<s>", "<unk>", "<0x41>", "😀", "ing"]

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.sampled_from(fragments) | st.text(max_size=2)).map("".join))
    def assert_matches_reference(text):
        assert counter.count(text) == len(reference.encode(text))

    assert_matches_reference()


def test_sentencepiece_counts_match_library_on_edge_cases(odd_docs, no_docs):
    reference = SentencePieceProcessor(model_file=PIECE_BPE)
    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_rows(count_tokens(odd_docs, PIECE_BPE), expected)
    assert count_tokens(no_docs, PIECE_BPE).count() == 0


def test_token_counts_match_library_on_edge_cases(odd_docs, no_docs):
    ids_by_doc = library_ids(WORD_BPE, [text for _, text, _ in edge_case_rows()])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text, _), ids in zip(edge_case_rows(), ids_by_doc)
    ]
    assert_rows(count_tokens(odd_docs, WORD_BPE), expected)
    assert count_tokens(no_docs, WORD_BPE).count() == 0
    assert "Exchange" not in get_physical_plan(count_tokens(no_docs, WORD_BPE))


def test_rejects_non_bpe_tokenizer(no_docs, tmp_path):
    definition = json.loads(Path(BYTE_BPE).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(definition | {"model": {"type": "Unigram"}})
    )
    with pytest.raises(ValueError, match="BPE"):
        count_tokens(no_docs, str(tmp_path / "other.json"))


@pytest.mark.parametrize(
    "path, capacity", [(BYTE_BPE, 64), (WORD_BPE, 5000)], ids=["byte", "word"]
)
def test_edge_case_documents_round_trip_through_packing(odd_docs, path, capacity):
    packed_df = pack_pieces(tokenize_into_pieces(odd_docs, path, capacity), capacity)
    pieces = packed_df.collect()
    assert_rows(
        [(*row[:4], bytes(row.ids)) for row in pieces],
        expected_pieces(edge_case_rows(), path, capacity),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_no_gaps(pieces, capacity) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_empty_input_produces_no_sequences(no_docs):
    assert (
        assemble_sequences(pack_pieces(tokenize_into_pieces(no_docs, BYTE_BPE))).count()
        == 0
    )


def test_packing_handles_skewed_lengths_and_preserves_extra_columns(spark, as_if_large):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS tokens"
    )
    pieces_df = (
        with_conflicting_columns(pieces_df)
        .drop("length")
        .withColumnRenamed("tokens", "length")
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert assert_no_gaps(packed_df.collect(), 10) == 1000
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        collect_rows(pieces_df.drop("sequence_id", "offset")),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="outside"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=10,
        )


def test_fitted_plan_finds_near_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    for pattern in [(51, 26, 23), (27, 27, 46), (40, 31, 29)]:
        np.add.at(histogram, list(pattern), 10**9)
    fitted_plan = pack_patterns.plan_packs(histogram)
    greedy_plan = pack_patterns.pack_residuals(histogram)
    assert (
        sum(pack.repeats for pack in fitted_plan)
        < 3.001e9
        < 3.1e9
        < sum(pack.repeats for pack in greedy_plan)
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 40) | st.integers(0, 10**10), min_size=1, max_size=30))
def test_plan_packs_every_item_exactly_once(counts):
    packed_counts = Counter()
    for pattern, repeats in pack_patterns.plan_packs(np.array([0, *counts])):
        assert repeats > 0 and sum(length * count for length, count in pattern) <= len(
            counts
        )
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_packing_and_token_count_queries_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual, expected = queries.build_packing_report(
        spark, sample_dir
    ).collect(), expected_pieces(rows, BYTE_BPE, 2048)
    assert_rows(
        [row[:5] for row in actual],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        assert_no_gaps(actual, 2048)
        <= 1.005 * sum(row.length for row in actual) / 2048 + 1
    )
    counts = map(len, library_ids(WORD_BPE, [row.text for row in rows]))
    expected = [(row.doc_id, count, count > 2048) for row, count in zip(rows, counts)]
    assert_rows(
        queries.count_document_tokens(spark, sample_dir).drop("n_bytes"), expected
    )
