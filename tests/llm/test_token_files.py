"""Tests for token files: lossless round trips and byte-level comparison with a scalar reference encoder."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martkit.llm import queries, stream_vbyte
from martkit.llm.token_files import (
    Header,
    decode_file,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import (
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, library_ids

NUMBERS = st.sampled_from([8, 16, 24, 32]).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


def reference_encode(values: list[int]) -> tuple[bytes, bytes]:
    padded = values + [0] * (-len(values) % 4)
    codes = [
        value.to_bytes(max(1, -(-value.bit_length() // 8)), "little")
        for value in padded
    ]
    control = (
        sum(len(code) - 1 << 2 * i for i, code in enumerate(group))
        for group in batched(codes, 4)
    )
    return bytes(control), b"".join(codes)


@given(
    st.lists(
        NUMBERS
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1])
    )
)
def test_stream_vbyte_matches_reference_and_round_trips(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert (control, data) == reference_encode(values)
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_round_trips_large_input():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**32, 200_003) >> rng.integers(0, 32, 200_003)
    assert np.array_equal(
        stream_vbyte.decode(*stream_vbyte.encode(values), len(values)), values
    )


@pytest.mark.parametrize(
    "tokenizer, end_id", [(BYTE_BPE, 2), (WORD_BPE, 70_000)], ids=["16 bits", "32 bits"]
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, end_id
):
    rows = [
        *edge_case_rows(),
        (9, generate_prose(1, 200_000)),
        *((i, generate_prose(i, 30)) for i in range(200, 400)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows).repartition(3))
    write_token_files(docs_df, str(tmp_path), tokenizer, end_id, tokens_per_file=50_000)
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = zip(
        (row[0] for row in rows), library_ids(tokenizer, [row[1] for row in rows])
    )
    assert_rows(
        [
            (row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
            for row in actual
        ],
        [(doc_id, len(ids) + 1, [*ids, end_id]) for doc_id, ids in expected],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write small token files and return their directory and each document's token IDs, in doc_id order."""
    output_dir = tmp_path_factory.mktemp("tokens")
    texts = [generate_prose(i, 40) for i in range(300)]
    write_token_files(
        documents(spark, enumerate(texts)),
        str(output_dir),
        BYTE_BPE,
        2,
        tokens_per_file=3000,
    )
    return output_dir, [[*ids, 2] for ids in library_ids(BYTE_BPE, texts)]


def test_shards_store_encoded_frequency_ranks_in_path_order(written):
    output_dir, ids_by_doc = written
    counts = Counter(token for ids in ids_by_doc for token in ids)
    doc_ids = []
    by_rank = sorted(counts, key=lambda token: (-counts[token], token))
    for path in sorted(output_dir.glob("shards/*/part-*")):
        content = path.read_bytes()
        header, shard_docs = (
            Header(*struct.unpack_from(">6Q", content, 8)),
            decode_file(content).doc_ids.tolist(),
        )
        assert header.tokens <= 3000
        assert np.frombuffer(content, "<u4", header.ranks, 56).tolist() == by_rank
        control, data = reference_encode(
            [by_rank.index(token) for doc in shard_docs for token in ids_by_doc[doc]]
        )
        assert content.endswith(control + data + b"\n")
        doc_ids += shard_docs
    assert doc_ids == list(range(300))


def test_detects_corrupt_and_missing_shards(spark, written, tmp_path):
    first_shard, *other_shards = sorted(written[0].glob("shards/*/part-*"))
    content = first_shard.read_bytes()
    for corrupted in (
        content[:-9],
        content[:-9] + bytes([content[-9] ^ 1]) + content[-8:],
        b"text",
        content[1:],
    ):
        with pytest.raises(ValueError, match="token file"):
            decode_file(corrupted)
    (tmp_path / "shards").mkdir()
    for path in [*(shard.parent for shard in other_shards), written[0] / "index"]:
        (tmp_path / path.relative_to(written[0])).symlink_to(path)
    with pytest.raises(FileNotFoundError, match=f"index lists {len(other_shards) + 1}"):
        read_token_files(spark, str(tmp_path))


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), BYTE_BPE, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_write_handles_task_retries_and_duplicate_rows(
    spark, as_if_large, unreliable, tmp_path
):
    docs_df = documents(spark, [(5, "one and the same")] * 400).repartition(2)
    write_token_files(unreliable(docs_df), str(tmp_path), BYTE_BPE, 2)
    assert sorted(
        collect_rows(read_token_files(spark, str(tmp_path)).select("start"))
    ) == list(zip(range(0, 2000, 5)))
    assert len(list(tmp_path.glob("shards/*/part-*"))) > 1


def test_token_export_matches_library_on_sample_data(spark, sample_dir):
    rows = sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = [
        np.array([*ids, 2], "<u4")
        for ids in library_ids(BYTE_BPE, [row.text for row in rows])
    ]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, ids_by_doc)
    ]
    assert_rows(queries.export_token_ids(spark, sample_dir), expected)
