"""Tests that the encoder matches the tokenizers library's token IDs while minimizing calls to it."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martkit.llm.encoder import Encoder, make_encoder_getter
from martkit.llm.vocabularies import read_tokenizer
from tests.llm.documents import generate_prose
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE


def assert_ids_match_library(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_frequent_word_stays_cached_while_rare_words_are_evicted(monkeypatch):
    tokenized_texts = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, texts, **options):
        tokenized_texts.extend(texts)
        return original_encode(tokenizer, texts, **options)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    encoder = Encoder(read_tokenizer(BYTE_BPE), remembered_chunks=100)
    for start in range(0, 1000, 20):
        encoder.encode(
            pa.array(
                [
                    " common"
                    + "".join(f" {number}" for number in range(start, start + 20))
                ]
            )
        )
    encoder.encode(pa.array([" 0"]))
    words = "".join(tokenized_texts).split()
    assert (words.count("common"), words.count("500"), words.count("0")) == (1, 1, 2)


def test_tasks_on_same_worker_share_encoder(spark):
    get_encoder = make_encoder_getter(spark, read_tokenizer(BYTE_BPE))

    def emit_encoder_ids(batches):
        encoder_id = vars(get_encoder()).setdefault("mark", uuid.uuid4().hex)
        for _ in batches:
            yield pa.record_batch({"worker": [os.getpid()], "mark": [encoder_id]})

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    rows = (
        spark.range(num_tasks, numPartitions=num_tasks)
        .mapInArrow(emit_encoder_ids, "worker bigint, mark string")
        .collect()
    )
    assert (
        len({row.mark for row in rows}) == len({row.worker for row in rows}) < len(rows)
    )


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["byte", "word"])
@pytest.mark.parametrize("remembered_chunks", [0, 50, 10_000])
def test_ids_are_independent_of_cache_state(path, remembered_chunks):
    encoder = Encoder(read_tokenizer(path), remembered_chunks)
    tokenizer = Tokenizer.from_file(path)
    for seed in range(6):
        assert_ids_match_library(
            encoder,
            tokenizer,
            [
                generate_prose(seed, 300),
                "",
                generate_prose(seed // 2, 40),
                f"{'long' * 30} word",
            ],
        )
        assert_ids_match_library(encoder, tokenizer, [""] * (seed % 2))


def test_ids_match_library_for_all_one_and_two_byte_characters():
    chars = [chr(code_point) for code_point in range(0x800)]
    texts = [
        "".join(
            f" {word}" for word in (char, f"a{char}b", f"{char}ing", f"the{char}{char}")
        )
        for char in chars
    ]
    assert_ids_match_library(
        Encoder(read_tokenizer(BYTE_BPE)), Tokenizer.from_file(BYTE_BPE), texts
    )


@pytest.mark.parametrize(
    "change",
    ["a merge across words", "whole words first", "an added word", "no splitter"],
)
def test_ids_match_library_when_concatenating_words_is_unsafe(change):
    definition = read_tokenizer(BYTE_BPE)
    model, (special_token,) = definition["model"], definition["added_tokens"]
    definition["added_tokens"], next_id = [], len(model["vocab"])
    if change == "a merge across words":
        model["vocab"]["eĠ"] = next_id
        model["merges"].insert(0, ["e", "Ġ"])
    elif change == "whole words first":
        model["vocab"]["Ġzqxj"], model["ignore_merges"] = next_id, True
    elif change == "an added word":
        definition["added_tokens"] = [special_token | {"content": "qx"}]
    else:
        definition["pre_tokenizer"]["use_regex"] = False
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    for _ in range(2):
        assert_ids_match_library(
            encoder, tokenizer, ["see the zqxj come here", "the same", "the same"]
        )
