"""Tests that every operator processes a text over 1 MiB without truncation. The embedded password is fake."""

from __future__ import annotations

import math

import pytest

from martkit.llm import (
    jaccard_join,
    quality,
    queries,
    search,
    secret_scan,
    suffix_dedup,
    token_counts,
)
from martkit.llm.language_model import fit_language_model, score_documents
from martkit.workspace import create_small_df
from tests.compare import assert_rows
from tests.llm.documents import documents, generate_prose
from tests.llm.test_language_model import SMALL_ARCHITECTURE
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, library_ids

ENDING = generate_prose(2, 40)
LONG_TEXT = f'{generate_prose(1, 175_000)} pwd = "Made!up9" {ENDING}'
WORD_COUNT = len(LONG_TEXT.split())


@pytest.fixture
def docs(spark):
    """Return a short document and a long document that has it as a suffix."""
    assert len(LONG_TEXT) > 1 << 20
    return documents(spark, [(1, ENDING), (2, LONG_TEXT)])


def test_language_model(docs):
    scores = score_documents(
        docs, fit_language_model(docs.limit(0), SMALL_ARCHITECTURE)
    )
    short_row, long_row = scores.orderBy("doc_id").collect()
    assert (
        long_row.n_tokens == WORD_COUNT + 1
        and long_row.score / long_row.n_tokens
        == pytest.approx(short_row.score / short_row.n_tokens)
    )


def test_substring_deduplication(docs):
    assert suffix_dedup.remove_duplicate_substrings(docs).filter(
        "doc_id = 2"
    ).first().kept.decode() == LONG_TEXT.removesuffix(ENDING)


def test_packing_and_token_counts(docs):
    pieces = queries.compute_packing_layout(docs).filter("doc_id = 2").collect()
    assert (
        sum(piece.length for piece in pieces)
        == len(library_ids(BYTE_BPE, [LONG_TEXT])[0]) + 1
    )
    counts = token_counts.count_tokens(docs.filter("doc_id = 2"), WORD_BPE)
    assert counts.first().n_tokens == len(library_ids(WORD_BPE, [LONG_TEXT])[0])


def test_near_duplicate_clustering(spark):
    texts = [LONG_TEXT, f"{LONG_TEXT} and more", LONG_TEXT[: len(LONG_TEXT) * 3 // 4]]
    assert_rows(
        jaccard_join.cluster_near_duplicates(documents(spark, enumerate(texts))),
        [(0, 0, 1), (1, 0, 1), (2, 2, 0)],
    )


def test_secret_redaction_and_quality_scoring(spark, docs):
    long_doc = docs.filter("doc_id = 2")
    assert secret_scan.redact_secrets(long_doc).first().text == LONG_TEXT.replace(
        "Made!up9", "[REDACTED]"
    )
    model = quality.fit_quality_model(
        docs, create_small_df(spark, [(1, 1)], "doc_id bigint, quality int"), steps=1
    )
    assert len(quality.score_quality(long_doc, model).first().attention) == math.ceil(
        WORD_COUNT / model.passage_words
    )


def test_mixing(docs):
    assert_rows(
        queries.compute_mix_plan(docs).select("doc_id", "size"),
        [(1, 40), (2, WORD_COUNT)],
    )


def test_search(spark, docs):
    search_queries = create_small_df(
        spark, [(7, "pwd")], "query_id bigint, text string"
    )
    assert_rows(
        search.search(search.build_index(docs), search_queries).select(
            "query_id", "doc_id"
        ),
        [(7, 2)],
    )
