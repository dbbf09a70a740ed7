"""Tests for the GRU language model and its corpus statistics against Python reference implementations."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import gru, language_model, queries
from martkit.llm.language_model import (
    Architecture,
    Lexicon,
    TrainingSchedule,
    fit_language_model,
    score_documents,
)
from tests.compare import assert_rows
from tests.llm.documents import documents, edge_case_rows, generate_prose
from tests.llm.gradients import assert_gradients, random_like

SMALL_ARCHITECTURE = Architecture(
    classes=4, class_size=5, spelling_groups=6, embedding_size=4, state_size=5
)
END = 0


def reference_tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def reference_log_probability(weights, symbols, end_symbol=END) -> float:
    """Compute the log probability one symbol at a time, without splitting the sequence into windows."""
    state_size = weights["recurrent"].shape[1]
    class_size = weights["members"].shape[1]
    total, previous, state = 0.0, end_symbol, None
    for symbol in symbols:
        state = np.zeros(state_size) if previous == end_symbol else state
        input_proj = (
            weights["input"] @ weights["embedding"][previous] + weights["bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ state
        reset, update = np.split(
            1
            / (
                1
                + np.exp(-input_proj[: 2 * state_size] - hidden_proj[: 2 * state_size])
            ),
            2,
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2 * state_size :] + reset * hidden_proj[2 * state_size :]
        )
        class_id, member_id = divmod(symbol, class_size)
        for layer, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
        previous = symbol
    return total


@pytest.fixture
def weights():
    return random_like(
        gru.init_weights(np.ones((3, 4)), 4, 5, seed=0), np.random.default_rng(1)
    )


def test_hidden_state_carries_across_scoring_windows(weights, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 12, length), END] for length in (3, 0, 60, 3, 17)]
    scores = gru.log_probabilities(
        weights, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert scores == pytest.approx(
        [reference_log_probability(weights, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_numerical_gradients(weights):
    targets = np.random.default_rng(3).integers(0, 12, (9, 3))
    inputs = np.vstack([np.full(3, END), targets[:-1]])
    gradients, _ = gru.compute_gradients(
        weights, inputs, targets, np.zeros((5, 3)), END
    )
    assert_gradients(
        lambda params: -sum(
            reference_log_probability(params, sequence) for sequence in targets.T
        )
        / 27,
        weights,
        gradients,
    )


@pytest.mark.parametrize("shipped", [8, 400_000])
def test_edge_case_scores_match_reference(spark, odd_docs, monkeypatch, shipped):
    monkeypatch.setattr(language_model, "MAX_SHIPPED_WORDS", shipped)
    model = fit_language_model(odd_docs.filter("doc_id <> 6"), SMALL_ARCHITECTURE)
    counts = Counter(
        token
        for doc_id, text, _ in edge_case_rows()
        if doc_id not in (6, None)
        for token in reference_tokens(text)
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    lexicon = Lexicon(*model.lexicon.value)
    float64_weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    expected_masses = np.bincount(
        lexicon.look_up(pa.array(counts))[0],
        np.array([*counts.values()]) + 1,
        len(lexicon.masses),
    )
    expected_masses[lexicon.group_symbols] += 1
    assert expected_masses == pytest.approx(lexicon.masses)

    scored = score_documents(odd_docs, model).collect()
    expected = []
    for doc_id, text, _ in edge_case_rows():
        tokens = reference_tokens(text)
        symbols = lexicon.look_up(pa.array(tokens))[0]
        frequencies = np.array([counts[token] for token in tokens])
        base_score = np.log10(
            (frequencies + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected.append(
            (doc_id, len(tokens), int((frequencies > 0).sum()), float(base_score))
        )
        score = reference_log_probability(
            float64_weights, symbols, symbols[-1]
        ) / math.log(10)
        score += np.log10((frequencies + 1) / lexicon.masses[symbols]).sum()
        assert any(
            row.doc_id == doc_id and row.score == pytest.approx(score, rel=1e-5)
            for row in scored
        )
    assert_rows([row[:4] for row in scored], expected)


def test_model_fit_on_empty_corpus_has_no_known_words(spark, no_docs):
    model = fit_language_model(no_docs, SMALL_ARCHITECTURE)
    assert score_documents(no_docs, model).count() == 0
    (row,) = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


def test_learns_word_order(spark):
    docs = documents(
        spark, [(doc_id, "one two three four five six " * 60) for doc_id in range(200)]
    ).repartition(2)
    eval_docs = documents(
        spark,
        [
            (1, "one two three four five six " * 5),
            (2, "six five four three two one " * 5),
        ],
    )
    forwards, backwards = (
        score_documents(eval_docs, fit_language_model(docs, SMALL_ARCHITECTURE))
        .orderBy("doc_id")
        .collect()
    )
    assert backwards.score < forwards.base_score < forwards.score / 2


def test_weights_do_not_depend_on_partitions_batches_or_retries(
    spark, unreliable, configure
):
    docs = documents(spark, [(i // 2, generate_prose(i, 30)) for i in range(200)])
    schedule = TrainingSchedule(1000, max_copies=3)
    assert [training_round.copies for training_round in schedule.rounds(200 * 31)] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    retried_weights = fit_language_model(
        unreliable(docs.repartition(5)), SMALL_ARCHITECTURE, schedule=schedule
    ).weights
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    baseline_weights = fit_language_model(
        docs.coalesce(1), SMALL_ARCHITECTURE, schedule=schedule
    ).weights
    assert all(
        np.array_equal(retried_weights[name], values)
        for name, values in baseline_weights.items()
    )


def test_larger_corpus_adds_rounds_with_bounded_tokens_per_replica():
    schedules = {
        tokens: TrainingSchedule().rounds(tokens)
        for tokens in (0, 10**8, 10**10, 10**12)
    }
    assert [len(rounds) for rounds in schedules.values()] == [5, 7, 17, 503]
    for tokens, rounds in schedules.items():
        ends, replicas, _ = np.transpose(rounds)
        assert (
            ends[-1] == 1
            and replicas.max() <= 1024
            and (np.diff(ends, prepend=0) * tokens <= 2e6 * replicas).all()
        )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    train_tokens = sum(
        len(reference_tokens(text))
        for doc_id, text in texts.items()
        if not is_held_out[doc_id]
    )
    scores = queries.compute_language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in scores} == is_held_out
    assert {row.train_tokens for row in scores} == {train_tokens}
    held_out = [row for row in scores if row.held_out]
    assert (
        len(held_out) > 100
        and np.mean([row.score > row.base_score for row in held_out]) > 0.95
    )


def test_salted_join_counts_long_word_present_in_every_document(spark, as_if_large):
    long_word, num_docs, repeats = "x" * 100, 300, 40
    docs = documents(
        spark, [(doc_id, f"{long_word} " * repeats) for doc_id in range(num_docs)]
    )
    scores = score_documents(docs, fit_language_model(docs)).collect()
    total = num_docs * (repeats + 1) + 3
    base_score = repeats * math.log10((num_docs * repeats + 1) / total) + math.log10(
        (num_docs + 1) / total
    )
    assert len(scores) == num_docs
    assert all(
        row.n_known == row.n_tokens == repeats + 1
        and row.base_score == pytest.approx(base_score)
        for row in scores
    )
