"""Score whole documents with a gated recurrent language model trained on the corpus itself.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network predicts
a symbol: either one of the most frequent words or, for any other word, its spelling group. A group's probability
is divided among its words by add-one smoothed counts, with one extra count reserved for unknown words. The
counts cover the full vocabulary and are stored in a table, so only the network has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from martkit.llm import corpus, gru
from martkit.llm.batches import (
    WordBatch,
    to_binary_array,
    sizes_to_bounds,
    get_byte_buffer,
    to_list_array,
    mix64,
    slice_batches,
    split_words,
    sum_runs,
)
from martkit.llm.optimizer import Adam, Weights
from martkit.operators.joins import inner_join
from martkit.workspace import materialize, materialize_with_metrics

END = ""
# Limits on the number and byte length of broadcast words. All other words are looked up with a join.
MAX_SHIPPED_WORDS = 400_000
MAX_SHIPPED_WORD_BYTES = 64

_SLICE_BYTES = 12 << 20
_SYMBOLS_AT_ONCE = 1 << 22
_MIN_DOUBLINGS = 4
_WEIGHT_UNIT = 2.0**-30
_SCORES_TYPE = "n_tokens bigint, n_known bigint, log_counts double, log_rest double, rare array<string>"


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Of the `classes * class_size` symbols, `spelling_groups` are reserved for rarer words."""

    classes: int = 32
    class_size: int = 32
    spelling_groups: int = 384
    embedding_size: int = 16
    state_size: int = 24
    window: int = 16


class TrainingRound(NamedTuple):
    """Settings for one round, covering documents whose hash (scaled to 0-1) is below `end` and not in an earlier round."""

    end: float
    copies: int
    rate: float


@dataclass(frozen=True)
class TrainingSchedule:
    """Data-parallel schedule for an epoch: in each round, model replicas train on separate shards and are averaged.

    Each replica trains on at most about `tokens_per_copy` tokens. Rounds start with one replica and double in size up
    to `max_copies`, the number of cores that training can use. A larger corpus therefore takes more rounds.
    """

    tokens_per_copy: int = 2_000_000
    max_copies: int = 1024
    rate: float = 0.01

    def rounds(self, tokens: int) -> list[TrainingRound]:
        """Return one epoch's rounds. After 10% of the corpus, the learning rate decays inversely with the fraction seen."""
        doublings = max(_MIN_DOUBLINGS, (tokens // self.tokens_per_copy).bit_length())
        rounds = []
        for start, end in pairwise(
            [0.0, *(0.5**power for power in range(doublings, -1, -1))]
        ):
            n_shards = max(1, math.ceil((end - start) * tokens / self.tokens_per_copy))
            bounds = np.linspace(
                start, end, math.ceil(n_shards / self.max_copies) + 1
            ).tolist()
            n_replicas = math.ceil(n_shards / (len(bounds) - 1))
            rounds += [
                TrainingRound(upper, n_replicas, self.rate / max(1, 10 * lower))
                for lower, upper in pairwise(bounds)
            ]
        return rounds


class Lexicon(NamedTuple):
    """Frequent words (end token first) with their counts and symbols, plus group symbols and per-symbol masses."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    group_symbols: np.ndarray
    masses: np.ndarray

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.masses) - 1)

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is -1 for words that are not in the lexicon."""
        indices = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        fallback_symbols = self.group_symbols[
            _assign_spelling_groups(vocabulary, len(self.group_symbols))
        ]
        return np.where(indices < 0, fallback_symbols, self.symbols[indices]), np.where(
            indices < 0, -1, self.counts[indices]
        )


class LanguageModel(NamedTuple):
    """Network weights, broadcast `Lexicon` fields, the full `word`/`count` table, and total and distinct token counts."""

    weights: Weights
    lexicon: Broadcast
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    seed: int = 0,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Count and train on every token in `docs`. Duplicate rows each count, and a null text is a single end token.

    A hash of each document's id and text determines its round, its replica and its training order. The model therefore
    depends only on the documents and arguments, not on partitioning, core count or retries. With empty input, every
    word is unknown.
    """
    counts, totals = materialize_with_metrics(
        _count_words(docs, architecture.spelling_groups),
        "word-counts",
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count("*"),
    )
    lexicon = _build_lexicon(counts, totals["tokens"], architecture)
    masses = lexicon.masses.reshape(architecture.classes, architecture.class_size)
    weights = gru.init_weights(
        masses, architecture.embedding_size, architecture.state_size, seed
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    rounds = schedule.rounds(totals["tokens"])
    for epoch in range(epochs if totals["tokens"] else 0):
        encoded_docs = materialize(
            _encode_and_assign_rounds(docs, broadcast_lexicon, rounds, seed + epoch),
            "symbols",
            "round",
        )
        for round_id, (_, n_replicas, learning_rate) in enumerate(rounds):
            round_docs = encoded_docs.filter(col("round") == round_id)
            weights = _train_round(
                round_docs,
                weights,
                lexicon,
                n_replicas,
                architecture.window,
                learning_rate / (1 + epoch),
            )
    return LanguageModel(
        weights,
        broadcast_lexicon,
        counts.drop("group"),
        totals["tokens"],
        totals["distinct"],
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the log10 probability of the full, untruncated text, and `base_score` is the same under an add-one
    unigram baseline. A null or empty text is a single end token. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    weights = model.weights
    broadcast_lexicon = model.lexicon

    @arrow_udf(_SCORES_TYPE)
    def partial_scores_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield _compute_partial_scores(
                texts, weights, Lexicon(*broadcast_lexicon.value)
            )

    scored = docs.select(
        corpus.doc_id(), partial_scores_udf(corpus.text()).alias("own")
    )
    scored = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "own.*"),
        "scores",
    )
    # A word that is too long for the lexicon, or was rare in training, can still be a hot key here.
    matches = inner_join(
        scored.select("row", explode("rare").alias("word")), model.counts, "word"
    )
    matches = matches.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    log_counts = col("log_counts") + coalesce("logs", lit(0.0))
    return scored.join(matches, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    vocabulary, codes, bounds = split_words(pc.ascii_lower(texts))
    vocabulary_with_end = pa.concat_arrays(
        [vocabulary.cast(pa.string()), pa.array([END])]
    )
    return WordBatch(
        vocabulary_with_end,
        np.insert(codes, bounds[1:], len(vocabulary)),
        bounds + np.arange(len(bounds)),
    )


def _assign_spelling_groups(vocabulary: pa.Array, n_groups: int) -> np.ndarray:
    """Hash words into groups by prefix and trailing ASCII punctuation or digit, which hint at language and role."""
    data, bounds = get_byte_buffer(vocabulary)
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    sizes = np.diff(bounds)
    offsets = (bounds[:-1], bounds[:-1] + 1, bounds[1:] - 1)
    first, second, last = (
        np.where(sizes > cutoff, padded[offset], 0)
        for offset, cutoff in zip(offsets, (0, 1, 0))
    )
    key = (
        first.astype(np.uint64) << 16
        | second.astype(np.uint64) << 8
        | np.where(last < ord("a"), last, 0)
    )
    return (mix64(key) % n_groups).astype(np.int32)


def _count_words(docs: DataFrame, n_groups: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            vocabulary, codes, _ = _tokenize(batch["text"])
            columns = [
                vocabulary,
                _assign_spelling_groups(vocabulary, n_groups),
                np.bincount(codes),
            ]
            yield pa.record_batch(columns, ["word", "group", "count"])

    partial_counts = docs.select(corpus.text().alias("text")).mapInArrow(
        count_partition, "word string, group int, count bigint"
    )
    return partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, tokens: int, architecture: Architecture
) -> Lexicon:
    n_groups = architecture.spelling_groups
    n_symbols = architecture.classes * architecture.class_size
    is_frequent = col("count") * (10 * MAX_SHIPPED_WORDS) >= tokens
    frequent = counts.filter(
        is_frequent & (octet_length("word") <= MAX_SHIPPED_WORD_BYTES)
        | (col("word") == END)
    )
    frequent = (
        frequent.orderBy(col("word") != END, desc("count"), "word")
        .limit(MAX_SHIPPED_WORDS)
        .toArrow()
    )
    group_masses = np.ones(n_groups)
    for group, mass in counts.groupBy("group").agg(F.sum(col("count") + 1)).collect():
        group_masses[group] += mass
    words = (
        frequent["word"].combine_chunks().cast(pa.string())
        if tokens
        else pa.array([END])
    )
    word_counts = frequent["count"].to_numpy() if tokens else np.zeros(1, np.int64)
    groups = _assign_spelling_groups(words, n_groups)
    n_top_words = min(len(words), n_symbols - n_groups)
    if tokens:
        group_masses -= np.bincount(
            groups[:n_top_words], word_counts[:n_top_words] + 1, n_groups
        )
    masses = np.concatenate(
        [
            group_masses,
            word_counts[:n_top_words] + 1,
            np.zeros(n_symbols - n_groups - n_top_words),
        ]
    )
    descending_order = np.argsort(-masses, kind="stable")
    symbol_ids = np.argsort(descending_order).astype(np.int32)
    symbols = np.concatenate(
        [
            symbol_ids[n_groups : n_groups + n_top_words],
            symbol_ids[groups[n_top_words:]],
        ]
    )
    return Lexicon(
        words, word_counts, symbols, symbol_ids[:n_groups], masses[descending_order]
    )


def _encode_and_assign_rounds(
    docs: DataFrame,
    broadcast_lexicon: Broadcast,
    rounds: list[TrainingRound],
    seed: int,
) -> DataFrame:
    """Precompute each document's `hash`, `symbols` and `round`, so training rounds never read or tokenize text."""
    round_ends = np.array([training_round.end for training_round in rounds[:-1]])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*broadcast_lexicon.value)
        for batch in slice_batches(batches, _SLICE_BYTES):
            vocabulary, codes, bounds = _tokenize(batch["text"])
            symbols = lexicon.look_up(vocabulary)[0].astype(lexicon.symbol_type)[codes]
            round_ids = np.searchsorted(
                round_ends, batch["hash"].to_numpy().view(np.uint64) / 2.0**64, "right"
            )
            yield pa.record_batch(
                [batch["hash"], to_binary_array(symbols, np.diff(bounds)), round_ids],
                column_names,
            )

    column_names = ["hash", "symbols", "round"]
    doc_hash = xxhash64(lit(seed), corpus.doc_id(), corpus.text())
    texts = docs.select(doc_hash.alias("hash"), corpus.text().alias("text"))
    return texts.mapInArrow(
        encode_partition, "hash bigint, symbols binary, round bigint"
    ).hint("rebalance", "round")


def _train_round(
    docs: DataFrame,
    weights: Weights,
    lexicon: Lexicon,
    copies: int,
    window: int,
    learning_rate: float,
) -> Weights:
    symbol_type = lexicon.symbol_type
    end_symbol = lexicon.symbols[0]

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = {name: values.copy() for name, values in weights.items()}
        optimizer, n_tokens = Adam(local_weights), 0
        for symbols in _stretches(batches, symbol_type):
            gru.train(
                local_weights,
                optimizer,
                symbols.astype(np.int32),
                end_symbol,
                window,
                learning_rate,
            )
            n_tokens += len(symbols)
        if n_tokens:
            quantized = np.concatenate(
                [values.ravel() / _WEIGHT_UNIT for values in local_weights.values()]
            ).astype(np.int64)
            columns = [
                np.arange(len(quantized), dtype=np.int32),
                quantized,
                np.full(len(quantized), n_tokens),
            ]
            yield pa.record_batch(columns, ["place", "units", "tokens"])

    partitioned = docs.repartitionById(
        copies, pmod("hash", lit(copies)).cast("int")
    ).sortWithinPartitions("hash")
    replica_weights = partitioned.mapInArrow(
        train_replica, "place int, units bigint, tokens bigint"
    )
    # Sum the weights as fixed-point integers so the result does not depend on summation order.
    weighted_sum = F.sum(col("units").cast("decimal(19, 0)") * col("tokens")).cast(
        "double"
    )
    mean = (_WEIGHT_UNIT * weighted_sum / F.sum("tokens")).cast("float")
    means = (
        replica_weights.groupBy("place")
        .agg(mean.alias("mean"))
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )
    if not len(means):
        return weights
    parts = np.split(
        means, sizes_to_bounds([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def _stretches(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the concatenated `symbols` in chunks whose boundaries do not depend on how the rows are batched."""
    buffer = np.zeros(0, kind)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, get_byte_buffer(batch["symbols"])[0].view(kind)]
        )
        while len(buffer) >= 1.5 * _SYMBOLS_AT_ONCE:
            chunk, buffer = np.split(buffer, [_SYMBOLS_AT_ONCE])
            yield chunk
    if len(buffer):
        yield buffer


def _compute_partial_scores(
    texts: pa.Array, weights: Weights, lexicon: Lexicon
) -> pa.StructArray:
    """Compute each text's score terms, excluding the counts of its `rare` words, which are not in the lexicon."""
    vocabulary, codes, bounds = _tokenize(texts)
    symbols, counts = lexicon.look_up(vocabulary)
    log_probs = gru.log_probabilities(weights, symbols[codes], bounds) / math.log(10)
    is_rare = (counts < 0)[codes]
    columns = {
        "n_tokens": pa.array(np.diff(bounds)),
        "n_known": pa.array(sum_runs((counts > 0)[codes], bounds)),
        "log_counts": pa.array(
            sum_runs(np.log10(np.maximum(counts, 0) + 1)[codes], bounds)
        ),
        "log_rest": pa.array(
            log_probs - sum_runs(np.log10(lexicon.masses[symbols])[codes], bounds)
        ),
        "rare": to_list_array(
            vocabulary.take(codes[is_rare]), sizes_to_bounds(sum_runs(is_rare, bounds))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
