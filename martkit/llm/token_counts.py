"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm import corpus
from martkit.llm.batches import slice_batches, sum_runs
from martkit.llm.vocabularies import split_into_chunks, read_tokenizer

_SLICE_BYTES = 16 << 20
_MAX_CACHED_WORDS = 500_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row, without a shuffle.

    Counts match `sentencepiece` for a `.model` file (BPE with byte fallback) and `tokenizers` for any other file
    (byte-level BPE), with no special tokens added. A special token's string within a text is plain text to
    `sentencepiece` and one token to `tokenizers`. Null and empty texts have 0 tokens, and long texts are never
    truncated. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    if tokenizer_file.endswith(".model"):
        counter_cls, definition = (
            SentencePieceCounter,
            Path(tokenizer_file).read_bytes(),
        )
        _validate_sentencepiece_model(SentencePieceProcessor(model_proto=definition))
    else:
        counter_cls, definition = TokenCounter, read_tokenizer(tokenizer_file)
        _validate_bpe_definition(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(broadcast_definition.value)
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield pa.array(counter.count_texts(texts))

    return docs.select(
        corpus.doc_id(),
        octet_length(corpus.text()).cast("bigint").alias("n_bytes"),
        count_tokens_udf(corpus.text()).alias("n_tokens"),
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], float]) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the number of merges.

    The symbols form a linked list, and a heap holds the mergeable pairs. Entries invalidated by an earlier
    merge are skipped when popped, so a word of n symbols takes O(n log n). `symbols` is modified in place
    to hold the merged symbols, with empty strings between them.
    """
    get_rank, size = ranks.get, len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is a sentinel for both ends: after the last symbol and, at index -1, before the first.
    symbols.append("")
    next_idx = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts byte-level BPE tokens, with a bounded cache of counts.

    `tokenizers` is used only to normalize and pre-tokenize, so that its Unicode tables define what a letter is.
    """

    def __init__(self, definition: dict) -> None:
        self._definition = definition
        model = definition["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._chunks: dict[str, int] = {}
        self._words: dict[str, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = split_into_chunks(texts, self._definition)
        counts = np.fromiter(
            map(self.count, chunks.vocabulary.to_numpy(zero_copy_only=False)), np.int64
        )
        return sum_runs(counts[chunks.codes], chunks.bounds)

    def count(self, chunk: str) -> int:
        """Return the number of tokens in `chunk`."""
        count = self._chunks.get(chunk)
        if count is None:
            parts = self._special.split(chunk)
            count = len(parts) - 1
            for part in parts:
                for word, _ in self._split(self._normalize(part)):
                    count += self._words.get(word) or self._count_word(word)
            _remember(self._chunks, chunk, count)
        return count

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        count = len(word) - count_merges(symbols, self._ranks)
        _remember(self._words, word, count)
        return count


class SentencePieceCounter:
    """Counts SentencePiece tokens. Two symbols merge if they form a vocabulary piece, highest score first.

    `sentencepiece` is used only for normalization, which replaces spaces with U+2581. An out-of-vocabulary
    character counts as one token per byte.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._normalize = processor.normalize
        self._scores = _piece_scores(processor)
        self._ranks = {
            (piece[:i], piece[i:]): -score
            for piece, score in self._scores.items()
            for i in range(1, len(piece))
        }
        spans_words = any("▁" in piece.lstrip("▁") for piece in self._scores)
        self._split = re.compile(r"(?s).+" if spans_words else r"▁*+[^▁]++|▁++").findall
        self._words: dict[str, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(
            (self.count(text.as_py()) for text in texts), np.int64, len(texts)
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return sum(
            self._words.get(word) or self._count_word(word)
            for word in self._split(self._normalize(text))
        )

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        count = len(word) - count_merges(symbols, self._ranks)
        count += sum(
            len(symbol.encode()) - 1
            for symbol in symbols
            if symbol and symbol not in self._scores
        )
        _remember(self._words, word, count)
        return count


def _piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown and byte pieces."""
    reserved_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    piece_ids = (
        i
        for i in range(processor.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    )
    return {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
    }


def _remember(cache: dict[str, int], key: str, count: int) -> None:
    if len(cache) >= _MAX_CACHED_WORDS:
        cache.clear()
    if len(key) <= 64:
        cache[key] = count


def _validate_sentencepiece_model(processor: SentencePieceProcessor) -> None:
    """Raise unless the model is BPE with byte fallback and has no user-defined or unused pieces.

    BPE scores are integer ranks and only the first is 0. User-defined symbols also score 0.
    """
    scores = list(_piece_scores(processor).values())
    piece_ids = range(processor.get_piece_size())
    is_plain_bpe = all(score.is_integer() for score in scores) and scores.count(0) <= 1
    if (
        not is_plain_bpe
        or any(map(processor.is_unused, piece_ids))
        or not any(map(processor.is_byte, piece_ids))
    ):
        raise ValueError(
            "only sentencepiece BPE with byte fallback and no user-defined or unused pieces is supported"
        )


def _validate_bpe_definition(definition: dict) -> None:
    model = definition["model"]
    extras = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, extras))
        or "ByteLevel" not in str(definition["pre_tokenizer"])
    ):
        raise ValueError(
            f"only byte-level BPE tokenizers without {', '.join(extras)} are supported"
        )
    options = ("normalized", "single_word", "lstrip", "rstrip")
    if any(token[option] for token in definition["added_tokens"] for option in options):
        raise ValueError(
            f"added tokens must be plain strings, without {', '.join(options)}"
        )
