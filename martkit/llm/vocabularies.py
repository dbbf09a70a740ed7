"""Load and inspect tokenizer files in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from martkit.llm.batches import WordBatch, split_at_word_ends

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenizer pattern used by tokenizers that drop whitespace and use an end-of-word marker instead.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHARACTERWISE_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer definition with truncation and padding disabled. The file is only read on the driver."""
    return json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def split_into_chunks(texts: pa.Array, definition: dict) -> WordBatch:
    """Split texts into chunks that tokenize independently of context, so each distinct chunk is tokenized once.

    Chunks are words with their leading space if no token can span a word boundary, and whole texts otherwise.
    """
    if _respects_word_boundaries(definition):
        return split_at_word_ends(texts)
    return WordBatch(texts, np.arange(len(texts)), np.arange(len(texts) + 1))


def token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokenization may be lossy or span word boundaries."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_lossless = (
        _respects_word_boundaries(definition)
        and definition["normalizer"] is None
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
        and model["type"] == "BPE"
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and not any(token["lstrip"] for token in added_tokens)
    )
    if not is_lossless:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _respects_word_boundaries(definition: dict) -> bool:
    normalizers = _steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _steps(definition["pre_tokenizer"], "pretokenizers")
    added_tokens = definition["added_tokens"]
    return (
        all(
            step["type"] in _CHARACTERWISE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and bool(pre_tokenizers)
        and _splits_words(pre_tokenizers[0])
        and not any(
            token["rstrip"] or set(" \n,.") & set(token["content"])
            for token in added_tokens
        )
    )


def _splits_words(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True) and not step["add_prefix_space"]
    return step == {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }


def _steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])
