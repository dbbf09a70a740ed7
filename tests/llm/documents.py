"""Small test corpora. All text, including any credentials, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martkit.llm.corpus import DOCUMENTS_SCHEMA
from martkit.workspace import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size score copies taken text_key source_key id_key node bands spans redacted bytes doc version tree "
    "sequence_id offset length query label weight a.b"
).split()


def generate_prose(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ne", "ri", "ko", "mu", "sé", "la", "vo"),
) -> str:
    """Generate deterministic text of pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    ).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return (`doc_id`, `text`, `source`) rows with nulls, empty and long texts, and duplicate texts, rows and IDs."""
    duplicate_row = (7, generate_prose(7, 80), "web")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n", "books"),
        (4, "One two", "books"),
        (5, generate_prose(5, 12_000), "web"),
        (
            6,
            "İstanbul ΟΔΟΣ it's  é 日本語 😀 x  y <|endoftext|> <|startoftext|>z \x00 12",
            "Ünï",
        ),
        duplicate_row,
        duplicate_row,
        (8, generate_prose(8, 60), None),
        (8, generate_prose(9, 70), "web"),
        (None, generate_prose(10, 50), "books"),
        (-50, generate_prose(7, 80), ""),
        (2**62, "z" * 700, "web"),
        (
            100,
            f'{generate_prose(8, 60)} password = "Tr0ub4dor3" {generate_prose(11, 30)}',
            "web",
        ),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id`, `text` and optionally `source`."""
    full_rows = [
        (
            row[0],
            row[1],
            None,
            (*row, "web")[2],
            None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
