"""Readers for the corpus tables in a data directory, and column expressions shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

from martkit.sources.tables import repartition_if_small

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document, repartitioning across all cores if the table is a single small file."""
    return repartition_if_small(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1) of the annotated documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with one labelled vector per row."""
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        f"{data_dir}/embeddings.parquet"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return col("doc_id").cast("bigint")


def text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text(), lit(WORD_PATTERN)).cast("bigint")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return coalesce(crc32(doc_id().cast("string")) % n_folds == fold, lit(False))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's temporary columns."""
    return struct(df["*"])
