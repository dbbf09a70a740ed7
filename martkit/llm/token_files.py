"""Store a tokenized corpus as compact binary files, and read them back with Spark or with NumPy alone.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent tokens take one byte in
`stream_vbyte`. Each file is stored under `shards/start=<n>`, where n is the token count of all preceding files. The
Parquet table `index` lists each file's `start`, `documents` and `tokens`. Each file can be decoded independently:

    header    magic bytes, then the fields of `Header` as big-endian 64-bit integers
    ids       the token id of each rank, 32 bits each (little-endian, like all sections below)
    doc_ids   64 bits each
    lengths   64 bits each
    is_null   one byte each: 1 where the id is null
    control   one byte per four tokens
    data      one to four bytes per token
    a trailing line feed
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    format_string,
    inline,
    octet_length,
    size,
    spark_partition_id,
    xxhash64,
)

from martkit.llm import corpus, stream_vbyte
from martkit.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    get_byte_buffer,
    to_list_array,
    slice_batches,
)
from martkit.llm.encoder import Encoder, make_encoder_getter
from martkit.llm.vocabularies import read_tokenizer
from martkit.operators.joins import lookup
from martkit.workspace import temporary_copy

MAGIC = b"MKTOKEN1"
TOKENS_PER_FILE = 1 << 22

_SLICE_BYTES = 3 << 20
_MAX_CACHED_CHUNKS = 600_000
_TEXT_BYTES_PER_TOKEN = 4
_RUNS_SCHEMA = (
    "part bigint, number bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary, "
    "distinct_ids array<bigint>, counts array<bigint>"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class Header(NamedTuple):
    """A file's global token offset, its section sizes, and the CRC-32 of those sections."""

    start: int
    documents: int
    tokens: int
    ranks: int
    data_bytes: int
    crc32: int


class TokenFile(NamedTuple):
    """A decoded token file. Document `doc_ids[i]` has the tokens `ids[bounds[i]:bounds[i + 1]]`."""

    start: int
    doc_ids: np.ma.MaskedArray
    bounds: np.ndarray
    ids: np.ndarray


_HEADER_FORMAT = f">{len(MAGIC)}s{len(Header._fields)}Q"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize every text, append `end_id`, and write the documents in ascending `doc_id` order into a new folder.

    A null or empty text is encoded as just `end_id`. Null ids sort first, duplicate rows are preserved, and texts with
    the same id are ordered by hash. Each file holds whole documents totaling at most `tokens_per_file` tokens, or one
    oversized document; a task keeps a few copies of one file in memory. Other columns are ignored, and empty input
    produces an empty index. Spark commits the files, so executor loss leaves no partial files. The index is written
    last, so a folder without it is incomplete.
    """
    definition = read_tokenizer(tokenizer_file)
    vocab_size = max(Encoder(definition).id_count, end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    texts = _range_partition_by_doc_id(docs, tokens_per_file * _TEXT_BYTES_PER_TOKEN)
    with temporary_copy(
        _tokenize_into_file_batches(texts, definition, end_id, dtype, tokens_per_file)
    ) as (shards, _):
        ids_by_rank = _rank_token_ids(shards)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rank_by_id = np.zeros(vocab_size, dtype)
            rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield pa.record_batch(
                    {
                        "start": row["start"],
                        "content": [_encode_file(row, rank_by_id, ids_by_rank)],
                    }
                )

        # This unpartitioned window only processes one small row per file.
        start = (
            F.sum("tokens").over(Window.orderBy("part", "number")) - col("tokens")
        ).alias("start")
        with_offsets = lookup(
            shards, shards.select("part", "number", start), ["part", "number"]
        )
        files = with_offsets.select("start", "doc_ids", "lengths", "ids").mapInArrow(
            encode, "start bigint, content binary"
        )
        # The text writer passes bytes through unchanged and appends the trailing line feed.
        files = files.select(
            format_string("%019d", "start").alias("start"),
            col("content").cast("string"),
        )
        files.write.partitionBy("start").text(
            f"{folder}/shards", compression="none", lineSep="\n"
        )
        with_offsets.select(
            "start", size("doc_ids").alias("documents"), "tokens"
        ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            start, doc_ids, bounds, ids = decode_file(content.as_buffer())
            columns = [
                pa.array(doc_ids),
                start + bounds[:-1],
                np.diff(bounds),
                to_binary_array(ids, np.diff(bounds)),
            ]
            yield from slice_batches(
                [pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])],
                _SLICE_BYTES,
                "ids",
            )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{folder}/shards")
    )
    found = files.filter(col("length") > 0).count()
    expected = spark.read.parquet(f"{folder}/index").count()
    if found != expected:
        raise FileNotFoundError(
            f"{folder} has {found} token files, but its index lists {expected}"
        )
    return files.select("content").mapInArrow(decode, _DOCUMENTS_SCHEMA)


def decode_file(content: bytes | pa.Buffer) -> TokenFile:
    """Decode one file without Spark. Raises `ValueError` if it is truncated, corrupt or not a token file."""
    content, body_start = memoryview(content).cast("B"), struct.calcsize(_HEADER_FORMAT)
    if len(content) < body_start or content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    header = Header(*struct.unpack_from(_HEADER_FORMAT, content)[1:])
    n_docs = header.documents
    sizes = [
        4 * header.ranks,
        8 * n_docs,
        8 * n_docs,
        n_docs,
        -(-header.tokens // 4),
        header.data_bytes,
    ]
    bounds = body_start + sizes_to_bounds(sizes)
    if zlib.crc32(content[body_start : bounds[-1]]) != header.crc32:
        raise ValueError("the token file is damaged")
    ids_by_rank, doc_ids, lengths, is_null, control, data = (
        content[start:end] for start, end in pairwise(bounds)
    )
    return TokenFile(
        header.start,
        np.ma.array(
            np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(is_null, bool), copy=True
        ),
        sizes_to_bounds(np.frombuffer(lengths, "<i8")),
        np.frombuffer(ids_by_rank, "<u4")[
            stream_vbyte.decode(control, data, header.tokens)
        ],
    )


def _range_partition_by_doc_id(docs: DataFrame, bytes_per_task: int) -> DataFrame:
    """Range-partition and sort the texts. The source partition id acts as a salt, so duplicates can span partitions."""
    texts = docs.select(
        corpus.doc_id(),
        corpus.text().alias("text"),
        spark_partition_id().alias("origin"),
    )
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + _TEXT_BYTES_PER_TOKEN)).first()[0] or 0
    )
    n_partitions = max(
        math.ceil(total_bytes / bytes_per_task),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = ("doc_id", "hash", "origin")
    partitioned = texts.withColumn("hash", xxhash64("text")).repartitionByRange(
        n_partitions, *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def _tokenize_into_file_batches(
    texts: DataFrame, definition: dict, end_id: int, dtype: np.dtype, max_tokens: int
) -> DataFrame:
    """Tokenize the texts into one row per output file, with token id counts. `part` and `number` give the order."""
    get_encoder = make_encoder_getter(
        texts.sparkSession, definition, _MAX_CACHED_CHUNKS
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            terminated_ids = to_binary_array(
                np.insert(ids.astype(dtype), bounds[1:], end_id), np.diff(bounds) + 1
            )
            yield pa.record_batch([batch["doc_id"], terminated_ids], ["doc_id", "ids"])

    def build_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_idx, rows in enumerate(
            _rebatch_by_size(tokenize(batches), max_tokens * dtype.itemsize)
        ):
            yield _build_file_batch_row(
                rows, dtype, TaskContext.get().partitionId(), batch_idx
            )

    return texts.mapInArrow(build_file_batches, _RUNS_SCHEMA)


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into tables with at most `max_bytes` of `ids`, or a single oversized row."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, max_bytes // 16, "ids"):
        batch_bytes = len(get_byte_buffer(batch["ids"])[0])
        if buffer and buffered_bytes + batch_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_file_batch_row(
    rows: pa.Table, dtype: np.dtype, partition_id: int, batch_idx: int
) -> pa.RecordBatch:
    def as_list(values: np.ndarray | pa.Array) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    data, bounds = get_byte_buffer(rows["ids"].combine_chunks())
    distinct_ids, counts = pa.array(data.view(dtype)).value_counts().flatten()
    return pa.record_batch(
        {
            "part": [partition_id],
            "number": [batch_idx],
            "tokens": [len(data) // dtype.itemsize],
            "doc_ids": as_list(rows["doc_id"].combine_chunks()),
            "lengths": as_list(np.diff(bounds) // dtype.itemsize),
            "ids": to_binary_array(data, [len(data)]),
            "distinct_ids": as_list(distinct_ids.cast(pa.int64())),
            "counts": as_list(counts),
        }
    )


def _rank_token_ids(shards: DataFrame) -> np.ndarray:
    """Return the distinct token ids, sorted by descending frequency and then ascending id.

    The result collected to the driver is bounded by the tokenizer's vocabulary size.
    """
    counts = shards.select(inline(arrays_zip("distinct_ids", "counts"))).toDF(
        "id", "count"
    )
    totals = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _encode_file(
    row: pa.RecordBatch, rank_by_id: np.ndarray, ids_by_rank: np.ndarray
) -> bytes:
    ranks = rank_by_id[get_byte_buffer(row["ids"])[0].view(rank_by_id.dtype)]
    doc_ids = row["doc_ids"].flatten()
    lengths = row["lengths"].flatten().to_numpy().astype("<i8")
    filled_doc_ids = doc_ids.fill_null(0).to_numpy().astype("<i8")
    is_null = np.array(doc_ids.is_null())
    control, data = stream_vbyte.encode(ranks)
    body = b"".join([ids_by_rank, filled_doc_ids, lengths, is_null, control, data])
    header = Header(
        row["start"][0].as_py(),
        len(doc_ids),
        len(ranks),
        len(ids_by_rank),
        len(data),
        zlib.crc32(body),
    )
    return struct.pack(_HEADER_FORMAT, MAGIC, *header) + body
