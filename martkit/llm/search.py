"""Exact BM25 top-k search over a sharded inverted index.

Documents stay in their input partitions, each of which is split into a few shards of bounded size, so frequent
terms do not create hot keys. Queries are packed into a table of blocks. Each task holds one query block and streams
through a lane (a coalesced partition of stored shards) one shard at a time, so neither side is shuffled and task memory
does not grow with the corpus. Every shard is scored with global statistics, so merging their top-k lists is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martkit.llm import corpus
from martkit.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_run_ids,
    slice_batches,
)
from martkit.llm.wand import Hits, Postings, Shard, WeightedTerms, block_maxima, invert
from martkit.operators.joins import inner_join
from martkit.operators.numbering import row_index_in_partition
from martkit.workspace import materialize, materialize_with_metrics

SHARD_BYTES = 18 << 20
# Approximate number of terms in each query block.
TERMS_PER_BLOCK = 2_000_000
# Limits shuffle disk usage, since a job shuffles every lane's hits for each of its query blocks.
BLOCKS_PER_JOB = 4

_SHARDS_SCHEMA = (
    "n_documents bigint, n_terms bigint, doc_ids binary, lengths binary, "
    "terms array<bigint>, sizes array<int>, documents binary, frequencies binary, maxima binary"
)
_BLOCKS_SCHEMA = (
    "block bigint, numbers array<bigint>, ids array<bigint>, bounds array<bigint>, "
    "vocabulary array<bigint>, codes array<int>, weights array<double>"
)
_HITS_SCHEMA = (
    "query bigint, query_id bigint, hits array<struct<cost: double, doc_id: bigint>>"
)
_MERGE_BATCH_SIZE = 256
_SHARDS_PER_LANE = 4


class SearchIndex(NamedTuple):
    """Materialized index shards, the document frequency (`documents`) of each `term`, and corpus statistics."""

    shards: DataFrame
    terms: DataFrame
    n_documents: int
    mean_length: float
    n_shards: int


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Index the full text of each document. Null and empty texts count as documents but never match.

    Duplicate rows are indexed as separate documents, rows with a null id are dropped, and extra columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_shard_row, slice_batches(batches, shard_bytes))

    texts = docs.select(corpus.doc_id(), corpus.text().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    totals = {
        name: coalesce(F.sum(name), lit(0)) for name in ("n_documents", "n_terms")
    }
    shards = texts.mapInArrow(index_partition, _SHARDS_SCHEMA)
    shards, metrics = materialize_with_metrics(
        shards, "index", large_rows=True, **totals, n_shards=count("*")
    )
    posting_sizes = shards.select(inline(arrays_zip("terms", "sizes")))
    terms = posting_sizes.groupBy(col("terms").alias("term")).agg(
        F.sum("sizes").alias("documents")
    )
    mean_length = (
        metrics["n_terms"] / metrics["n_documents"] if metrics["n_terms"] else 1.0
    )
    return SearchIndex(
        shards,
        materialize(terms, "terms"),
        metrics["n_documents"],
        mean_length,
        metrics["n_shards"],
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` hits (`query_id`, `rank`, `doc_id`, `score`) for each row of `queries` (`query_id`, `text`).

    Queries are never truncated. Each distinct term counts once, with IDF weight ln(1 + (N - n + 0.5) / (n + 0.5)).
    Scores have six decimal places, ties go to the smaller id, and ranks start at 1. Only documents that contain a query
    term are returned, so a null or empty query produces no rows. Duplicate queries and null query ids are preserved.
    """
    terms, metrics = materialize_with_metrics(
        _weight_query_terms(index, queries), "query-terms", rows=count("*")
    )
    n_blocks = max(1, math.ceil(metrics["rows"] / terms_per_block))
    terms_by_block = terms.withColumn(
        "block", pmod(xxhash64("query"), lit(n_blocks))
    ).groupBy("block")
    blocks = materialize(
        terms_by_block.applyInArrow(_build_query_block_row, _BLOCKS_SCHEMA),
        "query-blocks",
        "block",
    )
    jobs = (
        range(n_blocks)[start : start + BLOCKS_PER_JOB]
        for start in range(0, n_blocks, BLOCKS_PER_JOB)
    )
    job_results = [
        _search_blocks(index, blocks, block_ids, k, k1, b) for block_ids in jobs
    ]
    ranked = reduce(DataFrame.union, job_results).select("query_id", posexplode("hits"))
    rank, score = col("pos") + 1, -col("col.cost")
    return ranked.select(
        "query_id", rank.alias("rank"), "col.doc_id", score.alias("score")
    )


def _build_shard_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    # Sort by length: texts of similar length have similar impact scores, which keeps the block-max bounds tight.
    batch = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
    postings, lengths = invert(batch["text"])
    row_bounds = np.array([0, len(postings.terms)])
    return pa.record_batch(
        {
            "n_documents": [len(batch)],
            "n_terms": [int(lengths.sum())],
            "doc_ids": [batch["doc_id"].to_numpy().tobytes()],
            "lengths": [_pack_uints(lengths)],
            "terms": to_list_array(postings.terms, row_bounds),
            "sizes": to_list_array(postings.sizes, row_bounds),
            "documents": [_pack_uints(postings.documents)],
            "frequencies": [_pack_uints(postings.frequencies)],
            "maxima": [_pack_uints(block_maxima(postings, len(batch)))],
        }
    )


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers using the smallest dtype that fits, with a one-byte item size header."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def _unpack_uints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int32)


def _weight_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    @arrow_udf("array<bigint>")
    def extract_distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, SHARD_BYTES):
            postings = invert(texts)[0]
            terms = postings.terms[bounds_to_run_ids(sizes_to_bounds(postings.sizes))][
                np.argsort(postings.documents)
            ]
            yield to_list_array(
                terms,
                sizes_to_bounds(np.bincount(postings.documents, minlength=len(texts))),
            )

    parsed = queries.select(
        col("query_id").cast("bigint"),
        extract_distinct_terms(corpus.text()).alias("terms"),
    )
    parsed = materialize(
        parsed.withColumn("query", monotonically_increasing_id()), "queries"
    )
    idf = log1p((index.n_documents - col("documents") + 0.5) / (col("documents") + 0.5))
    terms = inner_join(
        parsed.select("query", "query_id", explode("terms").alias("term")),
        index.terms,
        "term",
    )
    return terms.select("query", "query_id", "term", idf.alias("weight"))


def _build_query_block_row(terms: pa.Table) -> pa.Table:
    terms = terms.sort_by(
        [("query", "ascending"), ("weight", "ascending"), ("term", "ascending")]
    )
    query_keys, query_offsets = np.unique(terms["query"].to_numpy(), return_index=True)
    vocabulary, first_indices, codes = np.unique(
        terms["term"].to_numpy(), return_index=True, return_inverse=True
    )
    columns = {
        "numbers": query_keys,
        "ids": terms["query_id"].take(query_offsets).combine_chunks(),
        "bounds": np.append(query_offsets, len(terms)),
        "vocabulary": vocabulary,
        "codes": codes.astype(np.int32),
        "weights": terms["weight"].to_numpy()[first_indices],
    }
    list_columns = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.table({"block": terms["block"][:1], **list_columns})


def _search_blocks(
    index: SearchIndex, blocks: DataFrame, block_ids: range, k: int, k1: float, b: float
) -> DataFrame:
    """Search all lanes in one job and return the `hits` for every query in the given blocks."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    lanes = index.shards.coalesce(
        cores * max(1, math.ceil(index.n_shards / _SHARDS_PER_LANE / cores))
    )
    search_lane = partial(_search_lane, mean_length=index.mean_length, k=k, k1=k1, b=b)

    def search_block(block_id: int) -> DataFrame:
        block = (
            blocks.filter(col("block") == block_id)
            .drop("block")
            .select(struct("*").alias("block"))
            .coalesce(1)
        )
        # The hint makes each task read both sides directly from their files. Send the block to Python only once.
        joined = lanes.crossJoin(block.hint("shuffle_replicate_nl"))
        joined = joined.withColumn(
            "block", when(row_index_in_partition() == 0, col("block"))
        )
        return joined.mapInArrow(search_lane, _HITS_SCHEMA)

    def merge_top_k(hits_col: str) -> Column:
        return F.slice(sort_array(flatten(collect_list(hits_col))), 1, k).alias("hits")

    lane_hits = reduce(DataFrame.union, map(search_block, block_ids))
    lane_hits = lane_hits.withColumn(
        "tasks", floor(spark_partition_id() / _MERGE_BATCH_SIZE)
    )
    partial_top_k = lane_hits.groupBy("query", "query_id", "tasks").agg(
        merge_top_k("hits")
    )
    return materialize(
        partial_top_k.groupBy("query", "query_id").agg(merge_top_k("hits")), "hits"
    )


def _search_lane(
    batches: Iterator[pa.RecordBatch], mean_length: float, k: int, k1: float, b: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k `hits` across a partition's shards. The query `block` is read from the first row."""
    # A reused worker still holds the memory Arrow allocated for indexing, which is as much as the search needs.
    pa.default_memory_pool().release_unused()
    query_block, top_hits = {}, []

    def search_shard(row: pa.RecordBatch) -> None:
        postings, maxima, doc_ids, lengths = _load_shard(row)
        query_terms = WeightedTerms(
            query_block["vocabulary"].to_numpy(),
            (k1 + 1) * query_block["weights"].to_numpy(),
        )
        shard = Shard(
            postings,
            maxima,
            doc_ids,
            k1 * (1 - b + b * lengths / mean_length),
            query_terms,
        )
        shard.search(
            query_block["codes"].to_numpy(),
            query_block["bounds"].to_numpy(),
            top_hits,
            k,
        )

    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if not query_block:
            # Copy the arrays so that the source batch can be freed.
            query_block = {
                name: pa.concat_arrays([cell.values])
                for name, cell in row["block"][0].items()
            }
            top_hits = [Hits()] * len(query_block["numbers"])
        search_shard(row)
    if top_hits:
        scores, doc_ids = map(np.concatenate, zip(*top_hits))
        hits = pa.StructArray.from_arrays(
            [pa.array(-scores), pa.array(doc_ids)], ["cost", "doc_id"]
        )
        hit_lists = to_list_array(
            hits, sizes_to_bounds([len(query_hits.scores) for query_hits in top_hits])
        )
        yield pa.record_batch(
            [query_block["numbers"], query_block["ids"], hit_lists],
            ["query", "query_id", "hits"],
        )


def _load_shard(
    row: pa.RecordBatch,
) -> tuple[Postings, np.ndarray, np.ndarray, np.ndarray]:
    terms, sizes = (row[name][0].values.to_numpy() for name in ("terms", "sizes"))
    packed_columns = ("documents", "frequencies", "maxima", "lengths")
    documents, frequencies, maxima, lengths = (
        _unpack_uints(row[name][0].as_py()) for name in packed_columns
    )
    doc_ids = np.frombuffer(row["doc_ids"][0].as_py(), np.int64)
    return Postings(terms, sizes, documents, frequencies), maxima, doc_ids, lengths
