"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Identical texts are deduplicated before the join. Texts that share a band hash are candidates, and every candidate
pair is verified on its full n-gram sets. Pairs are never materialized as rows: texts are partitioned into tiles of
bounded size, and one task verifies the candidates between two tiles, emitting only link counts and a spanning forest.
This spreads a large group of near-duplicates over many tasks, so bucket sizes do not need a cap.

Hot buckets are merged first, in linear time, and pairs within a merged component are then skipped. When links are
counted, each merged component is a clique: Jaccard distance is a metric, so all texts within half the maximum distance
of a centre are linked to each other. Deduplication only needs connectivity, so it compares each tile with the next
instead. All remaining candidates are compared in tile pairs, so neither strategy loses a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from martkit.llm import corpus
from martkit.llm.batches import to_list_array, slice_batches
from martkit.llm.minhash import compute_band_keys, choose_bands, compute_jaccard_matrix
from martkit.operators.components import connected_components
from martkit.operators.joins import inner_join, lookup
from martkit.workspace import materialize, measured_copy, temporary_copy

_SLICE_BYTES = 1 << 19
_ROUNDING_MARGIN = 1e-12
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose lowercased `n`-word shingle sets have Jaccard similarity >= `threshold`.

    A pair exactly at the threshold is found with probability `recall`; more similar pairs have higher recall.
    A tile holds about `tile_texts` texts or `tile_bytes` bytes, whichever limit is reached first, and a bucket is hot
    if its texts would fill more than `crowded_tiles` tiles. These three settings affect performance, not results.
    For smaller buckets, comparing all tile pairs is cheaper than the extra stages needed to merge a hot bucket.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    tile_texts: int = 400
    tile_bytes: int = 4 << 20
    crowded_tiles: int = 16


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other rows linked to it) for each input row.

    A cluster is a connected component of linked rows, and `class_id` is its minimum id. A text of fewer than `n`
    words is a single shingle, so null, empty and blank texts are duplicates of each other. Texts are never
    truncated. Repeated rows also count as duplicates, `class_id` is null only if the cluster has no non-null id,
    other columns are ignored, and empty input produces empty output.
    """
    signatures = _compute_signatures(docs, similarity)
    with _find_connected_components(
        docs, signatures, similarity, count_links=True
    ) as texts:
        linked = materialize(texts.filter(col("n_links") > 0), "linked")
    cluster_ids = linked.groupBy("root").agg(
        F.min("first_id").alias("class_id"), count("*").alias("texts")
    )
    clusters = lookup(linked, cluster_ids, "root", row_count="texts").select(
        "text_key", "class_id", "n_links", "copies"
    )
    joined = lookup(
        signatures.select("doc_id", "text_key"),
        clusters,
        "text_key",
        row_count="copies",
    ).fillna(0, "n_links")
    return joined.select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate cluster. See `cluster_near_duplicates` for edge cases.

    Keeps the row with the minimum id, nulls last. Ties are broken by text hash, then by the other columns as JSON.
    """
    first = F.min(struct(col("first_id").isNull(), "first_id", "text_key")).alias(
        "first"
    )
    with _find_connected_components(
        docs, _compute_signatures(docs, similarity), similarity, count_links=False
    ) as texts:
        retained_keys = materialize(
            texts.groupBy("root").agg(first).select("first.text_key"), "keepers"
        )
    sort_key = struct(
        col("doc_id").isNull(),
        col("doc_id"),
        to_json(corpus.row_as_struct(docs).dropFields("text")),
    )
    deduped = docs.groupBy(_text_key().alias("text_key")).agg(
        min_by(corpus.row_as_struct(docs), sort_key).alias("row")
    )
    return deduped.join(retained_keys, "text_key", "left_semi").select("row.*")


def _text_key() -> Column:
    return substring(unhex(sha2(corpus.text(), 256)), 1, 16)


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signatures = docs.select(
        corpus.doc_id(),
        _text_key().alias("text_key"),
        octet_length(corpus.text()).alias("bytes"),
        _band_keys(similarity).alias("bands"),
    )
    return materialize(signatures, "signatures")


@contextmanager
def _find_connected_components(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> Iterator[DataFrame]:
    """Yield `_assign_components` output for the signatures in `rows`. `n_links` is complete only with `count_links`."""
    distinct_texts = rows.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        F.first("bytes").alias("bytes"),
        F.first("bands").alias("bands"),
    )
    with ExitStack() as stack:

        def stored(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_copy(df))[0]

        texts = stored(distinct_texts.withColumn("node", monotonically_increasing_id()))
        assignments, metrics = stack.enter_context(
            measured_copy(
                _assign_home_buckets(texts, similarity), crowded=count("crowd")
            )
        )
        if not metrics["crowded"]:
            tiles = stored(_assign_tiles(assignments, similarity))
            edges = _verify_candidates(
                docs,
                tiles,
                _find_candidate_tile_pairs(stored(_map_buckets_to_tiles(tiles))),
                similarity,
            )
        else:
            hot_texts = assignments.dropna(subset="crowd").withColumn(
                "home", col("crowd")
            )
            hot_docs = _lookup_texts(docs, hot_texts)
            merged = stored(
                (_find_cliques if count_links else _merge_hot_buckets)(
                    hot_docs, hot_texts, similarity, stored
                )
            )
            tiles = stored(
                _assign_tiles(_reassign_home_buckets(assignments, merged), similarity)
            )
            tile_pairs = _find_unmerged_tile_pairs(stored(_map_buckets_to_tiles(tiles)))
            edges = _verify_candidates(docs, tiles, tile_pairs, similarity).union(
                merged
            )
        yield _assign_components(texts, stored(edges))


def _band_keys(similarity: SimilarityConfig) -> Column:
    n = similarity.n
    n_bands, rows_per_band = choose_bands(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    @arrow_udf("array<bigint>")
    def band_keys_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield to_list_array(
                compute_band_keys(texts, n, n_bands, rows_per_band).ravel(),
                np.arange(len(texts) + 1) * n_bands,
            )

    return band_keys_udf(corpus.text())


def _assign_home_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a `home` bucket to each text with shared `buckets`. Any choice is correct; this co-locates large buckets.

    Texts in hot buckets also get a group id, `crowd`, and a `centrality`, the total size of those buckets.
    Near-duplicates almost surely share a bucket with their minimum node, so they get the same `crowd`.
    """
    members = texts.select("node", explode("bands").alias("bucket"))
    size = col("size")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("least")
    )
    collisions = lookup(
        members, buckets.filter(size > 1), "bucket", "inner", row_count="size"
    )
    is_hot = size > similarity.crowded_tiles * similarity.tile_texts
    assignments = collisions.groupBy("node").agg(
        collect_list("bucket").alias("buckets"),
        F.max(struct("size", "least"))["least"].alias("home"),
        F.min(when(is_hot, col("least"))).alias("crowd"),
        F.sum(when(is_hot, size)).alias("centrality"),
    )
    return assignments.join(texts, "node")


def _assign_tiles(assignments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each home bucket into tiles based on its text count and total bytes."""
    load = greatest(
        count("*") / similarity.tile_texts, F.sum("bytes") / similarity.tile_bytes
    )
    tile_counts = assignments.groupBy("home").agg(
        ceil(load).alias("tiles"), count("*").alias("texts")
    )
    with_counts = lookup(
        assignments, tile_counts.filter(col("tiles") > 1), "home", row_count="texts"
    ).fillna(1, "tiles")
    salt = pmod(xxhash64("node"), "tiles")
    return with_counts.select(
        xxhash64("home", salt).alias("tile"),
        xxhash64("home", (salt + 1) % col("tiles")).alias("next_tile"),
        "home",
        "node",
        "text_key",
        "copies",
        "bands",
        "buckets",
    )


def _map_buckets_to_tiles(tiles: DataFrame) -> DataFrame:
    """Map each `bucket` to every `tile` containing one of its texts, along with that tile's `home`."""
    return tiles.select(explode("buckets").alias("bucket"), "tile", "home").distinct()


def _find_candidate_tile_pairs(bucket_tiles: DataFrame) -> DataFrame:
    """Return the tile pairs that share a bucket, with `left` <= `right`."""
    bucket_tiles = bucket_tiles.drop("home")
    pairs = inner_join(
        bucket_tiles.toDF("bucket", "left"),
        bucket_tiles.toDF("bucket", "right"),
        "bucket",
    )
    return pairs.filter(col("left") <= col("right")).select("left", "right").distinct()


def _lookup_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    return lookup(
        docs.select("text", _text_key().alias("text_key")),
        texts.select("text_key"),
        "text_key",
        "inner",
    )


def _find_cliques(
    docs: DataFrame, crowds: DataFrame, similarity: SimilarityConfig, stored: Store
) -> DataFrame:
    """Return each `node` near its home bucket's centre, that centre as `root`, and its `links` within the clique."""
    centres = stored(
        crowds.groupBy("home").agg(
            F.max(struct("centrality", "node"))["node"].alias("centre")
        )
    )
    tile = when(col("node") == col("centre"), col("centre")).otherwise(col("tile"))
    tiles = stored(
        lookup(_assign_tiles(crowds, similarity), centres, "home").withColumn(
            "tile", tile
        )
    )
    centre_pairs = tiles.select(
        col("centre").alias("left"), col("tile").alias("right")
    ).distinct()
    half_distance_config = replace(
        similarity, threshold=min((1 + similarity.threshold) / 2 + _ROUNDING_MARGIN, 1)
    )
    clique_nodes = (
        _verify_candidates(
            docs, tiles.drop("centre"), centre_pairs, half_distance_config
        )
        .select("node")
        .distinct()
    )
    members = stored(
        tiles.join(clique_nodes, "node").select(
            "node", col("centre").alias("root"), "copies"
        )
    )
    with_sizes = lookup(
        members, members.groupBy("root").agg(F.sum("copies").alias("rows")), "root"
    )
    return with_sizes.select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    )


def _merge_hot_buckets(
    docs: DataFrame, crowds: DataFrame, similarity: SimilarityConfig, stored: Store
) -> DataFrame:
    """Compare each home bucket's tiles in a ring; return `node` and `root` of components that fill a tile (`links` is 0)."""
    tiles = stored(_assign_tiles(crowds, similarity))
    ring_pairs = tiles.select(
        col("tile").alias("left"), col("next_tile").alias("right")
    ).distinct()
    components = connected_components(
        stored(_verify_candidates(docs, tiles, ring_pairs, similarity)).select(
            "node", "root"
        )
    )
    large_components = (
        components.groupBy("root").count().filter(col("count") >= similarity.tile_texts)
    )
    return lookup(components, large_components.select("root"), "root", "inner").select(
        "node", "root", lit(0).alias("links")
    )


def _reassign_home_buckets(assignments: DataFrame, merged: DataFrame) -> DataFrame:
    """Assign each merged component its own home bucket, identified by a negative id."""
    with_roots = assignments.join(merged.select("node", "root"), "node", "left")
    return with_roots.withColumn("home", coalesce(-1 - col("root"), "home")).drop(
        "root"
    )


def _find_unmerged_tile_pairs(bucket_tiles: DataFrame) -> DataFrame:
    """Return the pairs of `_find_candidate_tile_pairs`, excluding those within a merged component.

    Pairs within a bucket's first merged component are never generated.
    """
    first_components = (
        bucket_tiles.filter(col("home") < 0)
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    remaining = bucket_tiles.join(
        first_components, ["bucket", "home"], "left_anti"
    ).select(*bucket_tiles.columns)
    pairs = inner_join(
        remaining, bucket_tiles.toDF("bucket", "other_tile", "other_home"), "bucket"
    )
    pairs = pairs.filter((col("home") >= 0) | (col("home") != col("other_home")))
    left = least("tile", "other_tile")
    right = greatest("tile", "other_tile")
    return pairs.select(left.alias("left"), right.alias("right")).distinct()


def _verify_candidates(
    docs: DataFrame,
    tiles: DataFrame,
    tile_pairs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """For each tile pair, return every linked `node` with its local linked-row count (`links`) and component `root`."""
    n, threshold = similarity.n, similarity.threshold
    distinct_texts = docs.groupBy(_text_key().alias("text_key")).agg(
        F.first(corpus.text()).alias("text")
    )
    exploded_pairs = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("left", "right")))
    )
    candidates = distinct_texts.join(
        tiles.join(exploded_pairs, "tile"), "text_key"
    ).drop("text_key", "next_tile", "home", "buckets")

    def verify_tile_pair(table: pa.Table) -> pa.Table:
        return _compute_tile_edges(table, n, threshold)

    return candidates.groupBy("left", "right").applyInArrow(
        verify_tile_pair, "node bigint, root bigint, links bigint"
    )


def _compute_tile_edges(table: pa.Table, n: int, threshold: float) -> pa.Table:
    nodes, copies, tiles = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    left, right = (
        np.flatnonzero(tiles == table[side][0].as_py()) for side in ("left", "right")
    )
    is_candidate = (bands[left, None] == bands[right]).any(axis=2) & (
        left[:, None] != right
    )
    if not is_candidate.any():
        return _EDGES_SCHEMA.empty_table()
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[np.ix_(left_mask, right_mask)]
    indices = np.union1d(left, right)
    texts = table["text"].combine_chunks().take(indices)
    is_similar = (
        compute_jaccard_matrix(
            texts, n, np.searchsorted(indices, left), np.searchsorted(indices, right)
        )
        >= threshold
    )
    adjacency = np.zeros((len(table), len(table)), bool)
    adjacency[np.ix_(left, right)] = is_candidate & is_similar
    adjacency |= adjacency.T
    roots, previous_roots = nodes, None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1).clip(max=roots),
            roots,
        )
    is_linked = adjacency.any(axis=1)
    return pa.table(
        [nodes[is_linked], roots[is_linked], (adjacency @ copies)[is_linked]],
        schema=_EDGES_SCHEMA,
    )


def _assign_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `first_id`, `copies`, the component `root` and `n_links` for each `text_key`."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    joined = texts.join(
        connected_components(edges.select("node", "root")), "node", "left"
    ).join(link_counts, "node", "left")
    return joined.select(
        "text_key",
        "first_id",
        "copies",
        coalesce("root", "node").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
