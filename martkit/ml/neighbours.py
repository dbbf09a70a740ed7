"""Approximate nearest neighbour search by cosine similarity, with recall calibrated on the input data.

Vectors are indexed in the leaves of a k-means tree, whose depth grows with the table to keep the leaf size stable.
Each query vector descends through the cells with the nearest centroids, and is compared with the members of the
leaves that it reaches. An exact search on a sample runs first, to determine how many cells must be probed at each
level to reach the target recall.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martkit.operators.joins import lookup
from martkit.operators.relational import top_per_group
from martkit.workspace import materialize, materialize_with_metrics, create_small_df

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell has at most MAX_CELLS children, whose centroids are fitted on about MAX_FITTED_VECTORS of its vectors.
MAX_FITTED_VECTORS = 65_536
MAX_CELLS = 4096
MEASURED_VECTORS = 1000

# Each level costs several shuffles, so leaves may grow to this multiple of their target size before one is added.
_LEAF_SLACK = 8
_ASKERS_PER_TASK = 20_000
_MEMBERS_PER_TASK = 4096
_BYTES_PER_TASK = 16 << 20
_ALL_CELLS = 2**31 - 1
_ROWS_PER_PRODUCT = 512
_FOUND_SCHEMA = "id bigint, neighbour bigint, similarity float"


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    size: int,
    recall: float = 0.95,
    cell_size: int = 800,
    seed: int = 42,
) -> DataFrame:
    """Return up to `k` rows of `neighbour`, `similarity` and `neighbour_rank` per bigint `id` with a non-zero `vector`.

    The search reaches approximately the target `recall` at any scale, and reported similarities are accurate to six
    decimal places. At most `k` + 1 duplicates of a vector can be returned as neighbours, so only those are indexed.
    """
    units, metrics = materialize_with_metrics(
        _normalize_vectors(vectors, size), "units", rows=F.count("*")
    )
    levels, fan_out = tree_shape(math.ceil(metrics["rows"] / cell_size))
    sample = _sample_by_hash(units, metrics["rows"], seed)
    centroids = _fit_centroids(_unpack_vectors(sample, size), fan_out, k + 1)
    capped_units = top_per_group(
        units.withColumn("same", lit(0)), ["unit"], "same", ["id"], k + 1, "copy"
    )
    members = _assign_cells(capped_units.select("id", "unit"), centroids, 1)

    sample = sample.slice(0, MEASURED_VECTORS)
    ground_truth = (
        _exact_neighbours(members, sample, k, size)
        if levels * len(centroids) > 1
        else []
    )
    cell_order = _nearest_cells(
        _unpack_vectors(sample, size), centroids, len(centroids)
    )
    ranks = dict(zip(sample["id"].to_pylist(), cell_order.argsort(axis=1) + 1))
    probes = _probes_needed(
        [ranks[row.id][row.cell] for row in ground_truth],
        len(ground_truth) * recall ** (1 / levels),
    )
    queries = _assign_cells(units, centroids, probes)
    for level in range(2, levels + 1):
        children = _fit_child_centroids(
            members, cell_size * fan_out ** (levels - level), k + 1, size, seed
        )
        members, queries = _assign_child_cells(
            units,
            members,
            queries,
            children,
            ground_truth,
            recall ** (level / levels),
            size,
        )

    candidates = _best_in_cells(queries, members, k + 1, size).filter(
        col("id") != col("neighbour")
    )
    candidates = candidates.withColumn(
        "similarity", F.round(col("similarity").cast("double"), 6)
    )
    return top_per_group(
        candidates, ["id"], "similarity", ["neighbour"], k, "neighbour_rank"
    )


def tree_shape(num_leaves: int) -> tuple[int, int]:
    """Return the depth and fan-out of a tree with approximately `num_leaves` leaves."""
    levels = 1
    while MAX_CELLS**levels * _LEAF_SLACK < num_leaves:
        levels += 1
    return levels, min(MAX_CELLS, math.ceil(num_leaves ** (1 / levels)))


def _normalize_vectors(vectors: DataFrame, size: int) -> DataFrame:
    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, size)
            units = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
                np.float32
            )
            yield pa.record_batch({"id": batch["id"], "unit": _pack_vectors(units)})

    nonzero = vectors.select("id", "vector").filter(
        (array_max("vector") > 0) | (array_min("vector") < 0)
    )
    return nonzero.mapInArrow(normalize_batches, "id bigint, unit binary")


def _sample_by_hash(units: DataFrame, rows: int, seed: int) -> pa.Table:
    """Return up to MAX_FITTED_VECTORS rows with the smallest id hashes, in hash order.

    A limit alone would send that many rows from every partition to one task, so larger hashes are filtered out first.
    """
    id_hash = xxhash64("id", lit(seed))
    sample_size = min(rows, MAX_FITTED_VECTORS)
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 1) / max(rows, 1)
    while True:
        filtered = (
            units.filter(id_hash < int(fraction * 2**64) - 2**63)
            if fraction < 1
            else units
        )
        sample = filtered.orderBy(id_hash, "id").limit(MAX_FITTED_VECTORS).toArrow()
        if len(sample) == sample_size:
            return sample
        fraction *= 2


def _pack_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_vectors(rows: pa.Table | pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float32).reshape(
        -1, size
    )


def _fit_centroids(
    sample: np.ndarray, num_cells: int, min_members: int, iterations: int = 10
) -> np.ndarray:
    """Fit spherical k-means, initialized from the first rows of a shuffled sample.

    Cells too small to supply a full set of neighbours are dropped.
    """
    centroids = (
        sample[:num_cells].copy()
        if len(sample)
        else np.ones((1, sample.shape[1]), np.float32)
    )
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    cell_sizes = np.bincount(
        _nearest_cells(sample, centroids, 1)[:, 0], minlength=len(centroids)
    )
    return centroids[cell_sizes >= min(min_members, cell_sizes.max())]


def _nearest_cells(matrix: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    nearest = np.empty((len(matrix), count), np.int32)
    for start in range(0, len(matrix), _ROWS_PER_PRODUCT):
        costs = -matrix[start : start + _ROWS_PER_PRODUCT] @ centroids.T
        order = (
            costs.argmin(axis=1)[:, None]
            if count == 1
            else costs.argsort(axis=1, kind="stable")
        )
        nearest[start : start + _ROWS_PER_PRODUCT] = order[:, :count]
    return nearest


def _assign_cells(units: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Assign each vector to its `count` nearest cells, returning one row per assignment."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _nearest_cells(
                _unpack_vectors(batch, centroids.shape[1]), centroids, count
            ).ravel()
            yield batch.append_column(
                "cells",
                pa.ListArray.from_arrays(np.arange(len(batch) + 1) * count, cells),
            )

    assigned = materialize(
        units.mapInArrow(assign_batches, "id bigint, unit binary, cells array<int>"),
        "cells",
    )
    return assigned.select(
        "id", "unit", explode(col("cells").cast("array<bigint>")).alias("cell")
    )


def _exact_neighbours(
    members: DataFrame, sample: pa.Table, k: int, size: int
) -> list[Row]:
    """Find the `k` nearest members of each sampled `id` by brute force, returning each `neighbour` with its `cell`."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours = _top_k_neighbours(sample, batch, k + 1, size)
            ids = batch["id"].to_numpy()
            indices = np.argsort(ids)[
                np.searchsorted(np.sort(ids), neighbours["neighbour"].to_numpy())
            ]
            yield from neighbours.append_column(
                "cell", batch["cell"].take(indices)
            ).to_batches()

    candidates = members.mapInArrow(
        search_batches, f"{_FOUND_SCHEMA}, cell bigint"
    ).filter(col("id") != col("neighbour"))
    return top_per_group(
        candidates, ["id"], "similarity", ["neighbour"], k, "rank"
    ).collect()


def _probes_needed(places: list[int], target_hits: float) -> int:
    """Return the probe count that finds `target_hits` true neighbours, given their 1-based cell ranks in `places`."""
    return int(max(sorted(places)[: math.ceil(target_hits)], default=1))


def _fit_child_centroids(
    members: DataFrame, child_size: int, min_members: int, size: int, seed: int
) -> DataFrame:
    """Fit the children of each `cell`, returning their `id` and centroid (`unit`). Larger cells get more children."""

    def fit_cell(rows: pa.Table) -> pa.Table:
        num_children = min(MAX_CELLS, math.ceil(rows["count"][0].as_py() / child_size))
        centroids = _fit_centroids(
            _unpack_vectors(rows.sort_by("draw"), size), num_children, min_members
        )
        return pa.table(
            {
                "unit": _pack_vectors(centroids),
                "cell": pa.repeat(rows["cell"][0], len(centroids)),
            }
        )

    with_counts = lookup(
        members, members.groupBy("cell").count(), "cell", row_count="count"
    )
    hashed = with_counts.withColumn("draw", xxhash64("id", lit(seed)))
    samples = hashed.filter(pmod("draw", "count") < MAX_FITTED_VECTORS).groupBy("cell")
    centroids = samples.applyInArrow(fit_cell, "unit binary, cell bigint")
    return materialize(
        centroids.withColumn("id", monotonically_increasing_id()), "centres"
    )


def _assign_child_cells(
    units: DataFrame,
    members: DataFrame,
    askers: DataFrame,
    children: DataFrame,
    ground_truth: list[Row],
    recall: float,
    size: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign members and query vectors (`askers`) to cells on the next level of the tree.

    Each member goes to its nearest child, and each query to enough children to reach `recall` on `ground_truth`.
    """

    def rank_children(rows: DataFrame, count: int) -> DataFrame:
        candidates = _best_in_cells(rows, children, count, size).withColumnRenamed(
            "neighbour", "cell"
        )
        return top_per_group(candidates, ["id"], "similarity", ["cell"], count, "place")

    def assign_to_children(rows: DataFrame, count: int) -> DataFrame:
        cells = (
            rank_children(rows, count)
            .groupBy("id")
            .agg(collect_list("cell").alias("cells"))
        )
        return materialize(units.join(cells, "id"), "cells").select(
            "id", "unit", explode("cells").alias("cell")
        )

    members = assign_to_children(members, 1)
    pairs = create_small_df(
        units.sparkSession,
        [(row.id, row.neighbour) for row in ground_truth],
        "id bigint, neighbour bigint",
    )
    target_cells = pairs.join(
        members.select(col("id").alias("neighbour"), "cell"), "neighbour"
    )
    reachable_cells = rank_children(askers.join(pairs, "id", "left_semi"), _ALL_CELLS)
    ranks = [
        row.place
        for row in target_cells.join(reachable_cells, ["id", "cell"])
        .select("place")
        .collect()
    ]
    return members, assign_to_children(
        askers, _probes_needed(ranks, len(ground_truth) * recall)
    )


def _best_in_cells(
    askers: DataFrame, members: DataFrame, count: int, size: int
) -> DataFrame:
    """For each query vector in `askers`, return the `count` nearest members from every member bucket of its cell.

    Each side of a large cell is hashed into buckets and replicated across the buckets of the other side.
    The partition count scales with the total bytes after replication, which grow with the cells probed per query.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return _top_k_neighbours(
            tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), count, size
        )

    is_query = col("asks")
    rows = askers.withColumn("asks", lit(True)).unionByName(
        members.withColumn("asks", lit(False))
    )
    sides = {
        "asker_share": (is_query, _ASKERS_PER_TASK),
        "member_share": (~is_query, _MEMBERS_PER_TASK),
    }
    max_bucket_ids = (
        floor(count_if(on_side) / limit).alias(name)
        for name, (on_side, limit) in sides.items()
    )
    cells = rows.groupBy("cell").agg(
        *max_bucket_ids, F.count("*").alias("rows"), count_if(is_query).alias("askers")
    )
    copies = expr("askers * (member_share + 1) + (`rows` - askers) * (asker_share + 1)")
    cells, metrics = materialize_with_metrics(
        cells, "cell-sizes", copies=coalesce(F.sum(copies), lit(0))
    )
    large_cells = cells.filter(greatest(*sides) > 0).drop("askers")
    rows = (
        lookup(rows, large_cells, "cell", row_count="rows")
        .drop("rows")
        .fillna(0, list(sides))
    )
    for name, (on_side, _) in sides.items():
        hash_bucket = array(pmod(xxhash64("id"), col(name) + 1))
        all_buckets = sequence(lit(0), col(name))
        rows = rows.withColumn(
            name, explode(when(on_side, hash_bucket).otherwise(all_buckets))
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(metrics["copies"] * 4 * size / _BYTES_PER_TASK)
    )
    return (
        rows.repartition(num_partitions, "cell", *sides)
        .groupBy("cell", *sides)
        .applyInArrow(search_tile, _FOUND_SCHEMA)
    )


def _top_k_neighbours(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, count: int, size: int
) -> pa.Table:
    """Return the `count` most similar candidates for each query vector."""
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = _unpack_vectors(queries, size)
    candidate_matrix = _unpack_vectors(candidates, size)
    k = min(count, len(candidates))
    indices = np.empty((len(query_ids), k), np.int64)
    scores = np.empty((len(query_ids), k), np.float32)
    for start in range(0, len(query_ids) if k else 0, _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        similarities = query_matrix[chunk] @ candidate_matrix.T
        indices[chunk] = np.argpartition(similarities, -k, axis=1)[:, -k:]
        scores[chunk] = np.take_along_axis(similarities, indices[chunk], axis=1)
    return pa.table(
        {
            "id": query_ids.repeat(k),
            "neighbour": candidate_ids[indices.ravel()],
            "similarity": scores.ravel(),
        }
    )
