"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and the number of iterations is polylogarithmic even for one long chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from martkit.workspace import materialize, temporary_copy

NODES_PER_TASK = 500_000

_SALTS = 1024


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` holds undirected edges in two non-null columns. Roots and isolated nodes have no row in the result.
    """
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    directed_edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()
    directed_edges = _compress_paths_locally(directed_edges, nodes_per_task)
    with ExitStack() as cleanup_stack:
        while True:
            with cleanup_stack.pop_all():
                directed_edges, _ = cleanup_stack.enter_context(
                    temporary_copy(directed_edges)
                )
            if _is_forest_of_stars(directed_edges):
                return materialize(directed_edges, "links")
            directed_edges = _small_star(_large_star(directed_edges))


def _compress_paths_locally(edges: DataFrame, nodes_per_task: int) -> DataFrame:
    """Run union-find within each partition to link nodes directly to their local root, which saves iterations."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while node in parents:
                parent = parents[node]
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            star_edges = pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            if len(parents) >= nodes_per_task:
                yield flush(batch.schema)
        if parents:
            yield flush(batch.schema)

    return edges.mapInArrow(compress_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("centre", "neighbour").union(
        edges.select("root", "node")
    )
    larger = _with_group_min(symmetric_edges, "centre", "neighbour").filter(
        col("neighbour") > col("centre")
    )
    return larger.select(
        col("neighbour").alias("node"), least("centre", "smallest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    relinked = _with_group_min(edges, "node", "root").select(
        source_node.alias("node"), col("smallest").alias("root")
    )
    return relinked.distinct()


def _with_group_min(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Add `smallest`, the minimum `value` per `key`.

    To avoid skew, the minimum is partially aggregated map-side, then replicated per salt and joined back to the rows.
    """
    salted = pairs.withColumn("salt", pmod(xxhash64(value), lit(_SALTS)))
    minima = salted.groupBy(key).agg(
        F.min(value).alias("smallest"), collect_set("salt").alias("salt")
    )
    return salted.join(minima.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node is either only a root or a leaf linked to exactly one root."""
    roles = edges.select("node", lit(True).alias("linked")).union(
        edges.select("root", lit(False))
    )
    degrees = roles.groupBy("node").agg(
        F.max("linked").alias("linked"), count("*").alias("uses")
    )
    return degrees.filter(col("linked") & (col("uses") > 1)).isEmpty()
