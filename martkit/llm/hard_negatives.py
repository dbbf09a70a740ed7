"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Each of an anchor's positives defines a score window, and these windows overlap. Their upper bounds partition the scores
into disjoint slots, so a candidate falls into one slot even if many windows contain it. Tasks keep the top-k candidates
per slot, and each window's negatives are found by merging its slot with all lower slots.

Anchors are compared with candidates in bounded-size tiles, hash-partitioned by id, so a frequent label or vector causes
no skew, and nothing is broadcast or collected. The search is exact and costs O(anchors * candidates).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martkit.functions.arrays import all_finite
from martkit.llm.slots import Vectors, find_top_k_per_slot
from martkit.workspace import materialize, materialize_with_metrics

# Approximate number of numeric elements on each side (anchors and candidates) of a tile.
ELEMENTS_PER_TILE = 1 << 22

_TOP_K_COLUMNS = ("anchor_id", "slot", "id", "score")
_ROW_OVERHEAD = 8


class _Tiling(NamedTuple):
    anchor_blocks: int
    row_blocks: int
    dimensions: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    tile_numbers: int = ELEMENTS_PER_TILE,
) -> DataFrame:
    """Build training triplets from `vec_id`, `embedding` and `label` for the rows where `is_anchor` is true.

    Each component `x` is quantized to `floor(scale * x)`, and a row's score is its integer dot product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top `positives` other rows
    with its label. Each is paired with the top `negatives` rows of other labels that score within `percent_range`
    (inclusive) of its score; a positive that scores below zero gets no negatives. Returns `anchor_id`, `positive_id`,
    `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the minimum by label (as a string) and vector. Short and empty vectors are zero-padded. Other columns
    are ignored, and the result is empty if there are no anchors. Scores that could overflow 64 bits raise an error.
    """
    if min(positives, negatives) < 1 or not 0 <= percent_range[0] <= percent_range[1]:
        raise ValueError(
            "the counts must be positive, and the percentages ascending from zero or more"
        )
    candidates, metrics = materialize_with_metrics(
        _filter_valid_embeddings(embeddings, is_anchor),
        "vectors",
        rows=count("*"),
        anchors=count_if("is_anchor"),
        dimensions=coalesce(F.max(size("vector")), lit(0)),
    )
    row_width = metrics["dimensions"] + _ROW_OVERHEAD
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    tiling = _Tiling(
        max(
            1,
            math.ceil(
                metrics["anchors"]
                * (row_width + len(_TOP_K_COLUMNS) * positives * negatives)
                / tile_numbers
            ),
        ),
        max(parallelism, math.ceil(metrics["rows"] * row_width / tile_numbers)),
        metrics["dimensions"],
    )
    anchors = candidates.filter("is_anchor")
    int64_info = np.iinfo(np.int64)
    unbounded_slot = {
        "floors": array(lit(int64_info.min)),
        "uppers": array(lit(int64_info.max)),
    }
    top_positives = _search_top_k(
        anchors.withColumns(unbounded_slot),
        candidates,
        tiling,
        scale,
        same_label=True,
        k=positives,
    )
    windows = materialize(
        top_positives.select(
            "anchor_id", _build_score_windows(col("best"), *percent_range)
        ),
        "windows",
    )
    anchors_with_slots = anchors.join(
        windows.select(
            col("anchor_id").alias("id"), *_compute_slot_bounds(col("windows"))
        ),
        "id",
    )
    top_negatives = _search_top_k(
        anchors_with_slots, candidates, tiling, scale, same_label=False, k=negatives
    )
    return _select_window_negatives(windows.join(top_negatives, "anchor_id"), negatives)


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("string").alias("label"),
        col("embedding").cast(vector_type).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    df = df.filter(all_finite(col("vector"))).dropna()
    min_row = F.min(struct("label", "vector")).alias("row")
    deduplicated = df.groupBy("id").agg(min_row, F.max("is_anchor").alias("is_anchor"))
    return deduplicated.select("id", "row.*", "is_anchor")


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    tiling: _Tiling,
    scale: int,
    same_label: bool,
    k: int,
) -> DataFrame:
    """Return the top `k` candidates per slot for each `anchor_id` as `best`, an array sorted by slot and rank."""
    anchor_blocks, candidate_blocks, dimensions = tiling

    def search_tile(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64),) * len(_TOP_K_COLUMNS)]
        if len(anchor_table) and len(candidate_table):
            labels = pc.unique(anchor_table["label"])
            n_slots = pc.max(pc.list_value_length(anchor_table["uppers"])).as_py()
            anchor_vectors, candidate_vectors = (
                _to_vectors(table, labels, dimensions, scale)
                for table in (anchor_table, candidate_table)
            )
            floors, uppers = (
                _pad_lists(anchor_table[name], n_slots) for name in ("floors", "uppers")
            )
            results += find_top_k_per_slot(
                anchor_vectors, floors, uppers, candidate_vectors, same_label, k
            )
        return pa.table(
            [np.concatenate(parts) for parts in zip(*results)], _TOP_K_COLUMNS
        )

    def assign_tiles(
        df: DataFrame, own_blocks: int, other_blocks: int, tile_id: Column
    ) -> DataFrame:
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        df = df.toDF(*df.columns).withColumn(
            "own", pmod(xxhash64("id"), lit(own_blocks))
        )
        df = df.withColumn(
            "other", explode(sequence(lit(0).cast("bigint"), lit(other_blocks - 1)))
        )
        return df.withColumn("tile", tile_id).drop("own", "other", "is_anchor")

    own_block = col("own")
    other_block = col("other")
    anchors = assign_tiles(
        anchors,
        anchor_blocks,
        candidate_blocks,
        own_block * candidate_blocks + other_block,
    ).groupBy("tile")
    candidates = assign_tiles(
        candidates,
        candidate_blocks,
        anchor_blocks,
        other_block * candidate_blocks + own_block,
    ).groupBy("tile")
    tile_top_k = anchors.cogroup(candidates).applyInArrow(
        search_tile, ", ".join(f"{name} bigint" for name in _TOP_K_COLUMNS)
    )
    # Spark also applies this limit before the shuffle, so a task sends at most `k` rows per slot across all its tiles.
    rank = row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
    )
    best = sort_array(collect_list(struct("slot", "place", "id", "score"))).alias(
        "best"
    )
    return (
        tile_top_k.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("anchor_id")
        .agg(best)
    )


def _to_vectors(
    table: pa.Table, labels: pa.Array, dimensions: int, scale: int
) -> Vectors:
    components = np.floor(
        scale * _pad_lists(table["vector"], dimensions).astype(np.float64)
    )
    return Vectors(
        table["id"].to_numpy(),
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        components,
    )


def _pad_lists(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix. Padded slots have bounds (0, 0] and are therefore empty."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _build_score_windows(
    positives: Column, min_percent: int, max_percent: int
) -> Column:
    """Return each positive's `id`, `score` and the `lower` and `upper` bounds for negatives, in exact arithmetic."""

    def build_window(positive: Column) -> Column:
        score = positive["score"].cast("decimal(19, 0)")
        lower = ceil(score * min_percent / 100)
        upper = floor(score * max_percent / 100)
        bounds = lower.cast("bigint").alias("lower"), upper.cast("bigint").alias(
            "upper"
        )
        return struct(
            positive["id"].alias("id"), positive["score"].alias("score"), *bounds
        )

    return transform(positives, build_window).alias("windows")


def _compute_slot_bounds(windows: Column) -> tuple[Column, Column]:
    """Compute slot bounds. Each slot extends down to the next window's upper bound, clipped to its own window."""
    floors = transform(
        windows,
        lambda window, i: greatest(get(windows, i + 1)["upper"], window["lower"] - 1),
    )
    return floors.alias("floors"), windows["upper"].alias("uppers")


def _select_window_negatives(anchors: DataFrame, k: int) -> DataFrame:
    """Select each window's top `k` negatives by merging its slot with all lower slots and applying its lower bound."""

    def prepend_slot(acc: Column, slot: Column) -> Column:
        slot_rows = F.filter("best", lambda row: row["slot"] == slot)
        return concat(array(F.slice(concat(slot_rows, acc[0]), 1, k)), acc)

    reversed_slots = sequence(size("windows") - 1, lit(0))
    suffixes = aggregate(
        reversed_slots, array(F.slice("best", 1, 0)), prepend_slot
    ).alias("suffixes")
    window_candidates = anchors.select(
        "anchor_id", inline(arrays_zip("windows", suffixes))
    ).toDF("anchor_id", "own", "below")
    negatives = F.filter("below", lambda row: row["score"] >= col("own.lower"))
    return window_candidates.select(
        "anchor_id", "own", posexplode(negatives).alias("place", "negative")
    ).select(
        "anchor_id",
        col("own.id").alias("positive_id"),
        (col("place") + 1).alias("rank"),
        col("negative.id").alias("negative_id"),
        col("own.score").alias("positive_score"),
        col("negative.score").alias("negative_score"),
    )
