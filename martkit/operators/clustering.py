"""Deterministic k-means over geographic coordinates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martkit.operators.relational import sort_desc
from martkit.workspace import materialize, create_small_df


class _Centroid(NamedTuple):
    lon: float
    lat: float
    weight: int


def cluster_points(
    points: DataFrame, num_clusters: int, max_iterations: int, weight: str
) -> DataFrame:
    """Run k-means on `lon` and `lat`, weighted by `weight`. Return `cluster` (1-based), `lat`, `lon` and `row_count`.

    Centroids are initialized to the most frequent points, which MLlib's KMeans does not support. Ties go to
    the lowest cluster id, empty clusters keep their centroid, and rows without coordinates are ignored. The input
    is read once; each iteration runs over the distinct points and collects one row per cluster. Iteration stops
    early once no centroid moves.
    """
    weighted_points = materialize(
        points.groupBy("lon", "lat").agg(F.sum(weight).alias("weight")), "points"
    ).dropna()
    centroids = [
        _Centroid(row.lon, row.lat, 0)
        for row in sort_desc(weighted_points, "weight", ["lon", "lat"]).take(
            num_clusters
        )
    ]
    for _ in range(max_iterations if centroids else 0):
        previous, centroids = centroids, _update_centroids(centroids, weighted_points)
        if all(old[:2] == new[:2] for old, new in zip(previous, centroids)):
            break
    rows = [
        (cluster_id, centroid.lat, centroid.lon, centroid.weight)
        for cluster_id, centroid in enumerate(centroids, 1)
    ]
    return create_small_df(
        points.sparkSession,
        rows,
        "cluster int, lat double, lon double, row_count bigint",
    )


def _update_centroids(
    centroids: list[_Centroid], weighted_points: DataFrame
) -> list[_Centroid]:
    """Recompute each centroid as the weighted mean of the points assigned to it."""
    distances = ", ".join(
        f"pow(lon - {lon!r}D, 2) + pow(lat - {lat!r}D, 2)" for lon, lat, _ in centroids
    )
    nearest_index = expr(
        f"array_position(array({distances}), array_min(array({distances}))) - 1"
    )
    lon, lat = (
        F.sum(col(axis) * col("weight")) / F.sum("weight") for axis in ("lon", "lat")
    )
    means = (
        weighted_points.groupBy(nearest_index).agg(lon, lat, F.sum("weight")).collect()
    )
    updated = {index: _Centroid(*mean) for index, *mean in means}
    return [
        updated.get(index, centroid._replace(weight=0))
        for index, centroid in enumerate(centroids)
    ]
