"""Nearest-edge work over all pairs of points, without a table of the pairs.

Points are dealt into blocks, and every two blocks meet in one task. The task keeps
only what can matter: the minimum spanning tree of its points, or the smallest
distance between each two clusters. Every edge of the whole minimum spanning tree
is in the tree of some pair of blocks, so the few edges kept contain it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points of one block; a task holds two blocks and one row of their distances.
BLOCK_POINTS = 2048


def squared_distances(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of one point to many, added up in the order of the dimensions."""
    out = np.zeros(len(others))
    for x, column in zip(point, others.T):
        out += (x - column) ** 2
    return out


def coordinates(table: pa.Table) -> np.ndarray:
    return table["coords"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def spanning_tree(ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, d2) of the minimum spanning tree under the order (d2, i, j), grown point by point."""
    n = len(ids)
    near, low, high = np.full(n, np.inf), np.full(n, ids.max()), np.full(n, ids.max())
    outside, new, edges = np.ones(n, bool), 0, []
    for _ in range(n - 1):
        outside[new] = False
        d2 = squared_distances(points[new], points)
        a, b = np.minimum(ids, ids[new]), np.maximum(ids, ids[new])
        closer = outside & ((d2 < near) | ((d2 == near) & ((a < low) | ((a == low) & (b < high)))))
        near, low, high = np.where(closer, d2, near), np.where(closer, a, low), np.where(closer, b, high)
        left = np.flatnonzero(outside)
        tied = left[near[left] == near[left].min()]
        new = tied[np.lexsort((high[tied], low[tied]))[0]]
        edges.append(new)
    return low[edges], high[edges], near[edges]


def over_block_pairs(points: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str, block_points: int = BLOCK_POINTS) -> DataFrame:
    """``work`` over the union of every two blocks of ``points``, whose first column is the id."""
    blocks = max(1, -(-points.count() // block_points))
    own = F.pmod(F.xxhash64(points.columns[0]), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    if blocks > 1:  # a block alone is part of its pairs
        others = F.filter(others, lambda other: other != own)
    met = points.select("*", own.alias("_own"), F.explode(others).alias("_other"))
    return met.groupBy(F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b")).applyInArrow(
        lambda table: work(table.drop_columns(["_own", "_other"])), schema
    )


def forest_of_block_pairs(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """(i, j, d2): the spanning trees of all pairs of blocks of (point_id, coords)."""

    def work(table: pa.Table) -> pa.Table:
        i, j, d2 = spanning_tree(table["point_id"].to_numpy(), coordinates(table))
        return pa.table({"i": pa.array(i, pa.int64()), "j": pa.array(j, pa.int64()), "d2": pa.array(d2, pa.float64())})

    return over_block_pairs(points.select("point_id", "coords"), work, "i long, j long, d2 double", block_points).distinct()


def distances_between(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """(a, b, d2): smallest distance between points of clusters a < b, from (point_id, coords, cluster)."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster")
        clusters, where, size = np.unique(table["cluster"].to_numpy(), return_index=True, return_counts=True)
        own, place = coordinates(table), np.repeat(np.arange(len(clusters)), size)
        best = np.full((len(clusters), len(clusters)), np.inf)
        for row, point in enumerate(own):
            best[place[row]] = np.minimum(best[place[row]], np.minimum.reduceat(squared_distances(point, own), where))
        a, b = np.triu_indices(len(clusters), 1)
        return pa.table({"a": clusters[a], "b": clusters[b], "d2": best[a, b]})

    found = over_block_pairs(points.select("point_id", "coords", "cluster"), work, "a int, b int, d2 double", block_points)
    return found.groupBy("a", "b").agg(F.min("d2").alias("d2"))


def cut_tree(ids: np.ndarray, i: np.ndarray, j: np.ndarray, d2: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Clusters of single link from edges that contain the minimum spanning tree: (cluster of each id, edges kept).

    Clusters are numbered from 0: single points by id, then the others by their
    heaviest edge, lightest first.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    order = np.argsort(ids)
    start, end = (order[np.searchsorted(ids, x, sorter=order)].tolist() for x in (i, j))
    by_weight, kept, heaviest = np.lexsort((j, i, d2)).tolist(), [], {}
    left = len(ids)
    for edge in by_weight:
        if left <= k:
            break
        a, b = root(start[edge]), root(end[edge])
        if a != b:
            parent[a] = b
            heaviest[b] = len(kept)
            kept.append(edge)
            left -= 1
    roots = [root(x) for x in range(len(ids))]
    ranked = sorted({(heaviest.get(r, -1), ids[r] if r not in heaviest else 0, r) for r in roots})
    number = {r: c for c, (_, _, r) in enumerate(ranked)}
    return np.array([number[r] for r in roots], np.int32), np.array(kept, np.int64)
