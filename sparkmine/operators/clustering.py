"""CURE clustering: single link on a sample, scattered representatives, assignment.

Distances are squared Euclidean. Single link with k clusters is the minimum
spanning tree of the sample without its k - 1 heaviest edges, ties broken by
(d2, smaller id, larger id). Trees of pairs of point blocks hold all its edges;
what they leave is merged in one task, or beyond ``MERGED_EDGES`` by Borůvka
rounds over tables (every cluster picks its lightest outgoing edge, and the
connected-components operator finds the merges). Representatives are chosen farthest-first for
all clusters at once, and every point of the full data is assigned by a
broadcast of the few shrunk representatives, so the full data never shuffles
for the assignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.vectors import squared_distance
from sparkmine.operators.components import connected_components
from sparkmine.operators.spanning import BLOCK_POINTS, cut_tree, distances_between, forest_of_block_pairs
from sparkmine.session import materialize

# Largest sample shipped whole to every task when pairing points.
BROADCAST_POINTS_LIMIT = 200_000
# Most points and candidate edges of the spanning tree that one task merges.
MERGED_EDGES = 2_000_000


def distinct_points(points: DataFrame) -> DataFrame:
    """Points with coordinates, one row per point_id (copies collapse)."""
    return points.where(F.col("coords").isNotNull()).dropDuplicates(["point_id"])


def dimension(points: DataFrame) -> int:
    d = points.agg(F.max(F.size("coords")).alias("d")).first()["d"]
    if d is None:
        raise ValueError("no points with coordinates")
    return int(d)


def pairwise_distances(sample: DataFrame, dim: int) -> DataFrame:
    """(i, j, d2) for every pair of points with i < j; quadratic by definition."""
    left = sample.select(F.col("point_id").alias("i"), F.col("coords").alias("ci"))
    right = sample.select(F.col("point_id").alias("j"), F.col("coords").alias("cj"))
    if sample.count() <= BROADCAST_POINTS_LIMIT:
        right = F.broadcast(right)
    return left.join(right, F.col("i") < F.col("j")).select("i", "j", squared_distance("ci", "cj", dim).alias("d2"))


def _edge_key() -> Column:
    return F.struct("d2", "i", "j")


def minimum_spanning_forest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(i, j, d2) edges of the minimum spanning forest under the order (d2, i, j)."""
    edges = materialize(edges)
    comp = materialize(nodes.select(F.col("node"), F.col("node").alias("comp")))
    tree = None
    while True:
        ci = comp.select(F.col("node").alias("i"), F.col("comp").alias("ci"))
        cj = comp.select(F.col("node").alias("j"), F.col("comp").alias("cj"))
        crossing = edges.join(ci, "i").join(cj, "j").where(F.col("ci") != F.col("cj"))
        ends = crossing.select(F.explode(F.array("ci", "cj")).alias("c"), _edge_key().alias("e"))
        best = ends.groupBy("c").agg(F.min("e").alias("e")).select("c", "e.d2", "e.i", "e.j")
        best = materialize(best)
        if best.isEmpty():
            break
        chosen = best.select("i", "j", "d2").distinct()
        tree = chosen if tree is None else tree.unionByName(chosen)
        tree = materialize(tree)
        # Merge the components joined by the chosen edges.
        links = (
            chosen.join(ci, "i").join(cj, "j").select(F.col("ci").alias("src"), F.col("cj").alias("dst"))
        )
        merged = connected_components(comp.select(F.col("comp").alias("node")).distinct(), links)
        comp = materialize(
            comp.join(merged.withColumnRenamed("node", "comp").withColumnRenamed("component", "_new"), "comp")
            .select("node", F.col("_new").alias("comp"))
        )
    if tree is None:
        return edges.limit(0).select("i", "j", "d2")
    return tree


@dataclass
class SingleLink:
    members: DataFrame  # (point_id, coords, cluster)
    kept: DataFrame  # (i, j, d2) spanning-tree edges inside clusters


def single_link(
    sample: DataFrame, k: int, dim: int, block_points: int = BLOCK_POINTS, merged_edges: int = MERGED_EDGES
) -> SingleLink:
    """Single-link clusters of ``sample`` (point_id, coords) down to k clusters.

    Numbered from 0: one-point clusters first by point_id, then the others by
    their heaviest kept edge, lightest first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    edges = materialize(forest_of_block_pairs(sample, block_points))
    if edges.count() + sample.count() > merged_edges:
        return _cut_by_tables(sample, edges, k)

    def merge(table: pa.Table) -> pa.Table:
        """Members as (point_id, cluster), kept edges as (i, j, d2)."""
        single = table["j"].is_null()
        points, links = table.filter(single), table.filter(pc.invert(single))
        ids, (i, j, d2) = points["i"].to_numpy(), (links[c].to_numpy() for c in ("i", "j", "d2"))
        cluster, kept = cut_tree(ids, i, j, d2, k)
        none = pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.float64()), pa.nulls(len(kept), pa.int32())
        return pa.table({
            "i": np.concatenate([ids, i[kept]]), "j": pa.concat_arrays([none[0], pa.array(j[kept])]),
            "d2": pa.concat_arrays([none[1], pa.array(d2[kept])]), "cluster": pa.concat_arrays([pa.array(cluster), none[2]]),
        })

    points = sample.select(F.col("point_id").alias("i"), F.lit(None).cast("long").alias("j"), F.lit(None).cast("double").alias("d2"))
    found = materialize(points.unionByName(edges).groupBy().applyInArrow(merge, "i long, j long, d2 double, cluster int"))
    members = found.where("j IS NULL").select(F.col("i").alias("point_id"), "cluster")
    return SingleLink(materialize(sample.join(members, "point_id")), found.where("j IS NOT NULL").select("i", "j", "d2"))


def _cut_by_tables(sample: DataFrame, edges: DataFrame, k: int) -> SingleLink:
    """Single link where the candidate edges are too many for one task."""
    nodes = sample.select(F.col("point_id").alias("node"))
    tree = minimum_spanning_forest(nodes, edges)
    heaviest = tree.orderBy(F.desc("d2"), F.desc("i"), F.desc("j")).limit(k - 1)
    kept = materialize(tree.join(heaviest, ["i", "j"], "left_anti"))
    comps = connected_components(nodes, kept.select(F.col("i").alias("src"), F.col("j").alias("dst")))
    comps = materialize(comps)
    heavy = (
        kept.join(comps.select(F.col("node").alias("i"), "component"), "i")
        .groupBy("component")
        .agg(F.max(_edge_key()).alias("_heavy"))
    )
    order = Window.orderBy(F.col("_heavy").isNotNull(), "_heavy", "component")
    numbering = (
        comps.select("component").distinct().join(heavy, "component", "left")
        .select("component", (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    )
    members = comps.join(F.broadcast(numbering), "component").select(F.col("node").alias("point_id"), "cluster")
    return SingleLink(materialize(sample.join(members, "point_id")), kept)


def cluster_min_distances(result: SingleLink, block_points: int = BLOCK_POINTS) -> DataFrame:
    """(a, b, d2): smallest point-to-point distance between clusters a < b."""
    return distances_between(result.members, block_points)


def centroids(members: DataFrame, dim: int) -> DataFrame:
    """(cluster, n, centroid) over members (point_id, coords, cluster)."""
    aggs = [F.avg(F.get(F.col("coords"), d)).alias(f"_c{d}") for d in range(dim)]
    return members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *aggs).select(
        "cluster", "n", F.array(*[F.col(f"_c{d}") for d in range(dim)]).alias("centroid")
    )


def representatives(members: DataFrame, n: int, dim: int) -> DataFrame:
    """(cluster, ordinal, point_id, coords): up to n well-scattered points per cluster.

    The first is the member with the smallest coordinates; each next one is
    the member farthest from its nearest chosen one, ties to smaller
    coordinates and then point_id. All clusters advance together.
    """
    pool = materialize(members.select("cluster", "point_id", "coords").withColumn("_near", F.lit(None).cast("double")))
    chosen = []
    for ordinal in range(1, n + 1):
        key = F.struct(
            F.coalesce(-F.col("_near"), F.lit(0.0)).alias("neg"), F.col("coords"), F.col("point_id")
        )
        pick = (
            pool.groupBy("cluster").agg(F.min(key).alias("_k"))
            .select("cluster", F.col("_k.point_id").alias("point_id"), F.col("_k.coords").alias("coords"))
            .withColumn("ordinal", F.lit(ordinal).cast("int"))
        )
        pick = materialize(pick)
        chosen.append(pick)
        rep = pick.select("cluster", F.col("point_id").alias("_rep"), F.col("coords").alias("_rc"))
        pool = (
            pool.join(F.broadcast(rep), "cluster")
            .where(F.col("point_id") != F.col("_rep"))
            .withColumn("_d", squared_distance("coords", "_rc", dim))
            .withColumn("_near", F.when(F.col("_near").isNull(), F.col("_d")).otherwise(F.least("_near", "_d")))
            .select("cluster", "point_id", "coords", "_near")
        )
        pool = materialize(pool)
    out = chosen[0]
    for c in chosen[1:]:
        out = out.unionByName(c)
    return out.select("cluster", "ordinal", "point_id", "coords")


def shrink(reps: DataFrame, cents: DataFrame, alpha: float, dim: int) -> DataFrame:
    """(cluster, ordinal, coords) moved ``alpha`` of the way toward the centroid."""
    joined = reps.join(F.broadcast(cents.select("cluster", "centroid")), "cluster")
    moved = [
        F.get(F.col("coords"), d) + F.lit(alpha) * (F.get(F.col("centroid"), d) - F.get(F.col("coords"), d))
        for d in range(dim)
    ]
    return joined.select("cluster", "ordinal", F.array(*moved).alias("coords"))


def assign(points: DataFrame, shrunk: DataFrame, dim: int) -> DataFrame:
    """(point_id, cluster) of the nearest representative, ties to the lower cluster.

    The representatives (k * n rows) travel as one broadcast array row.
    """
    reps = shrunk.agg(F.collect_list(F.struct("cluster", "coords")).alias("_reps"))
    joined = points.crossJoin(F.broadcast(reps))
    nearest = F.array_min(
        F.transform(
            "_reps",
            lambda r: F.struct(squared_distance(F.col("coords"), r["coords"], dim).alias("d2"), r["cluster"].alias("cluster")),
        )
    )
    return joined.select("point_id", nearest["cluster"].alias("cluster"))


@dataclass
class Cure:
    single_link: SingleLink
    members: DataFrame  # sample (point_id, coords, cluster)
    centroids: DataFrame
    representatives: DataFrame
    shrunk: DataFrame
    assignments: DataFrame  # every point (point_id, cluster)


def cure(points: DataFrame, sample: DataFrame, k: int = 3, n: int = 4, alpha: float = 0.2) -> Cure:
    """Whole CURE job: cluster the sample, pick and shrink representatives, assign all points."""
    sample = materialize(sample.select("point_id", "coords"))
    dim = dimension(sample)
    sl = single_link(sample, k, dim)
    members = sl.members
    cents = materialize(centroids(members, dim))
    reps = representatives(members, n, dim)
    shrunk = materialize(shrink(reps, cents, alpha, dim))
    assigned = assign(points.select("point_id", "coords"), shrunk, dim)
    return Cure(sl, members, cents, reps, shrunk, assigned)
