"""Connected components by alternating large-star and small-star rounds.

Edges are kept as (hi, lo) pairs with hi > lo. Large-star links every larger
neighbour of a node to the node's smallest neighbour; small-star links every
node and its smaller neighbours to the smallest of them. The edge set shrinks
to stars around each component's smallest node in O(log^2 n) rounds, with only
joins and grouped minimums: no node ever gathers its whole neighbourhood. The
minimum of a node with a large share of all edges, such as the centre of a big
component, is sent to the edges instead of the edges to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import materialize


# A node with more than one in HOT_SHARE edges is hot; there can't be more than HOT_SHARE of them.
HOT_SHARE = 1000


def join_minimums(e: DataFrame, end: str, minimums: DataFrame, edges: int) -> DataFrame:
    """The ``edges`` rows of ``e`` with ``m`` of their node in column ``end``.

    ``minimums`` holds (node, m, n), n being the number of edges with that end.
    """
    rows = minimums.withColumnRenamed("node", end)
    hot = F.broadcast(rows.where(F.col("n") * HOT_SHARE > edges).select(end, "m"))
    tried = e.join(hot, end, "left")
    rest = tried.where("m IS NULL").drop("m").join(rows.select(end, "m"), end)
    return tried.where("m IS NOT NULL").unionByName(rest)


def _digest(e: DataFrame) -> tuple:
    """Count and hash sum of an edge set, and if it is one star; equal digests mean that a round changed nothing."""
    h = F.xxhash64("hi", "lo")
    star = F.min("lo") == F.max("lo")
    return tuple(e.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.sum(h.bitwiseAND(0xFFFFF)), star).first())


def _as_pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame, edges: int) -> DataFrame:
    ends = lambda node, other, low: e.select(F.col(node).alias("node"), F.col(other).alias("v"), F.lit(low).alias("low"))
    both = ends("hi", "lo", 0).unionByName(ends("lo", "hi", 1))
    minimums = both.groupBy("node").agg(F.least("node", F.min("v")).alias("m"), F.sum("low").alias("n"))
    return join_minimums(e, "lo", minimums, edges).select("hi", F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame, edges: int) -> DataFrame:
    minimums = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    spokes = join_minimums(e, "hi", minimums, edges).where(F.col("lo") != F.col("m"))
    spokes = spokes.select(F.greatest("lo", "m").alias("hi"), F.least("lo", "m").alias("lo"))
    return spokes.unionByName(minimums.select(F.col("node").alias("hi"), F.col("m").alias("lo"))).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst",
    max_rounds: int = 200,
) -> DataFrame:
    """(node, component): each node with the smallest node id of its component.

    ``nodes`` lists every node (isolated ones included); ``edges`` may hold
    repeats, both directions and self-loops.
    """
    e = materialize(_as_pairs(edges, src, dst))
    before = _digest(e)
    for _ in range(max_rounds):
        e = materialize(_large_star(e, before[0]))  # read several times by the next half
        e = materialize(_small_star(e, before[0]))
        after = _digest(e)
        if after == before or after[-1]:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy("hi").agg(F.min("lo").alias("component")).select(F.col("hi").alias(node), "component")
    return (
        nodes.select(node)
        .distinct()
        .join(labels, node, "left")
        .select(node, F.coalesce("component", F.col(node)).alias("component"))
    )
