"""Triangles and clustering coefficients of simple undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.undirected import degrees
from sparkmine.session import materialize


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(a, b, c): every triangle once, its nodes by degree, ties by id.

    Each edge points to its end of higher degree. A node then points to at most
    sqrt(2 * edges) others, hubs to very few, so the pairs that are tried stay
    few whatever the degrees are.
    """
    known = degrees(nodes, edges)
    ends = edges.join(known.select(F.col("node").alias("src"), F.col("degree").alias("d")), "src").join(
        known.select(F.col("node").alias("dst"), F.col("degree").alias("e")), "dst"
    )
    low, high = F.struct(F.col("d"), F.col("src").alias("node")), F.struct(F.col("e").alias("d"), F.col("dst").alias("node"))
    arrows = materialize(ends.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high")))
    first = arrows.select(F.col("low.node").alias("a"), F.col("high").alias("b"))
    second = arrows.select(F.col("low.node").alias("a"), F.col("high").alias("c"))
    tried = first.join(second, "a").where("b < c").select("a", F.col("b.node").alias("b"), F.col("c.node").alias("c"))
    closing = arrows.select(F.col("low.node").alias("b"), F.col("high.node").alias("c"))
    return tried.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def clustering_coefficients(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, degree, triangles, clustering): the share of a node's pairs of neighbours that are linked.

    ``edges`` holds each edge once, without self-loops. Nodes with fewer than two
    neighbours get 0.
    """
    corners = triangles(nodes, edges).select(F.explode(F.array("a", "b", "c")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    found = degrees(nodes, edges).join(counts, "node", "left").na.fill(0, ["triangles"])
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("degree") > 1, F.col("triangles") / pairs).otherwise(0.0))
