"""CURE clustering reports over the ``points`` table.

Rows without coordinates are ignored and rows with equal point_id are one
point. The sample is the rows flagged ``in_sample``; k = 3 clusters, 4
representatives per cluster, shrink factor 0.2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.clustering import (
    cluster_min_distances as min_distances,
    cure,
    dimension,
    distinct_points,
    pairwise_distances,
    single_link,
)
from sparkmine.session import materialize
from sparkmine.sources.sinks import write_assignments
from sparkmine.sources.tables import table

K = 3
REPRESENTATIVES = 4
ALPHA = 0.2


def all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_points(table(spark, data_dir, "points")).select("point_id", "coords", "in_sample"))


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(all_points(spark, data_dir).where("in_sample").select("point_id", "coords"))


def sample_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, j, d2) for every pair of sample points."""
    s = sample_points(spark, data_dir)
    return pairwise_distances(s, dimension(s))


def single_link_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point_id, cluster): single link on the sample down to three clusters."""
    s = sample_points(spark, data_dir)
    return single_link(s, K, dimension(s)).members.select("point_id", "cluster")


def cluster_min_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, d2) between every two sample clusters."""
    s = sample_points(spark, data_dir)
    return min_distances(single_link(s, K, dimension(s)))


def _cure(spark: SparkSession, data_dir: str):
    pts = all_points(spark, data_dir)
    return cure(pts, pts.where("in_sample"), K, REPRESENTATIVES, ALPHA)


def cure_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, n, centroid) of the sample clusters."""
    return _cure(spark, data_dir).centroids


def cure_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, ordinal, point_id, coords) before shrinking."""
    return _cure(spark, data_dir).representatives


def cure_shrunk_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, ordinal, coords) after moving a fifth of the way to the centroid."""
    return _cure(spark, data_dir).shrunk


def cure_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point_id, cluster) for every point of the data set."""
    return _cure(spark, data_dir).assignments


def cure_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, n): points of the whole data set per CURE cluster."""
    return _cure(spark, data_dir).assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def run_cure(
    spark: SparkSession, sample_path: str, full_path: str, k: int, n: int, alpha: float, out_file: str
) -> DataFrame:
    """Command-line job: sample and full point files in, ``x,y,cluster`` lines out.

    Prints each cluster's representatives before shrinking.
    """
    from sparkmine.sources.text import read_points

    sample = materialize(read_points(spark, sample_path))
    full = materialize(read_points(spark, full_path))
    result = cure(full, sample, k, n, alpha)
    for row in result.representatives.orderBy("cluster", "ordinal").collect():
        print(f"cluster {row['cluster']} representative {row['ordinal']}: {list(row['coords'])}")
    out = full.join(result.assignments, "point_id")
    write_assignments(out, out_file)
    return result.assignments


# DuckDB SQL stating the result of the report over the table points. The tests compare the report with it.
SAMPLE_PAIR_DISTANCES_SQL = """WITH p AS (
  SELECT DISTINCT point_id, coords FROM points WHERE coords IS NOT NULL AND in_sample
)
SELECT a.point_id AS i, b.point_id AS j,
       list_sum(list_transform(list_zip(a.coords, b.coords), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS d2
FROM p a JOIN p b ON a.point_id < b.point_id"""
