"""Access to the raw parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer partitions than cores.

    Large inputs already arrive in many splits and pass through unchanged; a
    small file read as one split would otherwise leave every core but one idle
    in the row-expanding stages (pair and subset enumeration).
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def exact_path(path: str) -> str:
    """``path`` as a pattern that matches only itself: a stream takes a single file only from a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
