"""Readers for the plain-text inputs of the command-line jobs.

Every reader declares its schema, tolerates CRLF line ends, padding and a
missing final newline, and freezes generated ids by writing them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import materialize


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    return text.select(F.btrim("value", F.lit(" \t\r")).alias("value")).where(F.col("value") != "")


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """(basket_id, items): one comma-separated list of integer items per line."""
    lines = _lines(spark, path)
    items = F.transform(F.split("value", ","), lambda x: F.btrim(x, F.lit(" \t")).cast("bigint"))
    out = lines.select(F.monotonically_increasing_id().alias("basket_id"), items.alias("items"))
    return materialize(out)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, movie_id, rating) from a CSV with a header; later columns are ignored."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = raw.columns
    return raw.select(
        F.col(cols[0]).cast("bigint").alias("user_id"),
        F.col(cols[1]).cast("bigint").alias("movie_id"),
        F.col(cols[2]).cast("double").alias("rating"),
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """(point_id, coords): one comma-separated vector per line; ids follow input order."""
    lines = _lines(spark, path)
    coords = F.transform(F.split("value", ","), lambda x: F.btrim(x, F.lit(" \t")).cast("double"))
    return materialize(lines.select(F.monotonically_increasing_id().alias("point_id"), coords.alias("coords")))


def read_edges(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """(src, dst): the first two whitespace-separated tokens of each line."""
    tokens = F.regexp_extract_all(F.col("value"), F.lit(r"(\S+)"), 1)
    lines = _lines(spark, path).select(tokens.alias("t")).where(F.size("t") >= 2)
    return lines.select(F.get("t", 0).cast(id_type).alias("src"), F.get("t", 1).cast(id_type).alias("dst"))
