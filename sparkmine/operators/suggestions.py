"""People who share the most friends with a person and aren't friends yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize

# Friends of one person that meet all the others in one task.
SLICE_FRIENDS = 2_000


def mutual_friends(edges: DataFrame, slice_friends: int = SLICE_FRIENDS) -> DataFrame:
    """(a, b, mutual) for people a < b who have a friend in common, friends themselves or not.

    ``edges`` holds each friendship once. The friends of a widely known person
    are dealt over slices, and each slice meets all of them in a task of its own.
    Pairs are counted before they are shuffled.
    """
    both = edges.select(F.col("src").alias("hub"), F.col("dst").alias("person")).unionByName(
        edges.select(F.col("dst").alias("hub"), F.col("src").alias("person"))
    )
    known = both.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / F.lit(slice_friends)).cast("int").alias("slices"))
    both = materialize(both.join(known, "hub"))
    one = both.select("hub", F.pmod(F.xxhash64("person"), F.col("slices").cast("long")).cast("int").alias("slice"), F.col("person").alias("a"))
    every = both.select("hub", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("person").alias("b"))
    met = one.join(every, ["hub", "slice"]).where("a < b")
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"))


def suggest_friends(edges: DataFrame, k: int = 10, slice_friends: int = SLICE_FRIENDS) -> DataFrame:
    """(person, rank, suggestion, mutual): up to ``k`` people per person, ties to the smaller id."""
    friends = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    pairs = materialize(mutual_friends(edges, slice_friends).join(friends, ["a", "b"], "left_anti"))
    both = pairs.select(F.col("a").alias("person"), F.col("b").alias("suggestion"), "mutual").unionByName(
        pairs.select(F.col("b").alias("person"), F.col("a").alias("suggestion"), "mutual")
    )
    order = Window.partitionBy("person").orderBy(F.desc("mutual"), "suggestion")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("person", "rank", "suggestion", "mutual")
