"""Mix the sources of a corpus to target weights and deal the mix over output shards.

Every source has a weight and a target number of words. Its documents lie in a
random but repeatable order, and the mix takes that sequence from the start, as
often as the target asks. The taken sequence is cut into blocks. A splitting tree
deals the blocks: at each node the left half of the shards draws its share of the
node's blocks at random without replacement, so the counts it gets per source
follow the multivariate hypergeometric distribution and all quotas stay exact.
Within a shard the documents are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SHARDS = 16
BLOCKS_PER_SHARD = 32
SLICES = 1024
BROADCAST_SOURCES = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def _targets(sources: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Target words per source: shares by weight, none above its cap, the excess shared anew.

    With sources ordered by cap per weight, the level at which the uncapped ones
    share what the capped ones leave is found at the first source it does not exceed.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_number") % len(weights) + 1).cast("int"))
    numbered = (
        sources.withColumn("_number", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight.cast("double"))
        .withColumn("_cap", (F.col("_source_words") * most_repeats).cast("double"))
        .withColumn("_total", F.sum("_source_words").over(everything).cast("double"))
    )
    by_cap = everything.orderBy(F.col("_cap") / F.col("_weight"), "_number")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap") * (1 + 1e-12)
    return (
        numbered.withColumn("_level", level)
        .withColumn("_level", F.min_by(F.when(fits, F.col("_level")), F.when(fits, F.col("_cap") / F.col("_weight"))).over(everything))
        .withColumn("_target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .select("_source", "_number", "_source_words", "_total", "_target")
    )


def _deal_blocks(sources: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """The shard of every block, as one array per source, by the splitting tree."""
    quota = F.greatest(F.lit(1), F.round(F.col("_target") / F.col("_total") * shards * blocks_per_shard)).cast("int")
    blocks = sources.where("_target > 0").select(
        "_number", F.explode(F.sequence(F.lit(0), quota - 1)).alias("_block"), F.lit(0).alias("_node")
    )
    width = shards
    while width > 1:
        node = Window.partitionBy("_node")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(width), "_number", "_block"), "_number", "_block"))
        left = F.round(F.count("*").over(node) * ((width + 1) // 2) / F.lit(width))
        blocks = blocks.select("_number", "_block", F.when(drawn <= left, F.col("_node") * 2).otherwise(F.col("_node") * 2 + 1).alias("_node"))
        width = (width + 1) // 2
    ordered = F.array_sort(F.collect_list(F.struct("_block", "_node")))
    return blocks.groupBy("_number").agg(F.transform(ordered, lambda b: b["_node"]).alias("_dealt"))


def plan_mixture(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    shards: int = SHARDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``words``, ``source_words``, ``target_words`` and ``shards``.

    ``shards`` (a power of two) lists the output shard of each copy that the mix
    takes of the document; it is empty where the document stays out. Sources take
    the weights in turn, in code point order, a null source last. A null or blank
    text has no words. Equal rows are separate documents. The same rows give the
    same mix. Columns of ``docs`` with one of the four names are replaced.
    """
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    made = ("words", "source_words", "target_words", "shards")
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    placed = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in made or c in (key, text, source)],
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("_words"),
        F.col(source).alias("_source"),
        place.alias("_place"),
        F.shiftrightunsigned(place, 64 - (SLICES - 1).bit_length()).cast("int").alias("_slice"),
    )
    slices = materialize(placed.groupBy("_source", "_slice").agg(F.sum("_words").alias("_slice_words")))
    sources = _targets(slices.groupBy("_source").agg(F.sum("_slice_words").alias("_source_words")), weights, most_repeats)
    sources = materialize(sources)
    dealt = _deal_blocks(sources, shards, blocks_per_shard, seed)
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_source", "_slice", F.coalesce(F.sum("_slice_words").over(earlier), F.lit(0)).alias("_offset")
    )
    plan = materialize(
        sources.join(dealt, "_number", "left")
        .join(offsets.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
        .groupBy("_source", "_source_words", "_target", "_dealt")
        .agg(F.map_from_entries(F.collect_list(F.struct("_slice", "_offset"))).alias("_offsets"))
        .withColumnRenamed("_source", "_of")
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    in_slice = Window.partitionBy("_source", "_slice").orderBy("_place", "_words")
    start = F.coalesce(F.sum("_words").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.floor(F.col("_target") / F.col("_source_words"))
    rest = F.col("_target") - whole * F.col("_source_words")
    copies = F.when(F.col("_words") > 0, whole + (F.col("_start") + F.col("_words") / 2 < rest).cast("int")).otherwise(0)

    def shard(copy):
        at = F.floor((copy * F.col("_source_words") + F.col("_start")) / F.col("_target") * F.size("_dealt"))
        return F.element_at("_dealt", F.least(at + 1, F.size("_dealt")).cast("int"))

    taken = F.when(F.col("_copies") > 0, F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), shard))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    return (
        placed.withColumn("_start", start)
        .join(plan, F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_start", F.col("_start") + F.element_at("_offsets", F.col("_slice")))
        .withColumn("_copies", copies.cast("int"))
        .select(
            *kept,
            F.col("_words").alias("words"),
            F.col("_source_words").alias("source_words"),
            F.col("_target").alias("target_words"),
            F.coalesce(taken, F.array().cast("array<int>")).alias("shards"),
        )
    )


def draw_mixture(planned: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """One row per taken copy, laid out by ``shard`` and shuffled within each shard."""
    copies = planned.select("*", F.posexplode("shards").alias("_copy", "shard")).drop("shards")
    # A shard's rows go to several tasks, each with its own stretch of the shard's random order.
    return (
        copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(key), "_copy"))
        .repartitionByRange("shard", "_order")
        .sortWithinPartitions("shard", "_order")
        .drop("_copy", "_order")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mixture(docs).select(
        "doc_id",
        F.col("words").alias("size"),
        F.col("source_words").alias("source_size"),
        F.col("target_words").alias("target"),
        (F.col("words") * F.size("shards")).alias("taken"),
        "shards",
    )
