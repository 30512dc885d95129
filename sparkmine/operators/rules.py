"""Association rules from frequent itemsets, and items recommended by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most rules that are sent to every task.
BROADCAST_RULES_LIMIT = 200_000


def association_rules(itemsets: DataFrame, baskets: DataFrame, least_confidence: float = 0.5) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) of the rules A without i -> i.

    ``itemsets`` holds every frequent (items, support), subsets included, and
    ``baskets`` one row with their number ``n``. A rule's antecedent is itself
    frequent, so each itemset meets its own subsets in the same table.
    """
    larger = itemsets.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    split = larger.select("consequent", "support", F.array_remove("items", F.col("consequent")).alias("antecedent"))
    whole = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("of_antecedent"))
    single = itemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("support").alias("of_consequent"))
    rules = split.join(whole, "antecedent").withColumn("confidence", F.col("support") / F.col("of_antecedent"))
    lift = F.col("confidence") * F.col("n") / F.col("of_consequent")
    return (
        rules.where(F.col("confidence") >= least_confidence).join(single, "consequent").crossJoin(F.broadcast(baskets))
        .select("antecedent", "consequent", "support", "confidence", lift.alias("lift"))
    )


def recommend(baskets: DataFrame, rules: DataFrame, item_supports: DataFrame, k: int = 3) -> DataFrame:
    """(basket_id, rank, item, score): up to ``k`` items missing in each basket, by the most confident rule.

    ``baskets`` holds (basket_id, items). Rules are listed under the rarest item of
    their antecedent, so a basket tries few rules in vain. Equal scores go by
    smaller item; several rows of one basket id count together.
    """
    rarest = (
        rules.select("antecedent", F.explode("antecedent").alias("item")).distinct().join(item_supports, "item")
        .groupBy("antecedent").agg(F.min_by("item", F.struct("support", "item")).alias("rarest"))
    )
    listed = rules.join(rarest, "antecedent").select("rarest", "antecedent", F.col("consequent").alias("item"), "confidence")
    if rules.count() <= BROADCAST_RULES_LIMIT:
        listed = F.broadcast(listed)
    tried = baskets.select("basket_id", "items", F.explode("items").alias("rarest")).join(listed, "rarest")
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("item"))
    scores = tried.where(applies).groupBy("basket_id", "item").agg(F.max("confidence").alias("score"))
    order = Window.partitionBy("basket_id").orderBy(F.desc("score"), "item")
    return scores.select("basket_id", F.row_number().over(order).alias("rank"), "item", "score").where(F.col("rank") <= k)
