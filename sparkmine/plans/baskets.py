"""Frequent-itemset reports over the ``baskets`` table.

Every row of ``baskets`` is one basket, copies included; its item set is the
distinct non-null elements of ``items``. PCY uses the hash ``(11 i + 29 j) mod
1009`` and the inclusive threshold ``s = 0.02 N``; A-Priori and SON use
``T = max(1, floor(ratio * N))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators.itemsets import (
    PCY,
    apriori,
    basket_count,
    count_itemsets,
    floor_min_count,
    item_occurrences,
    item_sets,
    item_support,
    son,
    son_by_chunks,
    son_candidates,
)
from sparkmine.operators.rules import association_rules, recommend
from sparkmine.session import materialize, scratch_path
from sparkmine.sources.sinks import write_itemsets
from sparkmine.sources.tables import table

# PCY hash parameters and thresholds of the basket reports.
PCY_A = 11
PCY_B = 29
PCY_BUCKETS = 1009
PCY_RATIO = 0.02
APRIORI_RATIO = 0.02
SON_RATIO = 0.01
SON_CHUNKS = 2
CHUNK_COUNTS = (1, 2, 3)
RULES_RATIO = 0.01
LEAST_CONFIDENCE = 0.5


def basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = table(spark, data_dir, "baskets")
    return item_sets(baskets, keep=("basket_id", "store_id"))


def _pcy(spark: SparkSession, data_dir: str, a=PCY_A, b=PCY_B, n_buckets=PCY_BUCKETS, ratio=PCY_RATIO) -> PCY:
    return PCY(basket_sets(spark, data_dir).select("items"), a, b, n_buckets, ratio)


def basket_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, support): baskets containing each item."""
    return item_support(basket_sets(spark, data_dir))


def basket_item_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, occurrences): scans of each item, repeats inside a basket included."""
    return item_occurrences(table(spark, data_dir, "baskets"))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, support) for items in at least 2% of baskets."""
    return _pcy(spark, data_dir).frequent_items()


def pcy_pair_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, j, bucket) for every pair of items seen in any basket."""
    return _pcy(spark, data_dir).pair_hash()


def pcy_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, n): PCY's first pass."""
    return _pcy(spark, data_dir).bucket_counts()


def pcy_bucket_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, n, frequent) for every non-empty bucket."""
    return _pcy(spark, data_dir).bitmap()


def pcy_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, j, support): PCY's second pass."""
    return _pcy(spark, data_dir).frequent_pairs()


def pcy_false_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, j, support): infrequent pairs that hash to frequent buckets."""
    return _pcy(spark, data_dir).false_positive_pairs()


def pcy_pruned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, j): pairs of frequent items that PCY skips because their bucket is infrequent."""
    return _pcy(spark, data_dir).pruned_pairs()


def pcy_bucket_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(frequent_buckets, n_buckets, rate)."""
    return _pcy(spark, data_dir).rate()


def pcy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(items, size, support): frequent single items and frequent pairs."""
    return _pcy(spark, data_dir).itemsets()


def pcy_occurrence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, items, size, n): PCY with single items counted by occurrences.

    Rows of kind 'frequent' are the frequent items and pairs; 'pruned' rows are the pairs
    of frequent items that PCY skips, with the number of baskets that hold them.
    """
    baskets = table(spark, data_dir, "baskets")
    sets = materialize(item_sets(baskets).select("items"))
    pcy = PCY(sets, PCY_A, PCY_B, PCY_BUCKETS, PCY_RATIO, item_counts=_occurrences(baskets))
    pruned = count_itemsets(sets, pcy.pruned_pairs().select(F.array("i", "j").alias("items")))
    both = pcy.itemsets().withColumn("kind", F.lit("frequent")).unionByName(pruned.withColumn("kind", F.lit("pruned")))
    return both.select("kind", "items", "size", F.col("support").alias("n"))


def _occurrences(baskets: DataFrame) -> DataFrame:
    return item_occurrences(baskets).withColumnRenamed("occurrences", "support")


def load_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Baskets from a parquet table (basket_id, items) or a text file of comma-separated items."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("basket_id", "items")
    from sparkmine.sources.text import read_baskets

    return read_baskets(spark, path)


def run_pcy(
    spark: SparkSession, baskets_path: str, a: int, b: int, n_buckets: int, support: float, out_dir: str, occurrences: bool = False
) -> DataFrame:
    """Command-line PCY job: itemset file, pruned-pair file, printed bucket rate.

    A ``support`` of 1 or more is an absolute basket count; below 1 it is a
    share of baskets, frequent when reaching support * N. With ``occurrences``,
    repeats of an item inside a basket count too.
    """
    baskets = load_baskets(spark, baskets_path)
    limit = {"min_count": int(support)} if support >= 1 else {"ratio": support}
    pcy = PCY(item_sets(baskets), a, b, n_buckets, **limit, item_counts=_occurrences(baskets) if occurrences else None)
    itemsets = pcy.itemsets()
    write_itemsets(itemsets, f"{out_dir}/frequent_itemsets")
    pruned = pcy.pruned_pairs().select(F.array("i", "j").alias("items"))
    write_itemsets(pruned, f"{out_dir}/pruned_pairs")
    rate = pcy.rate().first()
    print(f"frequent bucket rate: {rate['rate']:.3f}")
    return itemsets


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """(items, size, support) for each distinct item set of a basket with 2 to 4 items."""
    sets = materialize(basket_sets(spark, data_dir).select("items"))
    return count_itemsets(sets, sets.where(F.size("items").between(2, 4)))


def apriori_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(items, size, support): every itemset with support at least max(1, floor(0.02 N))."""
    sets = materialize(basket_sets(spark, data_dir).select("items"))
    min_counts = basket_count(sets).select(floor_min_count(F.col("n"), APRIORI_RATIO).alias("min_count"))
    return apriori(sets, materialize(min_counts))


def apriori_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """(store_id, items, size, support): A-Priori run separately inside every store.

    An itemset must reach max(1, floor(0.02 N)) of the store's N baskets and lie in
    baskets of two different ids, so a repeated row alone makes nothing frequent.
    """
    return store_itemsets(basket_sets(spark, data_dir).select("store_id", "basket_id", "items"))


def store_itemsets(sets: DataFrame) -> DataFrame:
    """Frequent itemsets per store from (store_id, basket_id, items) rows.

    Copies of a row are mined once, with a threshold lowered by their number, and
    counted in afterwards for the itemsets found.
    """
    rows = materialize(sets.groupBy("store_id", "basket_id", "items").agg(F.count(F.lit(1)).alias("n")))
    stores = rows.groupBy("store_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies"))
    limits = materialize(stores.select("store_id", "copies", floor_min_count(F.col("n"), APRIORI_RATIO).alias("wanted")))
    lowered = limits.select("store_id", F.greatest(F.lit(2), F.col("wanted") - F.col("copies")).alias("min_count"))
    found = materialize(apriori(rows.select("store_id", "items"), materialize(lowered), group="store_id"))

    one_id = Window.partitionBy("store_id", "basket_id")
    again = rows.withColumn("lists", F.count(F.lit(1)).over(one_id)).where("n > 1 OR lists > 1")
    again = again.select("store_id", "basket_id", F.col("items").alias("basket"), "n")
    per_id = (
        found.select("store_id", "items").join(again, "store_id")
        .where(F.size(F.array_except("items", "basket")) == 0)
        .groupBy("store_id", "items", "basket_id")
        .agg(F.sum(F.col("n") - 1).alias("copies"), (F.count(F.lit(1)) - 1).alias("same_id"))
    )
    more = per_id.groupBy("store_id", "items").agg(F.sum("copies").alias("more"), F.sum("same_id").alias("same_id"))
    return (
        found.join(more, ["store_id", "items"], "left")
        .join(limits.select("store_id", "wanted"), "store_id")
        .withColumn("ids", F.col("support") - F.coalesce("same_id", F.lit(0)))
        .withColumn("support", F.col("support") + F.coalesce("more", F.lit(0)))
        .where("support >= wanted AND ids >= 2")
        .select("store_id", "items", "size", "support")
    )


def son_candidates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(items, size): itemsets frequent in at least one of two basket chunks (ratio 0.01)."""
    sets = materialize(basket_sets(spark, data_dir).select("basket_id", "items"))
    return son_candidates(sets, SON_RATIO, SON_CHUNKS)


def son_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(items, size, support): all frequent itemsets at ratio 0.01, found by SON."""
    sets = materialize(basket_sets(spark, data_dir).select("basket_id", "items"))
    return son(sets, SON_RATIO, SON_CHUNKS)


def son_report_by_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(chunks, items, size, support, candidate_in): SON's itemsets with the baskets in one, two and three chunks."""
    sets = materialize(basket_sets(spark, data_dir).select("basket_id", "items"))
    return son_by_chunks(sets, SON_RATIO, CHUNK_COUNTS)


def _rules(sets: DataFrame) -> DataFrame:
    n = materialize(basket_count(sets))
    itemsets = apriori(sets, n.select(floor_min_count(F.col("n"), RULES_RATIO).alias("min_count")))
    return association_rules(materialize(itemsets), n, LEAST_CONFIDENCE)


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) of all rules that hold in at least half the cases."""
    return _rules(materialize(basket_sets(spark, data_dir).select("items")))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket_id, rank, item, score): up to three missing items per basket, from a stored table of rules."""
    sets = materialize(basket_sets(spark, data_dir).select("basket_id", "items"))
    path = scratch_path(spark, "association-rules")
    _rules(sets.select("items")).write.parquet(path)
    return recommend(sets, spark.read.parquet(path), materialize(item_support(sets)))


def run_son(spark: SparkSession, baskets_path: str, ratio: float, out_file: str, chunks: int = SON_CHUNKS) -> DataFrame:
    """Command-line SON job: baskets in, itemset text file out."""
    sets = materialize(item_sets(load_baskets(spark, baskets_path), keep=("basket_id",)))
    result = son(sets, ratio, chunks)
    write_itemsets(result, out_file)
    return result


# DuckDB SQL stating the result of the basket reports, over the table baskets. The tests compare each report with it.
BASKET_SETS_CTE = """
sets AS (
  SELECT basket_id, store_id,
         list_sort(list_distinct(coalesce(items, []::BIGINT[]))) AS items
  FROM baskets
), total AS (SELECT count(*) AS n FROM baskets),
pos AS (SELECT items, generate_subscripts(items, 1) AS a FROM sets),
bp AS (SELECT items[a] AS i, unnest(items[a + 1:]) AS j FROM pos),
support AS (SELECT item, count(*) AS support FROM (SELECT unnest(items) AS item FROM sets) GROUP BY item),
fi AS (SELECT item, support FROM support, total WHERE support * 50 >= total.n),
buckets AS (
  SELECT ((11 * i + 29 * j) % 1009 + 1009) % 1009 AS bucket, count(*) AS n FROM bp GROUP BY 1
),
fb AS (SELECT bucket FROM buckets, total WHERE buckets.n * 50 >= total.n),
pair_support AS (SELECT i, j, count(*) AS support FROM bp GROUP BY i, j)"""

BASKET_ITEM_SUPPORT_SQL = f"WITH {BASKET_SETS_CTE} SELECT item, support FROM support"

BASKET_ITEM_OCCURRENCES_SQL = """
SELECT item, count(*) AS occurrences
FROM (SELECT unnest(items) AS item FROM baskets) WHERE item IS NOT NULL GROUP BY item"""

FREQUENT_ITEMS_SQL = f"WITH {BASKET_SETS_CTE} SELECT item, support FROM fi"

PCY_PAIR_HASH_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT a.item AS i, b.item AS j, CAST(((11 * a.item + 29 * b.item) % 1009 + 1009) % 1009 AS INTEGER) AS bucket
FROM support a JOIN support b ON a.item < b.item"""

PCY_BUCKET_COUNTS_SQL = f"WITH {BASKET_SETS_CTE} SELECT CAST(bucket AS INTEGER) AS bucket, n FROM buckets"

PCY_BUCKET_BITMAP_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT CAST(bucket AS INTEGER) AS bucket, buckets.n, buckets.n * 50 >= total.n AS frequent FROM buckets, total"""

PCY_FREQUENT_PAIRS_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT i, j, support FROM pair_support, total WHERE support * 50 >= total.n"""

PCY_FALSE_POSITIVE_PAIRS_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT a.item AS i, b.item AS j, coalesce(p.support, 0) AS support
FROM support a JOIN support b ON a.item < b.item
LEFT JOIN pair_support p ON p.i = a.item AND p.j = b.item, total
WHERE ((11 * a.item + 29 * b.item) % 1009 + 1009) % 1009 IN (SELECT bucket FROM fb)
  AND coalesce(p.support, 0) * 50 < total.n"""

PCY_PRUNED_PAIRS_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT a.item AS i, b.item AS j FROM fi a JOIN fi b ON a.item < b.item
WHERE ((11 * a.item + 29 * b.item) % 1009 + 1009) % 1009 NOT IN (SELECT bucket FROM fb)"""

PCY_BUCKET_RATE_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT CAST(count(*) AS BIGINT) AS frequent_buckets, 1009 AS n_buckets, count(*) / 1009.0 AS rate FROM fb"""

PCY_REPORT_SQL = f"""WITH {BASKET_SETS_CTE}
SELECT [item] AS items, 1 AS size, support FROM fi
UNION ALL
SELECT [i, j], 2, support FROM pair_support, total WHERE support * 50 >= total.n"""

PCY_OCCURRENCE_REPORT_SQL = f"""WITH {BASKET_SETS_CTE}, often AS (
  SELECT item, occurrences FROM ({BASKET_ITEM_OCCURRENCES_SQL}), total WHERE occurrences * 50 >= total.n
)
SELECT 'frequent' AS kind, [item] AS items, 1 AS size, occurrences AS n FROM often
UNION ALL
SELECT 'frequent', [i, j], 2, support FROM pair_support, total WHERE support * 50 >= total.n
UNION ALL
SELECT 'pruned', [a.item, b.item], 2, coalesce(p.support, 0)
FROM often a JOIN often b ON a.item < b.item LEFT JOIN pair_support p ON p.i = a.item AND p.j = b.item
WHERE ((11 * a.item + 29 * b.item) % 1009 + 1009) % 1009 NOT IN (SELECT bucket FROM fb)"""

ITEMSET_SUPPORT_SQL = f"""WITH {BASKET_SETS_CTE}, cands AS (
  SELECT DISTINCT items FROM sets WHERE len(items) BETWEEN 2 AND 4
)
SELECT c.items, CAST(len(c.items) AS INTEGER) AS size, count(*) AS support
FROM cands c JOIN sets s ON list_has_all(s.items, c.items) GROUP BY c.items"""


def _apriori_sql(ratio_num: int, ratio_den: int) -> str:
    return f"""WITH RECURSIVE {BASKET_SETS_CTE}, t AS (
  SELECT greatest(1, (n * {ratio_num}) // {ratio_den}) AS t FROM total
), f1 AS (SELECT item FROM support, t WHERE support >= t.t),
lv(items, support) AS (
  SELECT [item], support FROM support, t WHERE support >= t.t
  UNION ALL
  SELECT c.items, count(*) FROM (
    SELECT DISTINCT list_append(lv.items, f1.item) AS items FROM lv JOIN f1 ON f1.item > lv.items[-1]
  ) c JOIN sets s ON list_has_all(s.items, c.items)
  GROUP BY c.items HAVING count(*) >= (SELECT t FROM t)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM lv"""


APRIORI_ITEMSETS_SQL = _apriori_sql(1, 50)
SON_REPORT_SQL = _apriori_sql(1, 100)

SON_REPORT_BY_CHUNKS_SQL = f"""WITH frequent AS ({SON_REPORT_SQL}), own AS (
  SELECT chunks, ((basket_id % chunks) + chunks) % chunks AS chunk, coalesce(items, []::BIGINT[]) AS held
  FROM baskets, (SELECT unnest([1, 2, 3]) AS chunks)
), sizes AS (SELECT chunks, chunk, count(*) AS n_chunk FROM own GROUP BY ALL), counts AS (
  SELECT chunks, chunk, items, size, support, count(*) AS n FROM own JOIN frequent ON list_has_all(held, items) GROUP BY ALL
), total AS (SELECT count(*) AS n_all, greatest(1, count(*) // 100) AS least FROM baskets)
SELECT chunks, items, size, support, CAST(count(*) AS INTEGER) AS candidate_in
FROM counts JOIN sizes USING (chunks, chunk), total WHERE n * n_all >= least * n_chunk GROUP BY ALL"""

_RULES_CTE = f"""frequent AS ({SON_REPORT_SQL}), parts AS (
  SELECT items, support, unnest(items) AS consequent FROM frequent WHERE size > 1
), rules AS (
  SELECT list_filter(p.items, lambda x: x <> p.consequent) AS antecedent, p.consequent, p.support FROM parts p
), judged AS (
  SELECT r.*, r.support / a.support AS confidence FROM rules r JOIN frequent a ON a.items = r.antecedent
  WHERE r.support / a.support >= 0.5
)"""

BASKET_ASSOCIATION_RULES_SQL = f"""WITH {_RULES_CTE}
SELECT j.antecedent, j.consequent, j.support, j.confidence,
       j.confidence * (SELECT count(*) FROM baskets) / c.support AS lift
FROM judged j JOIN frequent c ON c.items = [j.consequent]"""

BASKET_RECOMMENDATIONS_SQL = f"""WITH {_RULES_CTE}, own AS (
  SELECT basket_id, list_distinct(coalesce(items, []::BIGINT[])) AS items FROM baskets
), scores AS (
  SELECT basket_id, consequent AS item, max(confidence) AS score
  FROM own JOIN judged ON list_has_all(own.items, judged.antecedent) AND NOT list_contains(own.items, judged.consequent)
  GROUP BY ALL
)
SELECT basket_id, CAST(row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item) AS INTEGER) AS rank, item, score
FROM scores QUALIFY rank <= 3"""

APRIORI_BY_STORE_SQL = f"""WITH RECURSIVE {BASKET_SETS_CTE}, st AS (
  SELECT store_id, greatest(1, (count(*) * 1) // 50) AS t FROM sets GROUP BY store_id
), ss AS (
  SELECT store_id, item, count(*) AS support FROM (SELECT store_id, unnest(items) AS item FROM sets) GROUP BY ALL
), f1 AS (SELECT ss.store_id, item FROM ss JOIN st USING (store_id) WHERE support >= st.t),
lv(store_id, items, support) AS (
  SELECT ss.store_id, [item], support FROM ss JOIN st USING (store_id) WHERE support >= st.t
  UNION ALL
  SELECT c.store_id, c.items, count(*) FROM (
    SELECT DISTINCT lv.store_id, list_append(lv.items, f1.item) AS items
    FROM lv JOIN f1 ON f1.store_id = lv.store_id AND f1.item > lv.items[-1]
  ) c JOIN sets s ON s.store_id = c.store_id AND list_has_all(s.items, c.items)
  GROUP BY c.store_id, c.items
  HAVING count(*) >= (SELECT any_value(t) FROM st WHERE st.store_id = c.store_id)
)
SELECT store_id, items, CAST(len(items) AS INTEGER) AS size, support FROM lv"""

SON_CANDIDATES_SQL = f"""WITH RECURSIVE {BASKET_SETS_CTE}, t AS (
  SELECT greatest(1, n // 100) AS t, n FROM total
), ch AS (
  SELECT ((basket_id % 2) + 2) % 2 AS chunk, items FROM sets
), ct AS (
  SELECT chunk, count(*) AS nc FROM ch GROUP BY chunk
), cs AS (
  SELECT chunk, item, count(*) AS support FROM (SELECT chunk, unnest(items) AS item FROM ch) GROUP BY ALL
), ok1 AS (
  SELECT cs.chunk, item, support FROM cs JOIN ct USING (chunk), t WHERE support * t.n >= t.t * ct.nc
), lv(chunk, items) AS (
  SELECT chunk, [item] FROM ok1
  UNION ALL
  SELECT c.chunk, c.items FROM (
    SELECT DISTINCT lv.chunk, list_append(lv.items, ok1.item) AS items
    FROM lv JOIN ok1 ON ok1.chunk = lv.chunk AND ok1.item > lv.items[-1]
  ) c JOIN ch s ON s.chunk = c.chunk AND list_has_all(s.items, c.items)
  GROUP BY c.chunk, c.items
  HAVING count(*) * (SELECT n FROM t) >= (SELECT t FROM t) * (SELECT any_value(nc) FROM ct WHERE ct.chunk = c.chunk)
)
SELECT DISTINCT items, CAST(len(items) AS INTEGER) AS size FROM lv"""
