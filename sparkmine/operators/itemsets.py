"""Frequent-itemset mining: supports, A-Priori, PCY and SON.

A basket's item set is the distinct non-null elements of its ``items`` array; a
null list is empty and every row is one basket. The support of an itemset is
the number of baskets whose item set contains it. Itemsets are sorted
``array<bigint>`` columns with their ``size``.

Candidates that fit one prefix tree are counted in a single pass that shuffles
only counts (``itemtree``), larger sets of them tree by tree. Beyond that, each
basket's subsets are enumerated inside the row and counted with partial aggregation,
after restricting the basket to items that can still be frequent. Baskets too wide to enumerate are counted
exactly another way: joined to the candidates on the candidate's rarest item,
then checked for containment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.subsets import k_subsets, largest_enumerable, pair_structs
from sparkmine.operators.itemtree import TREE_LIMIT, larger_candidates, tree_supports
from sparkmine.session import materialize

# Most subsets one basket may enumerate for one level before it is counted by join.
SUBSETS_PER_BASKET = 4096
# Largest item or candidate set that is shipped to every task as one array row.
BROADCAST_ITEMS_LIMIT = 200_000
# Most prefix trees that one set of candidates is cut into, each counted in a pass of its own.
MOST_TREES = 16


def item_sets(baskets: DataFrame, items: str = "items", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per basket row: ``keep`` columns and ``items`` as a sorted distinct array."""
    raw = F.coalesce(F.col(items), F.array().cast("array<bigint>"))
    cleaned = F.sort_array(F.array_distinct(F.filter(raw, lambda x: x.isNotNull())))
    return baskets.select(*keep, cleaned.alias("items"))


def ratio_fraction(ratio: float | Fraction) -> Fraction:
    """Exact fraction of a decimal ratio such as 0.02 (not its binary value)."""
    return ratio if isinstance(ratio, Fraction) else Fraction(str(ratio))


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def floor_min_count(n: Column, ratio: float | Fraction) -> Column:
    """max(1, floor(n * ratio)), exact."""
    r = ratio_fraction(ratio)
    return F.greatest(F.lit(1).cast("bigint"), _idiv(n * F.lit(r.numerator), F.lit(r.denominator)))


def ceil_min_count(n: Column, ratio: float | Fraction) -> Column:
    """Smallest integer count c with c >= n * ratio, exact."""
    r = ratio_fraction(ratio)
    return _idiv(n * F.lit(r.numerator) + F.lit(r.denominator - 1), F.lit(r.denominator))


def basket_count(sets: DataFrame) -> DataFrame:
    """One row: n = number of baskets."""
    return sets.agg(F.count(F.lit(1)).alias("n"))


def item_support(sets: DataFrame, group: str | None = None) -> DataFrame:
    """(group?, item, support): baskets containing each item."""
    keys = [group] if group else []
    return (
        sets.select(*keys, F.explode("items").alias("item"))
        .groupBy(*keys, "item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def item_occurrences(baskets: DataFrame, items: str = "items") -> DataFrame:
    """(item, occurrences): elements equal to each item over all rows, repeats included."""
    return (
        baskets.select(F.explode(items).alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _restrict(sets: DataFrame, allowed: DataFrame, n_items: int | None = None) -> DataFrame:
    """Keep in each basket only items listed in ``allowed`` (column ``item``).

    The allowed items travel as one broadcast array row when their number is
    bounded; otherwise baskets are exploded, semi-joined and regrouped. When
    most of the ``n_items`` known items are allowed, baskets are left whole.
    """
    n_allowed = allowed.count()
    if n_items is not None and n_allowed * 2 > n_items:
        return sets
    if n_allowed <= BROADCAST_ITEMS_LIMIT:
        row = allowed.agg(F.collect_set("item").alias("_allowed"))
        joined = sets.crossJoin(F.broadcast(row))
        return joined.withColumn(
            "items", F.sort_array(F.array_intersect("items", "_allowed"))
        ).drop("_allowed")
    keyed = sets.withColumn("_row", F.monotonically_increasing_id())
    keyed = materialize(keyed)
    kept = (
        keyed.select("_row", F.explode("items").alias("item"))
        .join(allowed.select("item").distinct(), "item", "left_semi")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("item")).alias("_kept"))
    )
    return (
        keyed.join(kept, "_row", "left")
        .withColumn("items", F.coalesce("_kept", F.array().cast("array<bigint>")))
        .drop("_row", "_kept")
    )


def count_candidates(
    sets: DataFrame,
    candidates: DataFrame,
    k: int,
    group: str | None = None,
    supports: DataFrame | None = None,
    n_items: int | None = None,
) -> DataFrame:
    """Support of each size-k candidate: (group?, items, support), zeros included.

    ``sets`` holds (group?, items) basket rows, ``candidates`` (group?, items)
    with distinct sorted arrays of length k. ``supports`` (group?, item,
    support) lets wide baskets join candidates on their rarest item.
    """
    keys = [group] if group else []
    cand = candidates.select(*keys, "items").distinct()
    cand_items = cand.select(F.explode("items").alias("item")).distinct()
    if supports is None:
        supports = item_support(sets, group)
    if n_items is None:
        n_items = supports.select("item").distinct().count()
    narrowed = _restrict(sets, cand_items, n_items).where(F.size("items") >= k)
    max_n = largest_enumerable(k, SUBSETS_PER_BASKET)

    enumerable = narrowed.where(F.size("items") <= max_n)
    subsets = enumerable.select(*keys, F.explode(k_subsets(F.col("items"), k)).alias("items"))
    counted = (
        subsets.join(cand, [*keys, "items"], "left_semi")
        .groupBy(*keys, "items")
        .agg(F.count(F.lit(1)).alias("support"))
    )

    wide = narrowed.where(F.size("items") > max_n).withColumnRenamed("items", "_basket")
    rarest = (
        cand.select(*keys, "items", F.explode("items").alias("item"))
        .join(supports, [*keys, "item"], "left")
        .groupBy(*keys, "items")
        .agg(F.min_by("item", F.struct(F.coalesce("support", F.lit(0)), "item")).alias("item"))
    )
    wide_hits = (
        wide.select(*keys, "_basket", F.explode("_basket").alias("item"))
        .join(rarest, [*keys, "item"])
        .where(F.forall("items", lambda x: F.array_contains(F.col("_basket"), x)))
        .groupBy(*keys, "items")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    total = counted.unionByName(wide_hits).groupBy(*keys, "items").agg(F.sum("support").alias("support"))
    return (
        cand.join(total, [*keys, "items"], "left")
        .select(*keys, "items", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"))
    )


def count_itemsets(sets: DataFrame, candidates: DataFrame, tree_limit: int = TREE_LIMIT) -> DataFrame:
    """(items, size, support) of candidate ``items`` arrays of any sizes, zeros included."""
    spark = sets.sparkSession
    candidates = materialize(candidates.select("items").distinct())
    n = candidates.count()
    if n <= MOST_TREES * tree_limit:
        trees = max(1, -(-n // max(1, tree_limit)))
        tree = F.pmod(F.xxhash64(F.slice("items", 1, 2)), F.lit(trees))  # itemsets with a common prefix share its nodes
        counted = []
        for i in range(trees):
            wanted = [tuple(items) for items in candidates.where(tree == i).toArrow()["items"].to_pylist()]
            found = _itemset_table(spark, tree_supports(sets, {None: wanted}))
            counted.append(materialize(found) if trees > 1 else found)
        return reduce(DataFrame.unionByName, counted)
    sizes = sorted(r["size"] for r in candidates.select(F.size("items").alias("size")).distinct().collect())
    supports = materialize(item_support(sets))
    n_items = supports.count()
    parts = [
        count_candidates(sets, candidates.where(F.size("items") == k), k, supports=supports, n_items=n_items)
        .select("items", F.lit(k).cast("int").alias("size"), "support")
        for k in sizes
    ]
    return reduce(DataFrame.unionByName, parts)


def _itemset_table(spark: SparkSession, found: dict, group: str | None = None) -> DataFrame:
    """(group?, items, size, support) rows of {group value: {itemset: support}}; ``group`` gives name and type."""
    rows = [
        (*([key] if group else []), list(items), len(items), support) for key, of_key in found.items() for items, support in of_key.items()
    ]
    return spark.createDataFrame(rows, (f"{group}, " if group else "") + "items array<bigint>, size int, support bigint")


def _next_candidates(frequent: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """Size k+1 candidates from frequent k-sets: join on the shared prefix, prune by subsets."""
    prefixed = frequent.select(*keys, "items", F.slice("items", 1, k - 1).alias("_prefix"), F.get("items", k - 1).alias("_last"))
    left = prefixed.alias("a")
    right = prefixed.alias("b")
    cond = [F.col("a._prefix") == F.col("b._prefix"), F.col("a._last") < F.col("b._last")]
    cond += [F.col(f"a.{g}") == F.col(f"b.{g}") for g in keys]
    joined = left.join(right, cond).select(
        *[F.col(f"a.{g}").alias(g) for g in keys],
        F.concat(F.col("a.items"), F.array(F.col("b._last"))).alias("items"),
    )
    if k == 1:
        return joined
    # Every k-subset of a candidate must itself be frequent.
    drop_one = F.transform(
        F.sequence(F.lit(0), F.lit(k)),
        lambda i: F.concat(F.slice("items", 1, i), F.slice("items", i + 2, F.lit(k + 1))),
    )
    subs = joined.select(*keys, "items", F.explode(drop_one).alias("_sub"))
    ok = (
        subs.join(frequent.select(*keys, F.col("items").alias("_sub")), [*keys, "_sub"], "left_semi")
        .groupBy(*keys, "items")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == k + 1)
        .select(*keys, "items")
    )
    return ok


def apriori(
    sets: DataFrame,
    min_counts: DataFrame,
    group: str | None = None,
    max_size: int | None = None,
    tree_limit: int = TREE_LIMIT,
) -> DataFrame:
    """Level-wise frequent itemsets: (group?, items, size, support).

    ``min_counts`` holds (group?, min_count); an itemset is frequent in its
    group when its support there is at least ``min_count``. A level of at most
    ``tree_limit`` candidates is counted through one prefix tree; larger ones are
    joined and counted as tables, each written to the checkpoint folder.
    """
    keys = [group] if group else []
    if not group:
        min_counts = min_counts.select("min_count")
    supports = materialize(item_support(sets, group))

    def keep(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(min_counts), keys, "inner") if keys else df.crossJoin(F.broadcast(min_counts))
        return joined.where(F.col("support") >= F.col("min_count")).drop("min_count")

    level = materialize(keep(supports.withColumn("items", F.array("item"))).select(*keys, "items", "support"))
    levels = [level.withColumn("size", F.lit(1))]
    n_items, k = None, 1
    in_tree = level.count() <= tree_limit
    if in_tree:
        value = (lambda row: row[group]) if group else (lambda row: None)
        known = defaultdict(list)
        for row in level.toArrow().to_pylist():
            known[value(row)].append(tuple(row["items"]))
        used = min_counts.join(level.select(group).distinct(), group) if group else min_counts
        least = {value(row): row["min_count"] for row in used.toArrow().to_pylist()}
    while max_size is None or k < max_size:
        if in_tree:
            wanted = {key: larger_candidates(itemsets, tree_limit) for key, itemsets in known.items()}
            in_tree = None not in wanted.values() and sum(map(len, wanted.values())) <= tree_limit
        if in_tree:
            if not any(wanted.values()):
                break
            counted = tree_supports(sets, wanted, group)
            found = {key: {s: n for s, n in of_key.items() if n >= least[key]} for key, of_key in counted.items()}
            known = {key: list(of_key) for key, of_key in found.items()}
            level = _itemset_table(sets.sparkSession, found, f"{group} {dict(sets.dtypes)[group]}" if group else None)
            k += 1
        else:
            # An empty level yields no candidates, which ends the loop.
            cand = materialize(_next_candidates(level.select(*keys, "items"), k, keys))
            if cand.isEmpty():
                break
            k += 1
            n_items = n_items or supports.select("item").distinct().count()
            level = materialize(keep(count_candidates(sets, cand, k, group, supports, n_items)))
        levels.append(level.withColumn("size", F.lit(k)))
    out = reduce(DataFrame.unionByName, levels)
    return out.select(*keys, "items", F.col("size").cast("int").alias("size"), "support")


# ---------------------------------------------------------------- PCY


def pair_bucket(i: Column, j: Column, a: int, b: int, n_buckets: int) -> Column:
    """Hash bucket (a*i + b*j) mod n_buckets, never negative."""
    return F.pmod(F.lit(a) * i + F.lit(b) * j, F.lit(n_buckets)).cast("int")


def all_item_pairs(items: DataFrame) -> DataFrame:
    """Every pair i < j of the distinct ``item`` values, co-occurring or not.

    The output is quadratic by definition. The item side is broadcast only
    when its count is bounded; otherwise Spark runs a distributed cartesian
    product.
    """
    distinct = items.select("item").distinct()
    distinct = materialize(distinct)
    right = distinct.select(F.col("item").alias("j"))
    if distinct.count() <= BROADCAST_ITEMS_LIMIT:
        right = F.broadcast(right)
    return distinct.select(F.col("item").alias("i")).join(right, F.col("i") < F.col("j"))


def basket_pairs(sets: DataFrame) -> DataFrame:
    """(i, j) for every pair i < j inside every basket, one row per basket and pair."""
    return sets.select(F.explode(pair_structs(F.col("items"))).alias("p")).select("p.i", "p.j")


def bucket_counts(sets: DataFrame, a: int, b: int, n_buckets: int) -> DataFrame:
    """(bucket, n): in-basket pairs per hash bucket; empty buckets give no row."""
    buckets = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda x, p: F.transform(
                        F.slice("items", p + 2, F.greatest(F.size("items"), F.lit(1))),
                        lambda y: pair_bucket(x, y, a, b, n_buckets),
                    ),
                )
            )
        ).alias("bucket")
    )
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_bitmap(counts: DataFrame, min_count: Column) -> DataFrame:
    """(bucket, n, frequent) for the non-empty buckets."""
    return counts.select("bucket", "n", (F.col("n") >= min_count).alias("frequent"))


class PCY:
    """The PCY passes over one basket table with fixed hash parameters.

    The support threshold is ``s = ratio * N``, or an absolute ``min_count``;
    a count is frequent when it reaches ``s``. Intermediate tables are
    computed once and reused. ``item_counts`` (item, support) replaces the number
    of baskets holding each single item, for example by its occurrences.
    """

    def __init__(
        self, sets: DataFrame, a: int, b: int, n_buckets: int, ratio=None, min_count: int | None = None, item_counts: DataFrame | None = None
    ):
        if n_buckets <= 0:
            raise ValueError("n_buckets must be positive")
        if (ratio is None) == (min_count is None):
            raise ValueError("give exactly one of ratio and min_count")
        self.sets, self.a, self.b, self.n_buckets, self.ratio = sets, a, b, n_buckets, ratio
        threshold = (
            F.lit(int(min_count)).cast("bigint") if min_count is not None else ceil_min_count(F.col("n"), ratio)
        )
        self.threshold = materialize(basket_count(sets).select("n", threshold.alias("min_count")))
        self._supports = None if item_counts is None else materialize(item_counts)
        self._bitmap = None

    def _min(self, df: DataFrame) -> DataFrame:
        return df.crossJoin(F.broadcast(self.threshold.select("min_count")))

    @property
    def supports(self) -> DataFrame:
        if self._supports is None:
            self._supports = materialize(item_support(self.sets))
        return self._supports

    def frequent_items(self) -> DataFrame:
        return self._min(self.supports).where(F.col("support") >= F.col("min_count")).select("item", "support")

    def bucket_counts(self) -> DataFrame:
        return bucket_counts(self.sets, self.a, self.b, self.n_buckets)

    def bitmap(self) -> DataFrame:
        if self._bitmap is None:
            counts = self._min(self.bucket_counts())
            self._bitmap = materialize(bucket_bitmap(counts, F.col("min_count")))
        return self._bitmap

    def frequent_buckets(self) -> DataFrame:
        # At most n_buckets rows: a bounded broadcast.
        return F.broadcast(self.bitmap().where("frequent").select("bucket"))

    def rate(self) -> DataFrame:
        return self.bitmap().agg(
            F.count_if("frequent").cast("bigint").alias("frequent_buckets"),
        ).select(
            "frequent_buckets",
            F.lit(self.n_buckets).cast("int").alias("n_buckets"),
            (F.col("frequent_buckets") / F.lit(float(self.n_buckets))).alias("rate"),
        )

    def pair_hash(self) -> DataFrame:
        pairs = all_item_pairs(self.supports)
        return pairs.select("i", "j", pair_bucket(F.col("i"), F.col("j"), self.a, self.b, self.n_buckets).alias("bucket"))

    def _bucketed_pair_counts(self, sets: DataFrame) -> DataFrame:
        pairs = basket_pairs(sets).withColumn("bucket", pair_bucket(F.col("i"), F.col("j"), self.a, self.b, self.n_buckets))
        # Pairs outside frequent buckets are dropped before the pair shuffle.
        return (
            pairs.join(self.frequent_buckets(), "bucket", "left_semi")
            .groupBy("i", "j")
            .agg(F.count(F.lit(1)).alias("support"))
        )

    def frequent_pairs(self) -> DataFrame:
        narrowed = _restrict(self.sets, self.frequent_items().select("item"))
        counted = self._min(self._bucketed_pair_counts(narrowed))
        return counted.where(F.col("support") >= F.col("min_count")).select("i", "j", "support")

    def false_positive_pairs(self) -> DataFrame:
        in_frequent = self.pair_hash().join(self.frequent_buckets(), "bucket", "left_semi")
        counted = self._bucketed_pair_counts(self.sets)
        joined = self._min(in_frequent.join(counted, ["i", "j"], "left"))
        support = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
        return joined.where(support < F.col("min_count")).select("i", "j", support.alias("support"))

    def pruned_pairs(self) -> DataFrame:
        pairs = all_item_pairs(self.frequent_items().select("item"))
        bucketed = pairs.withColumn("bucket", pair_bucket(F.col("i"), F.col("j"), self.a, self.b, self.n_buckets))
        return bucketed.join(self.frequent_buckets(), "bucket", "left_anti").select("i", "j")

    def itemsets(self) -> DataFrame:
        singles = self.frequent_items().select(F.array("item").alias("items"), F.lit(1).alias("size"), "support")
        pairs = self.frequent_pairs().select(F.array("i", "j").alias("items"), F.lit(2).alias("size"), "support")
        return singles.unionByName(pairs).select("items", F.col("size").cast("int").alias("size"), "support")


# ---------------------------------------------------------------- SON


def son_chunks(sets: DataFrame, chunks: int) -> DataFrame:
    """Chunk number pmod(basket_id, chunks) as column ``chunk``."""
    return sets.withColumn("chunk", F.pmod(F.col("basket_id"), F.lit(chunks)).cast("int"))


def chunk_candidates(sets: DataFrame, ratio, chunks: int = 2) -> DataFrame:
    """(chunk, items, size): itemsets frequent within a chunk.

    T = max(1, floor(N * ratio)); an itemset is a candidate when in some chunk
    c its count reaches T * N_c / N, compared exactly as integers, so no
    globally frequent itemset is missed.
    """
    if chunks < 1:
        raise ValueError(f"the number of chunks must be at least 1, not {chunks}")
    chunked = son_chunks(sets, chunks)
    total = basket_count(sets).select(F.col("n").alias("_N"), floor_min_count(F.col("n"), ratio).alias("_T"))
    per_chunk = chunked.groupBy("chunk").agg(F.count(F.lit(1)).alias("_Nc")).crossJoin(total)
    min_counts = per_chunk.select(
        "chunk",
        _idiv(F.col("_T") * F.col("_Nc") + F.col("_N") - F.lit(1), F.col("_N")).alias("min_count"),
    )
    return apriori(chunked.select("chunk", "items"), materialize(min_counts), group="chunk").select("chunk", "items", "size")


def son_candidates(sets: DataFrame, ratio, chunks: int = 2) -> DataFrame:
    """(items, size): itemsets frequent within at least one chunk."""
    return chunk_candidates(sets, ratio, chunks).select("items", "size").distinct()


def son(sets: DataFrame, ratio, chunks: int = 2) -> DataFrame:
    """(items, size, support): SON's candidates counted over all baskets, kept at T."""
    return _frequent_overall(sets, son_candidates(sets, ratio, chunks), ratio)


def son_by_chunks(sets: DataFrame, ratio, chunk_counts: Sequence[int]) -> DataFrame:
    """(chunks, items, size, support, candidate_in): SON's result for each number of chunks.

    ``candidate_in`` tells in how many chunks an itemset was frequent. The candidates
    of all runs are counted together, in one pass over the baskets.
    """
    runs = [chunk_candidates(sets, ratio, n).groupBy("items").agg(F.count(F.lit(1)).cast("int").alias("candidate_in")) for n in chunk_counts]
    found = materialize(reduce(DataFrame.unionByName, [run.withColumn("chunks", F.lit(n)) for n, run in zip(chunk_counts, runs)]))
    return found.join(_frequent_overall(sets, found, ratio), "items").select("chunks", "items", "size", "support", "candidate_in")


def _frequent_overall(sets: DataFrame, candidates: DataFrame, ratio) -> DataFrame:
    counted = count_itemsets(sets, candidates)
    threshold = basket_count(sets).select(floor_min_count(F.col("n"), ratio).alias("min_count"))
    frequent = counted.crossJoin(F.broadcast(threshold)).where(F.col("support") >= F.col("min_count"))
    return frequent.select("items", "size", "support")
