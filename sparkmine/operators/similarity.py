"""Item-to-item similarity of a sparse rating table, as a blocked matrix product.

Items are dealt into blocks, users into parts. A task multiplies two item blocks
over its users and keeps one number per pair of items, so a user with very many
ratings never turns into rows for all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.factorization import dense_index
from sparkmine.session import materialize

ITEM_BLOCK = 1024
USERS_AT_ONCE = 512
CELLS_PER_TASK = 2_000_000


def co_ratings(cells: DataFrame, item_block: int = ITEM_BLOCK, cells_per_task: int = CELLS_PER_TASK) -> DataFrame:
    """(a, b, dot, common) for items a < b rated by a common user.

    ``cells`` holds (user_id, item, value) once per pair, without zeros.
    """
    index = materialize(dense_index(cells, "item"))
    blocks = max(1, -(-index.count() // item_block))
    parts = max(1, cells.count() * 2 // (blocks * cells_per_task))
    place = F.col("idx") - 1
    own = F.floor(place / item_block).cast("int")
    numbered = cells.join(index, "item").select(
        F.xxhash64("user_id").alias("user"), own.alias("own"), (place % item_block).cast("int").alias("column"), "value",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    )
    keys = [F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), F.pmod("user", F.lit(parts)).alias("part")]

    def multiply(key: tuple, table: pa.Table) -> pa.Table:
        p, q = key[0].as_py(), key[1].as_py()
        _, user = np.unique(table["user"].to_numpy(), return_inverse=True)
        order = np.argsort(user, kind="stable")
        user = user[order]
        block, column, value = (table[c].to_numpy()[order] for c in ("own", "column", "value"))
        dot, common = np.zeros((2, item_block, item_block))
        for start in range(0, int(user.max()) + 1, USERS_AT_ONCE):
            here = slice(*np.searchsorted(user, [start, start + USERS_AT_ONCE]))
            sides = []
            for side in (p, q):
                rated = np.flatnonzero(block[here] == side) + here.start
                dense = np.zeros((USERS_AT_ONCE, item_block))
                dense[user[rated] - start, column[rated]] = value[rated]
                sides.append(dense)
            dot += sides[0].T @ sides[1]
            common += (sides[0] != 0).astype(float).T @ (sides[1] != 0)
        a, b = np.nonzero(np.triu(common, 1) if p == q else common)
        return pa.table({"i": a + p * item_block + 1, "j": b + q * item_block + 1, "dot": dot[a, b], "common": common[a, b].astype(np.int64)})

    products = numbered.groupBy(*keys).applyInArrow(multiply, "i long, j long, dot double, common long")
    summed = products.groupBy("i", "j").agg(F.sum("dot").alias("dot"), F.sum("common").alias("common"))
    name = lambda item, idx: index.select(F.col("item").alias(item), F.col("idx").alias(idx))
    return summed.join(name("a", "i"), "i").join(name("b", "j"), "j").select("a", "b", "dot", "common")


def similar_items(cells: DataFrame, k: int = 10, least_common: int = 5, **sizes: int) -> DataFrame:
    """(item, rank, similar, common, similarity): the ``k`` items with the highest cosine to each item.

    Only pairs with at least ``least_common`` common users count; equal
    similarities go by smaller item.
    """
    cells = materialize(cells)
    norms = cells.groupBy("item").agg(F.sum(F.col("value") * F.col("value")).alias("norm"))
    pairs = co_ratings(cells, **sizes).where(F.col("common") >= least_common)
    for side in "ab":
        pairs = pairs.join(norms.select(F.col("item").alias(side), F.col("norm").alias(f"norm_{side}")), side)
    cosine = F.col("dot") / F.sqrt(F.col("norm_a") * F.col("norm_b"))
    pairs = materialize(pairs.select("a", "b", "common", cosine.alias("similarity")))
    both = pairs.select(F.col("a").alias("item"), F.col("b").alias("similar"), "common", "similarity").unionByName(
        pairs.select(F.col("b").alias("item"), F.col("a").alias("similar"), "common", "similarity")
    )
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "similar", "common", "similarity")
