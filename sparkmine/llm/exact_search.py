"""Exact top-k search by inner product over integer vectors, as tiled matrix products.

Queries and vectors are dealt into blocks of bounded size. Every pair of blocks
is one matrix product, which keeps only the best few vectors of each query; the
short lists of all tiles are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.tiles import LOWEST, best_columns, matrix, merge_lists, tile_lists, usable_vectors

GRID = 1024
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
ROWS_AT_ONCE = 256
LONG = 2**63


def _blocks(n: int, size: int) -> int:
    return max(1, -(-n // size))


def exact_top_k(
    table: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", grid: int = GRID
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest integer inner products of each query.

    Components x count as floor(grid * x). Queries are the rows where ``is_query``
    holds, candidates all other ids with a vector of equal length; equal scores
    rank by smaller id. ``usable_vectors`` says which rows take part. A score
    beyond the range of a long stands at its limit.
    """
    rows = usable_vectors(table, key, vector)
    queries = rows.where(is_query)
    n_vectors, n_queries = _blocks(rows.count(), VECTOR_BLOCK), _blocks(queries.count(), QUERY_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", "dims", block(n_queries).alias("q"), every(n_vectors).alias("v"))
    right = rows.select("id", "vector", "dims", every(n_queries).alias("q"), block(n_vectors).alias("v"))

    def score(some: pa.Table, others: pa.Table):
        others = others.sort_by("id")
        ids, query_ids = others["id"].to_numpy(), some["id"].to_numpy()
        a, b = np.floor(matrix(some["vector"]) * grid), np.floor(matrix(others["vector"]) * grid)
        exact = np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53
        found = []
        for at in range(0, len(a), ROWS_AT_ONCE if exact else 1):
            part = a[at : at + (ROWS_AT_ONCE if exact else 1)]
            if exact:
                scores = part @ b.T
            else:  # whole numbers too large for a float product
                q = [int(x) for x in part[0]]
                whole = [sum(x * int(y) for x, y in zip(q, row)) for row in b]
                scores = np.array([[max(-LONG, min(LONG - 1, x)) for x in whole]], object)
            own = query_ids[at : at + len(part), None] == ids
            if exact:
                scores[own] = LOWEST
                r, c = best_columns(scores, k)
                found.append((query_ids[at + r], ids[c], scores[r, c].astype(np.int64)))
            else:
                order = sorted(np.flatnonzero(~own[0]), key=lambda i: -scores[0, i])[:k]
                found.append((np.full(len(order), query_ids[at]), ids[order], scores[0, order].astype(np.int64)))
        return [np.concatenate(x) for x in zip(*found)]

    return merge_lists(tile_lists(left, right, ["dims", "q", "v"], score, "long"), k)


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring other vectors of every hundredth embedding."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return exact_top_k(table, F.col("id") % 100 == 0, 10)
