"""Score tiles: blocks of queries against blocks of vectors, merged to one list per query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_FAN_IN = 32
LOWEST = -np.inf


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, dims) of the rows that can be compared.

    Left out: null ids, and vectors that are null, empty, or hold a null or
    non-finite component. An id in several rows stands for one vector, the first
    in array order.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    rows = table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    one = rows.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    return one.select("id", "vector", F.size("vector").alias("dims"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a float64 matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest scores per row; of equal ones the first columns."""
    n = scores.shape[1]
    if n > k:
        least = np.partition(scores, n - k, axis=1)[:, n - k, None]
        chosen = scores >= least
        for row in np.flatnonzero(chosen.sum(1) > k):
            tied = np.flatnonzero(scores[row] == least[row])
            chosen[row, tied[k - int((scores[row] > least[row]).sum()) :]] = False
    else:
        chosen = np.ones(scores.shape, bool)
    rows, columns = np.nonzero(chosen & (scores > LOWEST))
    return rows, columns


def tile_lists(queries: DataFrame, vectors: DataFrame, tile: list[str], score: Callable, kind: str) -> DataFrame:
    """(query_id, vec_id, score): ``score(queries, vectors)`` of every pair of blocks with the same ``tile`` keys.

    ``score`` gets two Arrow tables and returns three arrays.
    """
    fields = f"query_id long, vec_id long, score {kind}"
    kinds = [pa.int64(), pa.int64(), pa.int64() if kind == "long" else pa.float64()]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = score(left, right) if left.num_rows and right.num_rows else ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(found, kinds)], names=["query_id", "vec_id", "score"])

    vectors = vectors.select([F.col(c).alias(c) for c in vectors.columns])  # both sides may stem from one table
    return queries.groupBy(*tile).cogroup(vectors.groupBy(*tile)).applyInArrow(run, fields)


def merge_lists(lists: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all tiles' lists, merged in two levels.

    Equal scores rank by smaller ``vec_id``.
    """
    best = [F.col("score").desc(), F.col("vec_id")]
    some = Window.partitionBy("query_id", F.pmod(F.xxhash64("vec_id"), F.lit(MERGE_FAN_IN))).orderBy(*best)
    whole = Window.partitionBy("query_id").orderBy(*best)
    return (
        lists.withColumn("rank", F.row_number().over(some))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(whole))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
