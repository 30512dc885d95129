"""Matrix factorization on sparse cells: dense indexing, UV sweeps and ridge ALS.

Cells are (row key, column key, value) rows; factor tables are (id, features
array<double>). The rank is small and known on the driver, so every f x f
quantity (Gram matrices, their inverses) is the only thing that ever reaches
the driver, and every per-row formula is unrolled into plain column arithmetic.

Cells are hash-partitioned on the row key once, so the row-side aggregates and
the joins of cells to row factors need no further shuffle of the cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.vectors import dot
from sparkmine.session import materialize

# Largest factor table shipped whole to every task.
BROADCAST_FACTORS_LIMIT = 2_000_000


def utility_cells(ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """(user_id, movie_id, value): the largest rating of each pair; null ratings are ignored and 0 means absent."""
    return (
        ratings.where(F.col(rating).isNotNull())
        .groupBy(F.col(user).alias("user_id"), F.col(item).alias("movie_id"))
        .agg(F.max(rating).alias("value"))
        .where(F.col("value") != 0)
    )


def dense_index(df: DataFrame, col: str) -> DataFrame:
    """(col, idx): distinct ids numbered 1..m in ascending order, without gaps.

    Range partitioning sorts the ids across tasks; each task numbers its own
    rows and a table of per-partition counts (one row per partition) gives the
    offsets, so no single task ever sees all ids.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(col).distinct().repartitionByRange(parts, col).sortWithinPartitions(col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return ranged.join(F.broadcast(offsets), "_pid").select(
        col, (F.coalesce("_off", F.lit(0)) + F.col("_local") + 1).cast("bigint").alias("idx")
    )


def constant_factors(ids: DataFrame, id_col: str, rank: int, value: float = 1.0) -> DataFrame:
    return ids.select(F.col(id_col).alias("id")).distinct().select(
        "id", F.array(*[F.lit(float(value)) for _ in range(rank)]).alias("features")
    )


def modular_factors(ids: DataFrame, id_col: str, rank: int, step: int, modulus: int) -> DataFrame:
    """Deterministic start: feature f = 1 + ((id * (f + step)) mod modulus) / modulus."""
    feats = [
        (F.lit(1.0) + F.pmod(F.col("id") * F.lit(f + step), F.lit(modulus)).cast("double") / F.lit(float(modulus)))
        for f in range(rank)
    ]
    return ids.select(F.col(id_col).alias("id")).distinct().select("id", F.array(*feats).alias("features"))


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a factor table only when its row count is within the limit."""
    return F.broadcast(df) if df.count() <= BROADCAST_FACTORS_LIMIT else df


def _gram_sums(v: str, rank: int, weight: str | None = None) -> list[Column]:
    """Aggregates sum v[s] v[k] (s <= k) and, with a weight column, sum weight v[s].

    Written as SQL text so building them costs one call each.
    """
    out = [F.expr(f"sum({v}[{s}] * {v}[{k}]) AS _g{s}_{k}") for s in range(rank) for k in range(s, rank)]
    if weight is not None:
        out += [F.expr(f"sum({weight} * {v}[{s}]) AS _b{s}") for s in range(rank)]
    return out


def _g(s: int, k: int) -> Column:
    return F.col(f"_g{min(s, k)}_{max(s, k)}")


def sweep(cells: DataFrame, key: str, other: str, fixed: DataFrame, current: DataFrame, rank: int) -> DataFrame:
    """One in-order coordinate sweep of every ``key`` vector given ``fixed`` vectors.

    For s = 1..f: u[s] = (b[s] - sum_{k != s} G[s,k] u[k]) / G[s,s] with
    G = sum v v^T and b = sum value v over the key's cells, each u[k] already
    updated this sweep; u[s] stays when G[s,s] = 0. Rows are independent given
    the fixed side, so all of them sweep in parallel exactly.
    """
    v = fixed.select(F.col("id").alias(other), F.col("features").alias("_v"))
    joined = cells.join(_maybe_broadcast(v), other)
    stats = joined.groupBy(key).agg(*_gram_sums("_v", rank, "value"))
    cur = current.select(F.col("id").alias(key), F.col("features").alias("_old"))
    df = stats.join(cur, key, "left").withColumn(
        "_old", F.coalesce("_old", F.array(*[F.lit(1.0) for _ in range(rank)]))
    )
    for s in range(rank):
        acc = F.col(f"_b{s}")
        for k in range(rank):
            if k == s:
                continue
            uk = F.col(f"_u{k}") if k < s else F.get(F.col("_old"), k)
            acc = acc - _g(s, k) * uk
        df = df.withColumn(
            f"_u{s}", F.when(_g(s, s) != 0, acc / _g(s, s)).otherwise(F.get(F.col("_old"), s))
        )
    return df.select(F.col(key).alias("id"), F.array(*[F.col(f"_u{s}") for s in range(rank)]).alias("features"))


def predictions(cells: DataFrame, row_key: str, col_key: str, rows: DataFrame, cols: DataFrame, rank: int) -> DataFrame:
    """Cells with ``prediction`` = row vector . column vector."""
    x = rows.select(F.col("id").alias(row_key), F.col("features").alias("_x"))
    y = cols.select(F.col("id").alias(col_key), F.col("features").alias("_y"))
    return (
        cells.join(x, row_key)
        .join(_maybe_broadcast(y), col_key)
        .withColumn("prediction", dot("_x", "_y", rank))
        .drop("_x", "_y")
    )


def rmse_observed(cells: DataFrame, row_key: str, col_key: str, rows: DataFrame, cols: DataFrame, rank: int) -> float:
    """RMSE over cells with a positive value."""
    pred = predictions(cells.where(F.col("value") > 0), row_key, col_key, rows, cols, rank)
    err = F.col("value") - F.col("prediction")
    return pred.agg(F.sqrt(F.avg(err * err)).alias("rmse")).first()["rmse"]


@dataclass
class Factorization:
    """Final factors of both sides and the RMSE after every round."""

    rows: DataFrame
    cols: DataFrame
    rmse: list[float]


def partition_cells(cells: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    parts = partitions or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(cells.repartition(parts, key))


def uv_decompose(cells: DataFrame, row_key: str, col_key: str, rank: int, rounds: int) -> Factorization:
    """UV decomposition: all-ones start, then per round a row sweep and a column sweep.

    No regularization and no early stop; the RMSE over positive cells never rises.
    """
    cells = partition_cells(cells, row_key)
    u = materialize(constant_factors(cells, row_key, rank))
    v = materialize(constant_factors(cells, col_key, rank))
    trace = []
    for _ in range(rounds):
        u = materialize(sweep(cells, row_key, col_key, v, u, rank))
        v = materialize(sweep(cells, col_key, row_key, u, v, rank))
        trace.append(rmse_observed(cells, row_key, col_key, u, v, rank))
    return Factorization(u, v, trace)


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    row = factors.agg(*_gram_sums("features", rank)).first()
    g = np.zeros((rank, rank))
    for s in range(rank):
        for k in range(s, rank):
            g[s, k] = g[k, s] = row[f"_g{s}_{k}"] or 0.0
    return g


def _inverse_row(spark, inv: np.ndarray) -> DataFrame:
    """The f x f matrix as one broadcast row of columns ``_a{s}_{k}``.

    Passing coefficients as data keeps the generated code identical from one
    update to the next, so it is compiled once.
    """
    f = inv.shape[0]
    names = [f"_a{s}_{k} double" for s in range(f) for k in range(f)]
    return F.broadcast(spark.createDataFrame([tuple(float(v) for v in inv.ravel())], ", ".join(names)))


def ridge_update(
    cells: DataFrame,
    key: str,
    other: str,
    keys: DataFrame,
    fixed: DataFrame,
    rank: int,
    reg: float,
    n_fixed: int | None = None,
    gram: np.ndarray | None = None,
    broadcast_fixed: bool | None = None,
) -> DataFrame:
    """x = (Y^T Y + reg * n_Y * I)^-1 Y^T r for every ``key`` in ``keys``.

    Y holds all n_Y fixed vectors; an absent cell counts as 0, so Y^T r sums
    over present cells only. The f x f system is inverted once on the driver.
    Callers that already know n_Y, Y^T Y or whether Y may be broadcast pass
    them in to save a pass over the data.
    """
    if n_fixed is None:
        n_fixed = fixed.count()
    if gram is None:
        gram = _gram_matrix(fixed, rank)
    if broadcast_fixed is None:
        broadcast_fixed = n_fixed <= BROADCAST_FACTORS_LIMIT
    inv = np.linalg.inv(gram + reg * n_fixed * np.eye(rank))
    y = fixed.selectExpr(f"id AS {other}", "features AS _y")
    y = F.broadcast(y) if broadcast_fixed else y
    proj = cells.join(y, other).groupBy(key).agg(*[F.expr(f"sum(value * _y[{s}]) AS _b{s}") for s in range(rank)])
    all_keys = keys.select(key).join(proj, key, "left").crossJoin(_inverse_row(cells.sparkSession, inv))
    feats = ", ".join(
        " + ".join(f"_a{s}_{k} * coalesce(_b{k}, 0.0)" for k in range(rank)) for s in range(rank)
    )
    return all_keys.selectExpr(f"{key} AS id", f"array({feats}) AS features")


def rmse_dense(
    cells: DataFrame,
    row_key: str,
    col_key: str,
    rows: DataFrame,
    cols: DataFrame,
    rank: int,
    gx: np.ndarray | None = None,
    gy: np.ndarray | None = None,
    n_cells: int | None = None,
) -> float:
    """RMSE over all n_R x n_C cells, absent cells counting as 0, without a cross join.

    sum (r - x.y)^2 = sum r^2 - 2 sum r x.y + trace(X^T X Y^T Y), the first two
    over present cells only.
    """
    pred = predictions(cells, row_key, col_key, rows, cols, rank)
    sums = pred.agg(
        F.sum(F.col("value") * F.col("value")).alias("rr"),
        F.sum(F.col("value") * F.col("prediction")).alias("rp"),
    ).first()
    gx = _gram_matrix(rows, rank) if gx is None else gx
    gy = _gram_matrix(cols, rank) if gy is None else gy
    n = rows.count() * cols.count() if n_cells is None else n_cells
    total = (sums["rr"] or 0.0) - 2.0 * (sums["rp"] or 0.0) + float(np.sum(gx * gy))
    return float(np.sqrt(max(total, 0.0) / n))


def als(
    cells: DataFrame,
    row_key: str,
    col_key: str,
    rank: int,
    rounds: int,
    reg: float,
    init_cols: DataFrame,
    partitions: int | None = None,
) -> Factorization:
    """Ridge ALS on a dense matrix whose absent cells are 0.

    Each round updates every row given the columns, then every column given
    the new rows, and records the dense RMSE. Per round the driver receives
    two f x f Gram matrices and two sums. Cells are laid out by row over
    ``partitions`` partitions, by default as many as shuffles use.
    """
    cells = partition_cells(cells, row_key, partitions)
    row_ids = materialize(cells.select(row_key).distinct())
    col_ids = materialize(cells.select(col_key).distinct())
    n_rows, n_cols = row_ids.count(), col_ids.count()
    bc_rows, bc_cols = n_rows <= BROADCAST_FACTORS_LIMIT, n_cols <= BROADCAST_FACTORS_LIMIT
    y = materialize(init_cols)
    gy = _gram_matrix(y, rank)
    x = None
    trace = []
    for _ in range(rounds):
        x = materialize(ridge_update(cells, row_key, col_key, row_ids, y, rank, reg, n_cols, gy, bc_cols))
        gx = _gram_matrix(x, rank)
        y = materialize(ridge_update(cells, col_key, row_key, col_ids, x, rank, reg, n_rows, gx, bc_rows))
        gy = _gram_matrix(y, rank)
        trace.append(rmse_dense(cells, row_key, col_key, x, y, rank, gx, gy, n_rows * n_cols))
    return Factorization(x, y, trace)


def top_unrated(
    cells: DataFrame, user: str, item: str, users: DataFrame, items: DataFrame, rank: int, k: int,
    block_rows: int = BROADCAST_FACTORS_LIMIT,
) -> DataFrame:
    """(user, rank, item, prediction): the k best-scored items each user has no cell for.

    Item factors are broadcast in blocks of about ``block_rows``; users stream
    through Arrow batches and keep their k best items of each block, which are
    then merged. Ties go to the smaller item id.
    """
    n_blocks = max(1, -(-items.count() // block_rows))
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    parts = [_top_in_block(cells, user, item, users, items.where(block == b), rank, k) for b in range(n_blocks)]
    if n_blocks == 1:
        return parts[0]
    best = Window.partitionBy(user).orderBy(F.col("prediction").desc(), F.col(item))
    merged = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k)


def _top_in_block(
    cells: DataFrame, user: str, item: str, users: DataFrame, items: DataFrame, rank: int, k: int
) -> DataFrame:
    """``top_unrated`` over the items of one block."""
    pdf = items.select("id", "features").toPandas()
    ids = pdf["id"].to_numpy(dtype=np.int64)
    mat = np.vstack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, rank))
    order = np.argsort(ids, kind="stable")
    ids, mat = ids[order], mat[order]
    bc = cells.sparkSession.sparkContext.broadcast((ids, mat))
    rated = cells.groupBy(user).agg(F.collect_list(item).alias("_rated"))
    left = users.select(F.col("id").alias(user), F.col("features").alias("_u")).join(rated, user, "left")

    def score(batches):
        import pandas as pd

        item_ids, item_mat = bc.value
        for b in batches:
            out_u, out_r, out_i, out_p = [], [], [], []
            for uid, uvec, seen in zip(b[user], b["_u"], b["_rated"]):
                uvec = np.asarray(uvec, dtype=float)
                scores = np.zeros(len(item_ids))
                for f in range(rank):
                    scores = scores + item_mat[:, f] * uvec[f]
                mask = np.ones(len(item_ids), dtype=bool)
                if seen is not None and len(seen):
                    mask &= ~np.isin(item_ids, np.asarray(seen, dtype=np.int64))
                cand = np.nonzero(mask)[0]
                if len(cand) == 0:
                    continue
                take = min(k, len(cand))
                # Sort by score descending, then item id ascending (ids are pre-sorted).
                best = cand[np.lexsort((item_ids[cand], -scores[cand]))[:take]]
                out_u += [uid] * take
                out_r += list(range(1, take + 1))
                out_i += item_ids[best].tolist()
                out_p += scores[best].tolist()
            yield pd.DataFrame({user: out_u, "rank": out_r, item: out_i, "prediction": out_p}).astype(
                {user: "int64", "rank": "int32", item: "int64", "prediction": "float64"}
            )

    schema = f"{user} bigint, rank int, {item} bigint, prediction double"
    return left.mapInPandas(score, schema)
