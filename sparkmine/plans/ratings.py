"""Collaborative-filtering reports over the ``ratings`` table.

Null ratings are ignored; a (user, movie) cell holds the largest rating of the
pair and a cell equal to 0 is absent. UV decomposition runs at rank 2 for
three rounds from all-ones vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators.factorization import (
    Factorization,
    als,
    constant_factors,
    dense_index,
    modular_factors,
    predictions,
    sweep,
    top_unrated,
    utility_cells as utility_cells_of,
    uv_decompose,
)
from sparkmine.operators.similarity import similar_items
from sparkmine.session import materialize
from sparkmine.sources.tables import table

UV_RANK = 2
UV_ROUNDS = 3
TOP_MOVIES = 5
ALS_RANK = 10
ALS_ROUNDS = 5
ALS_REG = 0.01


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(utility_cells_of(table(spark, data_dir, "ratings")))


def utility_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, movie_id, value): one cell per rated pair, the largest rating winning."""
    return rating_cells(spark, data_dir)


def movie_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, idx): rated movies numbered 1..m in id order."""
    return dense_index(rating_cells(spark, data_dir), "movie_id")


def user_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, idx): rating users numbered 1..n in id order."""
    return dense_index(rating_cells(spark, data_dir), "user_id")


def uv_first_user_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, features) after one sweep of every user from all-ones factors."""
    cells = rating_cells(spark, data_dir)
    ones_u = constant_factors(cells, "user_id", UV_RANK)
    ones_v = constant_factors(cells, "movie_id", UV_RANK)
    u = sweep(cells, "user_id", "movie_id", ones_v, ones_u, UV_RANK)
    return u.select(F.col("id").alias("user_id"), "features")


def uv_first_item_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, features) after one sweep of every movie given the swept users."""
    cells = rating_cells(spark, data_dir)
    ones_u = constant_factors(cells, "user_id", UV_RANK)
    ones_v = materialize(constant_factors(cells, "movie_id", UV_RANK))
    u = materialize(sweep(cells, "user_id", "movie_id", ones_v, ones_u, UV_RANK))
    v = sweep(cells, "movie_id", "user_id", u, ones_v, UV_RANK)
    return v.select(F.col("id").alias("movie_id"), "features")


def _uv(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Factorization]:
    cells = rating_cells(spark, data_dir)
    return cells, uv_decompose(cells, "user_id", "movie_id", UV_RANK, UV_ROUNDS)


def _trace(spark: SparkSession, rmse: list[float]) -> DataFrame:
    schema = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("rmse", T.DoubleType())])
    return spark.createDataFrame([(i + 1, float(r)) for i, r in enumerate(rmse)], schema)


def _sides(fac: Factorization, row_side: str, col_side: str) -> DataFrame:
    return fac.rows.select(F.lit(row_side).alias("side"), "id", "features").unionByName(
        fac.cols.select(F.lit(col_side).alias("side"), "id", "features")
    )


def uv_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iteration, rmse) after each of three UV rounds."""
    return _trace(spark, _uv(spark, data_dir)[1].rmse)


def uv_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features) of the final UV factors; side is 'user' or 'movie'."""
    return _sides(_uv(spark, data_dir)[1], "user", "movie")


def uv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, movie_id, value, prediction) for every present cell."""
    cells, fac = _uv(spark, data_dir)
    return predictions(cells, "user_id", "movie_id", fac.rows, fac.cols, UV_RANK).select(
        "user_id", "movie_id", "value", "prediction"
    )


def uv_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, rank, movie_id, prediction): five best unrated movies per user."""
    cells, fac = _uv(spark, data_dir)
    return top_unrated(cells, "user_id", "movie_id", fac.rows, fac.cols, UV_RANK, TOP_MOVIES)


def run_uv(spark: SparkSession, ratings_path: str, rank: int, rounds: int, out_dir: str) -> Factorization:
    """Command-line job: ratings CSV in, factor tables out, RMSE printed per round."""
    from sparkmine.sources.text import read_ratings

    cells = materialize(utility_cells_of(read_ratings(spark, ratings_path)))
    fac = uv_decompose(cells, "user_id", "movie_id", rank, rounds)
    for i, r in enumerate(fac.rmse, 1):
        print(f"round {i}: rmse {r:.4f}")
    fac.rows.write.mode("overwrite").parquet(f"{out_dir}/user_factors")
    fac.cols.write.mode("overwrite").parquet(f"{out_dir}/movie_factors")
    return fac


def als_ratings(spark: SparkSession, data_dir: str) -> Factorization:
    cells = rating_cells(spark, data_dir)
    init = modular_factors(cells, "movie_id", ALS_RANK, 1, 7)
    return als(cells, "user_id", "movie_id", ALS_RANK, ALS_ROUNDS, ALS_REG, init)


def als_ratings_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iteration, rmse) of dense ridge ALS on the ratings, unrated pairs counting as 0."""
    return _trace(spark, als_ratings(spark, data_dir).rmse)


def run_als_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> Factorization:
    fac = als_ratings(spark, data_dir)
    fac.rows.write.mode("overwrite").parquet(f"{out_dir}/user_factors")
    fac.cols.write.mode("overwrite").parquet(f"{out_dir}/movie_factors")
    return fac


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, rank, similar_id, common_users, similarity): ten movies rated most alike by the same users."""
    cells = utility_cells_of(table(spark, data_dir, "ratings")).withColumnRenamed("movie_id", "item")
    names = ["movie_id", "rank", "similar_id", "common_users", "similarity"]
    return similar_items(cells).toDF(*names)


# DuckDB SQL stating the result of the rating reports, over the table ratings. The tests compare each report with it.
RATING_CELLS_CTE = """cells AS (
  SELECT user_id, movie_id, max(rating) AS value FROM ratings WHERE rating IS NOT NULL
  GROUP BY user_id, movie_id HAVING max(rating) <> 0
)"""

UTILITY_CELLS_SQL = f"WITH {RATING_CELLS_CTE} SELECT user_id, movie_id, value FROM cells"

MOVIE_DENSE_INDEX_SQL = f"""WITH {RATING_CELLS_CTE}
SELECT movie_id, CAST(dense_rank() OVER (ORDER BY movie_id) AS BIGINT) AS idx FROM (SELECT DISTINCT movie_id FROM cells)"""

USER_DENSE_INDEX_SQL = f"""WITH {RATING_CELLS_CTE}
SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) AS BIGINT) AS idx FROM (SELECT DISTINCT user_id FROM cells)"""


def _sweep_sql(name: str, key: str, other: str, fixed: str, current: str) -> str:
    return f"""{name}s AS (
  SELECT c.{key} AS id, sum(v.f0 * v.f0) AS g00, sum(v.f0 * v.f1) AS g01, sum(v.f1 * v.f1) AS g11,
         sum(c.value * v.f0) AS b0, sum(c.value * v.f1) AS b1
  FROM cells c JOIN {fixed} v ON v.id = c.{other} GROUP BY c.{key}
), {name}a AS (
  SELECT s.id, CASE WHEN g00 <> 0 THEN (b0 - g01 * o.f1) / g00 ELSE o.f0 END AS f0, o.f1 AS o1, g01, g11, b1
  FROM {name}s s JOIN {current} o USING (id)
), {name} AS (
  SELECT id, f0, CASE WHEN g11 <> 0 THEN (b1 - g01 * f0) / g11 ELSE o1 END AS f1 FROM {name}a
)"""


def _uv_cte(rounds: int) -> str:
    parts = [
        RATING_CELLS_CTE,
        "u0 AS (SELECT DISTINCT user_id AS id, 1.0::DOUBLE AS f0, 1.0::DOUBLE AS f1 FROM cells)",
        "v0 AS (SELECT DISTINCT movie_id AS id, 1.0::DOUBLE AS f0, 1.0::DOUBLE AS f1 FROM cells)",
    ]
    for t in range(1, rounds + 1):
        parts.append(_sweep_sql(f"u{t}", "user_id", "movie_id", f"v{t - 1}", f"u{t - 1}"))
        parts.append(_sweep_sql(f"v{t}", "movie_id", "user_id", f"u{t}", f"v{t - 1}"))
        parts.append(
            f"""e{t} AS (SELECT {t} AS iteration, sqrt(avg(power(c.value - (u.f0 * v.f0 + u.f1 * v.f1), 2))) AS rmse
  FROM cells c JOIN u{t} u ON u.id = c.user_id JOIN v{t} v ON v.id = c.movie_id WHERE c.value > 0)"""
        )
    return ",\n".join(parts)


UV_FIRST_USER_SWEEP_SQL = f"WITH {_uv_cte(1)} SELECT id AS user_id, [f0, f1] AS features FROM u1"
UV_FIRST_ITEM_SWEEP_SQL = f"WITH {_uv_cte(1)} SELECT id AS movie_id, [f0, f1] AS features FROM v1"
UV_FACTORIZATION_SQL = f"WITH {_uv_cte(UV_ROUNDS)} " + " UNION ALL ".join(
    f"SELECT CAST(iteration AS INTEGER) AS iteration, rmse FROM e{t}" for t in range(1, UV_ROUNDS + 1)
)
UV_FACTORS_SQL = f"""WITH {_uv_cte(UV_ROUNDS)}
SELECT 'user' AS side, id, [f0, f1] AS features FROM u{UV_ROUNDS}
UNION ALL SELECT 'movie', id, [f0, f1] FROM v{UV_ROUNDS}"""
UV_PREDICTIONS_SQL = f"""WITH {_uv_cte(UV_ROUNDS)}
SELECT c.user_id, c.movie_id, c.value, u.f0 * v.f0 + u.f1 * v.f1 AS prediction
FROM cells c JOIN u{UV_ROUNDS} u ON u.id = c.user_id JOIN v{UV_ROUNDS} v ON v.id = c.movie_id"""
UV_TOP_MOVIES_SQL = f"""WITH {_uv_cte(UV_ROUNDS)}, scored AS (
  SELECT u.id AS user_id, v.id AS movie_id, u.f0 * v.f0 + u.f1 * v.f1 AS prediction
  FROM u{UV_ROUNDS} u CROSS JOIN v{UV_ROUNDS} v
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.user_id = u.id AND c.movie_id = v.id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS rank FROM scored
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction FROM ranked WHERE rank <= {TOP_MOVIES}"""


HOLDOUT_CUTOFF = "2026-11-10 00:00:00"


def rating_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_test, baseline_rmse, model_rmse) on later, unseen user-movie pairs."""
    from sparkmine.operators.holdout import biased_factor_predictions, holdout_split, movie_mean_predictions, rmse

    ratings = table(spark, data_dir, "ratings")
    train, test = holdout_split(ratings, HOLDOUT_CUTOFF)
    base = rmse(movie_mean_predictions(train, test)).select(F.col("n").alias("n_test"), F.col("rmse").alias("baseline_rmse"))
    model = rmse(biased_factor_predictions(train, test)).select(F.col("rmse").alias("model_rmse"))
    return base.crossJoin(model).select(F.col("n_test").cast("bigint"), "baseline_rmse", "model_rmse")


# DuckDB SQL stating the split and the baseline; the model error is only bounded, not fixed.
RATING_HOLDOUT_BASELINE_SQL = """WITH v AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating <> 0
), train AS (
  SELECT user_id, movie_id, max(rating) AS value FROM v WHERE rated_at < TIMESTAMP '2026-11-10 00:00:00' GROUP BY ALL
), later AS (
  SELECT user_id, movie_id, max(rating) AS value FROM v WHERE rated_at >= TIMESTAMP '2026-11-10 00:00:00' GROUP BY ALL
), test AS (
  SELECT l.* FROM later l
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = l.user_id AND t.movie_id = l.movie_id)
    AND l.user_id IN (SELECT user_id FROM train) AND l.movie_id IN (SELECT movie_id FROM train)
), means AS (SELECT movie_id, avg(value) AS m FROM train GROUP BY movie_id)
SELECT count(*) AS n_test, sqrt(avg(power(value - m, 2))) AS baseline_rmse FROM test JOIN means USING (movie_id)"""

SIMILAR_MOVIES_SQL = """WITH cells AS (
  SELECT user_id, movie_id, max(rating) AS r FROM ratings WHERE rating IS NOT NULL GROUP BY ALL HAVING max(rating) <> 0
), norms AS (SELECT movie_id, sum(r * r) AS norm FROM cells GROUP BY movie_id), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users, sum(a.r * b.r) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5
), judged AS (
  SELECT p.movie_id, similar_id, common_users, dot / sqrt(x.norm * y.norm) AS similarity
  FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = p.similar_id
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, common_users, similarity
FROM judged QUALIFY rank <= 10"""
