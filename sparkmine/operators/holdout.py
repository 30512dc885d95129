"""Time-split evaluation of a rating model against a movie-mean baseline.

Training cells are the largest rating of each (user, movie) pair before the
cutoff; test pairs are later pairs with no training row whose user and movie
both appear in training. The model is a biased low-rank factor model: a global
mean, shrunk movie and user offsets, and MLlib's distributed ALS fitted to the
remaining residuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.factorization import dense_index
from sparkmine.session import materialize

MOVIE_SHRINK = 10.0
USER_SHRINK = 10.0


def holdout_split(ratings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) cells (user_id, movie_id, value)."""
    valid = ratings.where(F.col("rating").isNotNull() & (F.col("rating") != 0))
    before = F.col("rated_at") < F.to_timestamp(F.lit(cutoff))
    train = valid.where(before).groupBy("user_id", "movie_id").agg(F.max("rating").alias("value"))
    train = materialize(train)
    later = valid.where(~before).groupBy("user_id", "movie_id").agg(F.max("rating").alias("value"))
    test = (
        later.join(train.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    )
    return train, materialize(test)


def movie_mean_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    means = train.groupBy("movie_id").agg(F.avg("value").alias("prediction"))
    return test.join(means, "movie_id")


def biased_factor_predictions(train: DataFrame, test: DataFrame, rank: int = 10, reg: float = 0.1, iterations: int = 15, seed: int = 7) -> DataFrame:
    """Predictions mu + b_movie + b_user + u.v, with u.v learned by ALS on residuals."""
    from pyspark.ml.recommendation import ALS

    mu = train.agg(F.avg("value").alias("mu"))
    t = train.crossJoin(F.broadcast(mu))
    bm = t.groupBy("movie_id").agg((F.sum(F.col("value") - F.col("mu")) / (F.count(F.lit(1)) + MOVIE_SHRINK)).alias("bm"))
    t = t.join(bm, "movie_id")
    bu = t.groupBy("user_id").agg((F.sum(F.col("value") - F.col("mu") - F.col("bm")) / (F.count(F.lit(1)) + USER_SHRINK)).alias("bu"))
    t = materialize(t.join(bu, "user_id").withColumn("resid", F.col("value") - F.col("mu") - F.col("bm") - F.col("bu")))
    # MLlib takes 32-bit ids only.
    users = materialize(dense_index(t, "user_id").withColumnRenamed("idx", "user"))
    movies = materialize(dense_index(t, "movie_id").withColumnRenamed("idx", "movie"))
    numbered = lambda df: df.join(users, "user_id").join(movies, "movie_id")
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="movie", ratingCol="resid",
        seed=seed, coldStartStrategy="nan", nonnegative=False,
    )
    model = als.fit(numbered(t).select("user", "movie", "resid"))
    scored = model.transform(numbered(test.select("user_id", "movie_id", "value")))
    return (
        scored.crossJoin(F.broadcast(mu)).join(bm, "movie_id").join(bu, "user_id")
        .select(
            "user_id", "movie_id", "value",
            (F.col("mu") + F.col("bm") + F.col("bu") + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))).alias("prediction"),
        )
    )


def rmse(pred: DataFrame) -> DataFrame:
    err = F.col("value") - F.col("prediction")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
