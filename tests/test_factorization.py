import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators.factorization import (
    als,
    constant_factors,
    dense_index,
    ridge_update,
    rmse_dense,
    uv_decompose,
)
from sparkmine.plans import matrix as M
from sparkmine.plans import ratings as R
from tests.helpers import assert_matches_sql

CASES = [
    ("utility_cells", R.UTILITY_CELLS_SQL),
    ("movie_dense_index", R.MOVIE_DENSE_INDEX_SQL),
    ("user_dense_index", R.USER_DENSE_INDEX_SQL),
    ("uv_first_user_sweep", R.UV_FIRST_USER_SWEEP_SQL),
    ("uv_first_item_sweep", R.UV_FIRST_ITEM_SWEEP_SQL),
    ("uv_factorization", R.UV_FACTORIZATION_SQL),
    ("uv_factors", R.UV_FACTORS_SQL),
    ("uv_predictions", R.UV_PREDICTIONS_SQL),
    ("uv_top_movies", R.UV_TOP_MOVIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_reports_match_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_matches_sql(getattr(R, name)(spark, d), d, sql, rel=1e-7, abs_=1e-9)


def test_dense_rmse_matches_sql(spark, sf001):
    assert_matches_sql(M.dense_rmse(spark, sf001), sf001, M.DENSE_RMSE_SQL)


def test_dense_index_is_gapless(spark):
    df = spark.createDataFrame([(x,) for x in [50, 3, 3, 7, 1000, -4, 12, 7]], "id bigint").repartition(5)
    got = sorted(tuple(r) for r in dense_index(df, "id").collect())
    assert got == [(-4, 1), (3, 2), (7, 3), (12, 4), (50, 5), (1000, 6)]


def test_uv_hand_case(spark):
    cells = spark.createDataFrame([(1, 10, 4.0), (1, 20, 2.0), (2, 10, 5.0)], "user_id bigint, movie_id bigint, value double")
    fac = uv_decompose(cells, "user_id", "movie_id", 1, 1)
    u = {r["id"]: r["features"][0] for r in fac.rows.collect()}
    v = {r["id"]: r["features"][0] for r in fac.cols.collect()}
    assert u == pytest.approx({1: 3.0, 2: 5.0})
    assert v == pytest.approx({10: 37 / 34, 20: 2 / 3})
    assert round(fac.rmse[0], 4) == 0.4951


def test_uv_rmse_never_rises(spark, sf001):
    trace = [r["rmse"] for r in R.uv_factorization(spark, sf001).orderBy("iteration").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(trace, trace[1:]))


def test_ridge_update_hand_case(spark):
    cells = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)], "r bigint, c bigint, value double")
    fixed = constant_factors(cells, "c", 1)
    x = ridge_update(cells, "r", "c", cells.select("r").distinct(), fixed, 1, 0.01)
    got = {r["id"]: r["features"][0] for r in x.collect()}
    assert got == pytest.approx({0: 3 / 2.02, 1: 7 / 2.02})


def _numpy_als(m, y, rank, rounds, reg):
    trace = []
    for _ in range(rounds):
        x = np.linalg.solve(y.T @ y + reg * m.shape[1] * np.eye(rank), y.T @ m.T).T
        y = np.linalg.solve(x.T @ x + reg * m.shape[0] * np.eye(rank), x.T @ m).T
        trace.append(np.sqrt(np.mean((m - x @ y.T) ** 2)))
    return x, y, trace


def test_als_matches_numpy_on_matrix_with_absent_cells(spark):
    rng = np.random.default_rng(5)
    m = rng.random((9, 7)) * 3
    m[rng.random(m.shape) < 0.2] = 0.0
    rows = [(i + 10, j + 1, float(m[i, j])) for i in range(9) for j in range(7) if m[i, j] != 0]
    cells = spark.createDataFrame(rows, "row_id bigint, col_id bigint, value double")
    init = M.start_columns(cells)
    y0 = np.array([[1 + ((c * (f + 1)) % 7) / 7 for f in range(10)] for c in range(1, 8)])
    present_rows = sorted({r[0] for r in rows})
    present_cols = sorted({r[1] for r in rows})
    dense = np.array([[m[i - 10, j - 1] for j in present_cols] for i in present_rows])
    y0 = y0[[c - 1 for c in present_cols]]
    x, y, trace = _numpy_als(dense, y0, 10, 3, 0.01)
    fac = als(cells, "row_id", "col_id", 10, 3, 0.01, init)
    assert fac.rmse == pytest.approx(trace, rel=1e-6, abs=1e-9)
    gx = {r["id"]: r["features"] for r in fac.rows.collect()}
    for k, i in enumerate(present_rows):
        assert gx[i] == pytest.approx(list(x[k]), rel=1e-6, abs=1e-8)


def test_dense_rmse_formula_equals_brute_force(spark):
    cells = spark.createDataFrame([(1, 1, 2.0), (1, 2, 1.0), (2, 2, 3.0), (3, 1, 0.5)], "r bigint, c bigint, value double")
    rows = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.2, 1.0]), (3, [0.0, 2.0])], "id bigint, features array<double>")
    cols = spark.createDataFrame([(1, [1.0, 1.0]), (2, [0.5, -1.0])], "id bigint, features array<double>")
    got = rmse_dense(cells, "r", "c", rows, cols, 2)
    x = np.array([[1.0, 0.5], [0.2, 1.0], [0.0, 2.0]])
    y = np.array([[1.0, 1.0], [0.5, -1.0]])
    m = np.array([[2.0, 1.0], [0.0, 3.0], [0.5, 0.0]])
    assert got == pytest.approx(np.sqrt(np.mean((m - x @ y.T) ** 2)))


def test_top_movies_exclude_rated_and_rank_by_prediction(spark, sf001):
    top = R.uv_top_movies(spark, sf001)
    cells = R.utility_cells(spark, sf001)
    assert top.join(cells, ["user_id", "movie_id"]).count() == 0
    assert top.groupBy("user_id").agg(F.max("rank").alias("k")).where("k > 5").count() == 0


def test_holdout_model_beats_baseline(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    row = R.rating_holdout_rmse(spark, d).first()
    from tests.helpers import duckdb_over

    n_test, base = duckdb_over(d).execute(R.RATING_HOLDOUT_BASELINE_SQL).fetchall()[0]
    assert row["n_test"] == n_test
    assert row["baseline_rmse"] == pytest.approx(base, rel=1e-9)
    assert row["model_rmse"] <= 0.9 * row["baseline_rmse"]


def test_uv_job_reads_csv_and_writes_factors(spark, scratch):
    from sparkmine.plans.ratings import run_uv

    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,10,4,0\n1,20,2,0\n2,10,5,0\n2,10,3,0\n")
    fac = run_uv(spark, path, 1, 1, os.path.join(scratch, "out"))
    assert round(fac.rmse[0], 4) == 0.4951
    users = {r["id"]: r["features"][0] for r in spark.read.parquet(os.path.join(scratch, "out", "user_factors")).collect()}
    assert users == pytest.approx({1: 3.0, 2: 5.0})


def test_top_unrated_is_the_same_for_any_number_of_item_blocks(spark):
    from sparkmine.operators.factorization import top_unrated

    cells = spark.createDataFrame([(1, 3), (2, 1), (2, 2)], "u bigint, i bigint")
    users = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.0, 2.0])], "id bigint, features array<double>")
    items = spark.createDataFrame(
        [(i, [float(i % 5), float(i % 3)]) for i in range(1, 21)], "id bigint, features array<double>"
    )
    whole = sorted(map(tuple, top_unrated(cells, "u", "i", users, items, 2, 4).collect()))
    assert len(whole) == 8
    assert whole == sorted(map(tuple, top_unrated(cells, "u", "i", users, items, 2, 4, block_rows=3).collect()))
