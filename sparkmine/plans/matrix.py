"""Ridge ALS reports over the dense matrix ``matrix_cells``.

Rows are the distinct row_id values, columns the distinct col_id values, and an
absent cell is 0. Rank 10, penalty 0.01 times the fixed side's count; columns
start at y[f] = 1 + ((col_id (f + 1)) mod 7) / 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.factorization import Factorization, als, modular_factors, ridge_update, rmse_dense
from sparkmine.plans.ratings import _sides, _trace
from sparkmine.session import materialize
from sparkmine.sources.tables import table

RANK = 10
ROUNDS = 5
REG = 0.01


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(table(spark, data_dir, "matrix_cells").select("row_id", "col_id", "value"))


def start_columns(cells: DataFrame) -> DataFrame:
    return modular_factors(cells, "col_id", RANK, 1, 7)


def start_rows(cells: DataFrame) -> DataFrame:
    return modular_factors(cells, "row_id", RANK, 2, 5)


def als_row_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, features): one ridge update of every row from the starting columns."""
    cells = matrix(spark, data_dir)
    rows = cells.select("row_id").distinct()
    x = ridge_update(cells, "row_id", "col_id", rows, materialize(start_columns(cells)), RANK, REG)
    return x.select(F.col("id").alias("row_id"), "features")


def dense_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rmse) of the starting row and column factors over every cell."""
    cells = matrix(spark, data_dir)
    r = rmse_dense(cells, "row_id", "col_id", materialize(start_rows(cells)), materialize(start_columns(cells)), RANK)
    return spark.createDataFrame([(float(r),)], "rmse double")


def _als(spark: SparkSession, data_dir: str) -> Factorization:
    cells = matrix(spark, data_dir)
    return als(cells, "row_id", "col_id", RANK, ROUNDS, REG, start_columns(cells))


def als_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iteration, rmse) for five ALS rounds."""
    return _trace(spark, _als(spark, data_dir).rmse)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features) of the final factors; side is 'row' or 'col'."""
    return _sides(_als(spark, data_dir), "row", "col")


def run_als(spark: SparkSession, matrix_path: str, rank: int, rounds: int, partitions: int, out_dir: str) -> Factorization:
    """Command-line job: matrix cells in, factor tables out, RMSE printed per round.

    The cells are laid out by row over ``partitions`` partitions.
    """
    cells = spark.read.parquet(matrix_path).select("row_id", "col_id", "value")
    fac = als(cells, "row_id", "col_id", rank, rounds, REG, modular_factors(cells, "col_id", rank, 1, 7), partitions)
    for i, r in enumerate(fac.rmse, 1):
        print(f"round {i}: rmse {r:.4f}")
    fac.rows.write.mode("overwrite").parquet(f"{out_dir}/row_factors")
    fac.cols.write.mode("overwrite").parquet(f"{out_dir}/col_factors")
    return fac


def _dot_sql() -> str:
    terms = [f"(1 + ((r.row_id * {f + 2}) % 5) / 5.0) * (1 + ((c.col_id * {f + 1}) % 7) / 7.0)" for f in range(RANK)]
    return " + ".join(terms)


# DuckDB SQL stating the result of the report over the table matrix_cells. The tests compare the report with it.
DENSE_RMSE_SQL = f"""WITH r AS (SELECT DISTINCT row_id FROM matrix_cells), c AS (SELECT DISTINCT col_id FROM matrix_cells)
SELECT sqrt(avg(power(coalesce(m.value, 0) - ({_dot_sql()}), 2))) AS rmse
FROM r CROSS JOIN c LEFT JOIN matrix_cells m ON m.row_id = r.row_id AND m.col_id = c.col_id"""
