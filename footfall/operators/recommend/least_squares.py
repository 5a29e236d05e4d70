"""Ridge regression and alternating least squares (ALS) using partial aggregation.

The normal equations of a user or business are sums over its ratings. Each task computes partial
sums, so only one small matrix per task and id is shuffled, however many ratings an id has.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from footfall.operators.graph.paths import stepping
from footfall.scratch import materialize


def ridge_solution(features_col: str, rank: int, regularization: float) -> Column:
    """Return an aggregate for the ridge regression coefficients of ``stars`` on ``features_col``.

    The L2 penalty is ``regularization`` times the number of rows in the group.
    """

    @arrow_udf("array<double>")
    def solve_normal_equations(upper_triangles: pa.Array, rhs: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(rank)
        matrices = np.empty((len(upper_triangles), rank, rank))
        entries = upper_triangles.flatten().to_numpy().reshape(-1, len(row_idx))
        matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = entries
        solutions = np.linalg.solve(
            matrices, rhs.flatten().to_numpy().reshape(-1, rank, 1)
        )
        return pa.ListArray.from_arrays(
            rank * np.arange(len(solutions) + 1), solutions.ravel()
        )

    vector = col(features_col)
    penalty = regularization * count("*")
    upper_indices = combinations_with_replacement(range(rank), 2)
    upper_triangle = array(
        [F.sum(vector[i] * vector[j]) + int(i == j) * penalty for i, j in upper_indices]
    )
    return solve_normal_equations(
        upper_triangle, array([F.sum(vector[i] * col("stars")) for i in range(rank)])
    )


def init_factors(vertices: DataFrame, rank: int, seed: int) -> DataFrame:
    """Return ``vertex, factors`` with values in (0, 1], deterministic per vertex and seed."""
    factor_exprs = (
        f"(1 + pmod(xxhash64({seed}L, {i}, vertex), {2**30})) / {2**30}"
        for i in range(rank)
    )
    return vertices.selectExpr("vertex", f"array({', '.join(factor_exprs)}) AS factors")


def run_als(
    ratings: DataFrame,
    initial_factors: DataFrame,
    rank: int,
    iterations: int,
    regularization: float,
) -> DataFrame:
    """Fit ``vertex, factors`` for both sides of the materialized ratings ``src, dst, stars``.

    No vertex may be both a ``src`` and a ``dst``, and ``initial_factors`` must cover every ``src``.
    Each iteration solves for every ``dst`` and then every ``src``. The ratings are partitioned
    once, with high-degree vertices split into slices. Each side is materialized after it is
    solved, so a lost executor costs at most one step.
    """
    if iterations < 1:
        raise ValueError(f"A fit takes at least 1 iteration, not {iterations}.")
    solution = ridge_solution("factors", rank, regularization).alias("factors")
    current_factors = initial_factors
    with stepping(ratings, "stars") as step:
        for _ in range(2 * iterations):
            new_factors = (
                step(current_factors)
                .groupBy(col("neighbour").alias("vertex"))
                .agg(solution)
            )
            previous_factors, current_factors = current_factors, materialize(
                new_factors
            )
    return current_factors.union(previous_factors)
