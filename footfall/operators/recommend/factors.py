"""Latent-factor models fitted by alternating least squares (Zhou et al., 2008)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Self

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from footfall.operators.codes import IdEncoding, encode_known_ids
from footfall.operators.concurrency import run_concurrently
from footfall.operators.joins import (
    lookup,
    prefilter_by_keys,
    materialize_join_side,
    union_all,
)
from footfall.operators.kinds import stack_by_kind
from footfall.operators.ranking import with_dense_codes
from footfall.operators.recommend.least_squares import run_als, init_factors
from footfall.operators.recommend.ratings import (
    drop_incomplete_ratings,
    prediction_errors,
)
from footfall.scratch import materialize, materialize_with_metric, get_checkpoint_dir
from footfall.sources.tables import write_table

# (Target, maximum) ratings per ALS block. Blocks are added at the target size, up to one per
# core, and beyond that only as needed to stay within the maximum.
_BLOCK_RATINGS = (200_000, 20_000_000)
# MLlib keeps all ratings of an id in one block and uses 32-bit ids.
MLLIB_RATINGS_PER_ID = _BLOCK_RATINGS[1]
MLLIB_IDS = 2**31


@dataclass(frozen=True)
class FactorModel:
    """User and business factor vectors of length ``rank``, as ``kind, id, n_rows, factors``."""

    vectors: DataFrame
    rank: int

    def save(self, path: str) -> Self:
        """Write the vectors with their original ids to a table and return the persisted model."""
        return replace(self, vectors=write_table(self.vectors, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        vectors = spark.read.parquet(path)
        first_row = vectors.select("factors").first()
        return cls(vectors, len(first_row.factors) if first_row else 1)

    def side(self, kind: str) -> DataFrame:
        """Return ``user_id, user_factors`` or ``business_id, business_factors``."""
        vectors = self.vectors.filter(f"kind = '{kind}'")
        return vectors.selectExpr(f"id AS {kind}_id", f"factors AS {kind}_factors")

    def score(self) -> str:
        """Return SQL for the dot product of ``user_factors`` and ``business_factors``."""
        return " + ".join(
            f"user_factors[{i}] * business_factors[{i}]" for i in range(self.rank)
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add an unclamped ``prediction`` to each request; null if either id was not fitted."""
        joined = lookup(requests, self.side("user"), "user_id", "left")
        joined = lookup(joined, self.side("business"), "business_id", "left")
        return joined.selectExpr(*requests.columns, f"{self.score()} AS prediction")


class FactorTrainer:
    """Encode ratings once and fit any number of ALS models on them.

    Training uses every complete row, including duplicates. MLlib is used when the ratings fit in
    its blocks. If one id has too many ratings for a block, or there are too many ids, the same
    loss is minimized with partial aggregation, which can spread any id across tasks. The two
    solvers use different random initializations.

    Each iteration shuffles a vector to every block that references it. The ``n_at_once`` models
    trained concurrently therefore share the cores instead of each using one block per core.
    """

    def __init__(self, ratings: DataFrame, n_at_once: int = 1):
        self._spark = ratings.sparkSession
        self._n_at_once = n_at_once
        valid_df = drop_incomplete_ratings(ratings)
        ids = (
            stack_by_kind(valid_df)
            .groupBy("kind", "id")
            .agg(count("*").alias("n_rows"))
        )
        self._ids, self._fits_blocks = materialize_with_metric(
            with_dense_codes(ids, "id", by=["kind"]),
            f"bool_and(n_rows <= {MLLIB_RATINGS_PER_ID} AND code < {MLLIB_IDS})",
        )
        id_mapping = self._ids.selectExpr("kind", "id AS _name", "code AS _code")
        self._codes = {
            f"{kind}_id": IdEncoding(id_mapping.filter(f"kind = '{kind}'").drop("kind"))
            for kind in ("user", "business")
        }
        self.coded_ratings, self._count = materialize_with_metric(
            encode_known_ids(valid_df, self._codes)
        )
        self._rows = self.coded_ratings.toDF("user", "business", "stars")

    def fit(
        self,
        rank: int = 2,
        iterations: int = 20,
        regularization: float = 0.5,
        seed: int = 0,
        coded: bool = False,
    ) -> FactorModel:
        """Fit a model without bias terms, scaling ``regularization`` by each id's row count.

        With ``coded``, keep the integer ids of ``coded_ratings``, which sort like the originals.
        """
        ids = self._ids.withColumn("id", col("code")) if coded else self._ids
        if not self._count:
            return FactorModel(
                ids.selectExpr("kind", "id", "n_rows", "array(0D) AS factors"), rank
            )
        solver = self._in_blocks if self._fits_blocks else self._by_sums
        factors = solver(rank, iterations, regularization, seed)
        return FactorModel(
            materialize(ids.join(factors, ["kind", "code"]).drop("code")), rank
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode ``user_id`` and ``business_id`` back to their original ids."""
        rows = materialize(rows)
        # Most recommendations repeat a few businesses, so prefilter the mapping to avoid a shuffle.
        business_mapping = prefilter_by_keys(
            self._codes["business_id"].table, rows.selectExpr("business_id AS _code")
        )
        with_user_ids = self._codes["user_id"].decode(rows, "user_id")
        return IdEncoding(materialize_join_side(business_mapping)).decode(
            with_user_ids, "business_id"
        )

    def _by_sums(
        self, rank: int, iterations: int, regularization: float, seed: int
    ) -> DataFrame:
        """Run aggregation-based ALS, with users as even vertices and businesses as odd ones."""
        edges = self._rows.selectExpr(
            "2 * `user` AS src", "2 * business + 1 AS dst", "stars"
        )
        users = self._ids.filter("kind = 'user'").selectExpr("2 * code AS vertex")
        initial_factors = init_factors(users, rank, seed)
        return run_als(
            edges, initial_factors, rank, iterations, regularization
        ).selectExpr(
            "if(vertex % 2 = 0, 'user', 'business') AS kind",
            "vertex div 2 AS code",
            "factors",
        )

    def _in_blocks(
        self, rank: int, iterations: int, regularization: float, seed: int
    ) -> DataFrame:
        sc = self._spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(get_checkpoint_dir(self._spark))
        max_blocks, min_blocks = (
            math.ceil(self._count / size) for size in _BLOCK_RATINGS
        )
        n_blocks = max(
            min_blocks,
            min(max_blocks, math.ceil(sc.defaultParallelism / self._n_at_once)),
        )
        model = ALS(
            userCol="user",
            itemCol="business",
            ratingCol="stars",
            rank=rank,
            maxIter=iterations,
            regParam=regularization,
            seed=seed,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
        ).fit(self._rows)
        return union_all(
            factors.withColumn("kind", lit(kind))
            for kind, factors in [
                ("user", model.userFactors),
                ("business", model.itemFactors),
            ]
        ).selectExpr("kind", "id AS code", "cast(features AS array<double>) AS factors")


def search_parameters(
    train: DataFrame,
    validation: DataFrame,
    ranks: Sequence[int],
    regularizations: Sequence[float],
) -> DataFrame:
    """Run a concurrent grid search and return ``rank, regularization, n_scored, rmse, best``.

    Ties on RMSE go to the simpler model: lower rank, then stronger regularization.
    """
    trainer = FactorTrainer(train, n_at_once=len(ranks) * len(regularizations))

    def run_trial(rank: int, regularization: float) -> DataFrame:
        predictions = trainer.fit(rank, regularization=regularization).predict(
            validation
        )
        label_exprs = [f"{rank} AS rank", f"{regularization}D AS regularization"]
        return prediction_errors(predictions, label_exprs).drop("mae")

    trials = [partial(run_trial, *params) for params in product(ranks, regularizations)]
    row_number = F.row_number().over(
        Window.orderBy(asc_nulls_last("rmse"), "rank", desc("regularization"))
    )
    return union_all(run_concurrently(train.sparkSession, trials)).withColumn(
        "best", row_number == 1
    )
