"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark sums the vectors, then the outer products of the centred vectors, with one matrix per task.
Only the covariance matrix is collected to the driver, and its size depends only on the dimension.
Its eigenvectors are computed in single precision and refined to double precision by matrix
multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    forall,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import IntegralType

from footfall.llm import kernels
from footfall.llm.kernels.eigenvectors import compute_eigenpairs
from footfall.llm.kernels.vectors import Projection, outer_products, project_batches
from footfall.operators.shipping import register_pickle_by_value
from footfall.sources.tables import write_table

register_pickle_by_value(kernels)

# At this dimension, the covariance matrix takes 128 MB.
MAX_DIMENSION = 4096


def is_valid_vector(vector_col: Column | str) -> Column:
    """Check whether the vector is non-empty and contains only finite numbers."""
    all_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return ((size(vector_col) > 0) & all_finite).eqNullSafe(True)


@dataclass(frozen=True)
class WhiteningModel:
    """The count, per-dimension sums, principal components and variances of the training vectors.

    The sums are exact for integer vectors. Each column of ``components`` is a unit eigenvector of
    the covariance matrix, in descending order of variance.
    """

    n: int
    sums: list[Fraction]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        vector_col: str = "embedding",
        n_components: int | None = None,
    ) -> Self:
        """Fit on all valid vectors of the most common length, preferring the longer on ties.

        Uses the population covariance (divisor ``n``) and does not deduplicate rows.
        Zero-variance directions cannot be scaled, so there may be fewer than ``n_components``
        components, and none if the table is empty or all its vectors are identical.
        Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
        """
        vectors = rows.select(col(vector_col).alias("vector")).filter(
            is_valid_vector("vector")
        )
        n, sums = _sum_vectors(vectors)
        if not n:
            return cls(0, [], np.empty((0, 0)), np.empty(0), 0.0)
        covariance = _covariance(
            vectors.filter(size("vector") == len(sums)), _centring_projection(n, sums)
        )
        variances, components = compute_eigenpairs(covariance)
        tolerance = variances[0] * len(sums) * np.finfo(float).eps
        top_indices = np.flatnonzero(variances > tolerance)[:n_components]
        return cls(
            n,
            sums,
            components[:, top_indices],
            variances[top_indices],
            float(covariance.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that :meth:`save` wrote to ``path``. The round trip is lossless."""
        n, sums, total_variance = spark.read.parquet(f"{path}/centre").first()
        table = spark.read.parquet(f"{path}/components").toArrow().sort_by("component")
        flat_values = table["direction"].combine_chunks().flatten().to_numpy()
        components = np.ascontiguousarray(flat_values.reshape(len(table), len(sums)).T)
        variances = table["variance"].to_numpy()
        return cls(n, list(map(Fraction, sums)), components, variances, total_variance)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the model to a new directory and return ``component, variance, direction``.

        New vectors, such as search queries, must be whitened with the same model to be comparable
        with the existing ones.
        """
        components = {
            "component": np.arange(len(self.variances), dtype=np.int32) + 1,
            "variance": self.variances,
            "direction": pa.array(list(self.components.T), pa.list_(pa.float64())),
        }
        components_df = write_table(
            spark.createDataFrame(pa.table(components)), f"{path}/components"
        )
        sums = pa.array([list(map(str, self.sums))], pa.list_(pa.string()))
        centre = {"n": [self.n], "sums": sums, "total_variance": [self.total_variance]}
        write_table(spark.createDataFrame(pa.table(centre)), f"{path}/centre")
        return components_df

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def with_whitened(
        self,
        rows: DataFrame,
        vector_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Add the whitened vector as an array of doubles, without a shuffle.

        The result is null if the vector is invalid or not of the fitted length, or if the model has
        no components. All rows are preserved, and an existing ``output_col`` is overwritten.
        """
        if not self.explained:
            return rows.withColumn(output_col, lit(None).cast("array<double>"))
        projection = self._projection()

        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return project_batches(batches, projection)

        valid_vector = when(
            self._fits(vector_col), col(vector_col).cast("array<double>")
        )
        return rows.withColumn(
            output_col, arrow_udf(whiten, "array<double>")(valid_vector)
        )

    def identity_error(self, rows: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This measures rounding error on the training data, and drift on other data. Returns 0 if
        there are no components, and NaN if there are no rows.
        """
        if not self.explained:
            return 0.0
        vectors = rows.filter(self._fits(vector_col)).select(
            col(vector_col).alias("vector")
        )
        covariance = _covariance(vectors, self._projection())
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    def scaled_deviation(self, vector_col: Column | str) -> Column:
        """Return an integer vector's squared distance from the mean, times ``n`` squared.

        The result is an exact integer, or null if it overflows a long.
        """
        quotients = lit([int(total // self.n) for total in self.sums]).cast(
            "array<long>"
        )
        remainders = lit([int(total % self.n) for total in self.sums]).cast(
            "array<long>"
        )

        def centre_and_scale(x: Column, i: Column) -> Column:
            times_n = try_multiply(try_subtract(x, get(quotients, i)), lit(self.n))
            return try_subtract(times_n, get(remainders, i))

        return aggregate(
            transform(vector_col, centre_and_scale),
            lit(0).cast("long"),
            lambda acc, x: try_add(acc, try_multiply(x, x)),
        )

    def _fits(self, vector_col: str) -> Column:
        return is_valid_vector(vector_col) & (size(vector_col) == len(self.sums))

    def _projection(self) -> Projection:
        whitening_matrix = self.components / np.sqrt(self.variances)
        return replace(_centring_projection(self.n, self.sums), matrix=whitening_matrix)


def _sum_vectors(vectors: DataFrame) -> tuple[int, list[Fraction]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimension, n = length_counts.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
    )
    if dimension > MAX_DIMENSION:
        raise ValueError(f"Vectors may have {MAX_DIMENSION} entries, not {dimension}.")
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    exploded = vectors.filter(size("vector") == dimension).select(posexplode("vector"))
    sums = exploded.groupBy("pos").agg(
        F.sum(exploded.col.cast("decimal(20)" if is_integral else "double"))
    )
    return n, [Fraction(total) for _, total in sorted(sums.collect())]


def _centring_projection(n: int, sums: list[Fraction]) -> Projection:
    origin = [float(total / n) for total in sums]
    offset = [
        float(total / n - Fraction(rounded_mean))
        for total, rounded_mean in zip(sums, origin, strict=True)
    ]
    return Projection(np.array(origin), np.array(offset))


def _covariance(vectors: DataFrame, projection: Projection) -> np.ndarray:
    """Compute the covariance of the projected vectors, centring them before multiplying."""
    kernel = partial(outer_products, projection=projection)
    double_vectors = vectors.select(col("vector").cast("array<double>"))
    cell_sums = (
        double_vectors.mapInArrow(kernel, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    cell, total = (column.to_numpy() for column in cell_sums.toArrow().columns)
    moments = np.full((projection.width + 1,) * 2, np.nan)
    row, column = (indices[cell] for indices in np.triu_indices(len(moments)))
    moments[row, column] = moments[column, row] = total
    moments /= moments[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
