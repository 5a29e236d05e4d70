"""Center and project batches of vectors, and sum their outer products."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Approximate number of entries converted to a float64 matrix at a time.
_MAX_CHUNK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class Projection:
    """Subtract the mean, then multiply by ``matrix`` if one is set.

    The mean is stored as ``origin + offset`` because a single double would lose precision for
    vectors far from zero.
    """

    origin: np.ndarray
    offset: np.ndarray
    matrix: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The dimension of the output vectors."""
        return len(self.origin) if self.matrix is None else self.matrix.shape[1]

    def chunks(self, vectors: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each chunk of vectors with a matrix of one projected row per non-null vector."""
        chunk_size = _MAX_CHUNK_ENTRIES // len(self.origin) + 1
        for start in range(0, len(vectors), chunk_size):
            chunk = vectors[start : start + chunk_size]
            values = chunk.flatten().to_numpy().reshape(-1, len(self.origin))
            centered = (values - self.origin) - self.offset
            yield chunk, centered if self.matrix is None else centered @ self.matrix


def project_batches(
    batches: Iterator[pa.Array], projection: Projection
) -> Iterator[pa.Array]:
    """Project each vector, preserving nulls."""
    for batch in batches:
        for chunk, projected in projection.chunks(batch):
            valid_cumsum = np.append(0, np.cumsum(chunk.is_valid()))
            offsets = pa.array(valid_cumsum * projection.width, pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, projected.ravel(), mask=chunk.is_null()
            )


def outer_products(
    batches: Iterator[pa.RecordBatch], projection: Projection
) -> Iterator[pa.RecordBatch]:
    """Sum ``(y, 1)(y, 1)^T`` over a partition, where ``y`` is each projected vector.

    Yields the upper triangle as ``cell, total`` rows, in row-major order.
    """
    totals = None
    for batch in batches:
        for _, projected in projection.chunks(batch.column(0)):
            augmented = np.column_stack([projected, np.ones(len(projected))])
            totals = augmented.T @ augmented + (0 if totals is None else totals)
    if totals is not None:
        upper_triangle = totals[np.triu_indices(len(totals))]
        yield pa.record_batch(
            [np.arange(len(upper_triangle)), upper_triangle], ["cell", "total"]
        )
