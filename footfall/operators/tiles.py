"""Many-to-many joins that distribute each skewed group across many tasks.

Adaptive query execution splits partitions that are large in bytes. It does not detect a
group that is small on both sides but has a very large Cartesian product.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from footfall import kernels
from footfall.operators.joins import lookup, task_count
from footfall.operators.shipping import register_pickle_by_value
from footfall.scratch import materialize_with_metric

register_pickle_by_value(kernels)

# Each side of a group is split into blocks of about this many rows.
BLOCK_ROWS = 1024
# MAX_BLOCKS**2 tiles are enough to saturate any cluster; larger groups get larger blocks.
MAX_BLOCKS = 256


def count_rows_per_side(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the left and right rows for each join key, as ``rows_1, rows_2``."""
    tagged_keys = left.selectExpr(*on, "1 AS _side").union(right.selectExpr(*on, "2"))
    return tagged_keys.groupBy(*on).agg(
        *(expr(f"count_if(_side = {side}) AS rows_{side}") for side in (1, 2))
    )


def plan_blocks(sizes: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return ``blocks_1, blocks_2`` for each group that needs splitting, or None if none does.

    ``sizes`` has the schema of :func:`count_rows_per_side`. Groups known to be small may be omitted.
    """
    block_exprs = (
        f"least(ceil(rows_{side} / {BLOCK_ROWS}), {MAX_BLOCKS}) AS blocks_{side}"
        for side in (1, 2)
    )
    large_groups = sizes.selectExpr(*on, *block_exprs).filter(
        "blocks_1 > 1 OR blocks_2 > 1"
    )
    materialized, count = materialize_with_metric(large_groups)
    return materialized if count else None


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    blocks: DataFrame | None,
    min_tasks: int = 1,
) -> DataFrame:
    """Equi-join two DataFrames that have an ``id``, suffixing non-key columns with ``_1`` and ``_2``.

    Groups are split by id according to :func:`plan_blocks`, and each pair of left and right
    blocks is joined in its own tile. A filter on the result is pushed into the join, so rejected
    pairs are never emitted. Set ``min_tasks`` when the inputs are far larger than their source tables.
    """
    join_keys = list(on) if blocks is None else [*on, "_block_1", "_block_2"]
    n_partitions = max(task_count(left), task_count(right), min_tasks)

    def partition_side(rows: DataFrame, side: int, other_side: int) -> DataFrame:
        columns = [
            f"{name} AS {name}_{side}" for name in rows.columns if name not in on
        ]
        if blocks is not None:
            rows = lookup(rows, blocks, on, "left").fillna(1, ["blocks_1", "blocks_2"])
            rows = rows.filter(f"blocks_{other_side} > 0")
            columns += [
                f"pmod(xxhash64(id), blocks_{side}) AS _block_{side}",
                f"explode(sequence(0, blocks_{other_side} - 1)) AS _block_{other_side}",
            ]
        return rows.selectExpr(*on, *columns).repartition(n_partitions, *join_keys)

    joined = partition_side(left, 1, 2).join(
        partition_side(right, 2, 1).hint("merge"), join_keys
    )
    return joined.drop("_block_1", "_block_2")


def in_tiles(
    rows: DataFrame, tile: Sequence[str], kernel: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each tile. The caller must bound the tile size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(batches)

    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = rows.repartition(max(shuffle_partitions, task_count(rows)), *tile)
    return repartitioned.groupBy(*tile).applyInArrow(apply_kernel, schema)
